"""Test distributed ranks, quantile bins and medians against in-memory Python results."""

import random
import statistics
from itertools import accumulate

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from rxlantern import runtime
from rxlantern.operators import ranking
from rxlantern.runtime import create_local_df
from tests.comparing import assert_same_rows

SCHEMA = "team string, value double, id bigint"


def make_skewed_teams() -> dict[str | None, list[tuple]]:
    """Return sorted rows for a large team with many ties, a null team and teams of size 1 to 13."""
    rng = random.Random(1)
    values_by_team = {
        str(size): [rng.uniform(-5, 5) for _ in range(size)] for size in range(1, 14)
    }
    values_by_team["huge"] = [
        rng.choice([7.0, 7.0, rng.lognormvariate(2, 4)]) for _ in range(1503)
    ]
    values_by_team[None] = [-1e300, -1.0, 0.0, 0.0, 1e-300, 1e300]
    ids = iter(rng.sample(range(-5000, 5000), 2000))
    teams = {
        team: [(team, value, next(ids)) for value in values]
        for team, values in values_by_team.items()
    }
    return {team: sorted(rows, key=lambda row: row[1:]) for team, rows in teams.items()}


def make_teams_df(spark, teams):
    rows = [row for team_rows in teams.values() for row in team_rows]
    return create_local_df(spark, rows, SCHEMA).repartition(5, "id")


@pytest.fixture(params=["within limits", "beyond limits"])
def limits(request, spark, monkeypatch):
    """Run a test with the default row limits, then with limits that force the large-data paths."""
    if request.param == "beyond limits":
        monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 3)
        monkeypatch.setattr(runtime, "MAX_LOOKUP_ROWS", 3)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_ranks_and_running_totals(spark, limits):
    teams = make_skewed_teams()
    ranked_df = ranking.with_rank(
        make_teams_df(spark, teams), ["value", "id"], ["team"], accumulate="id"
    )
    expected = []
    for rows in teams.values():
        totals = list(accumulate(row[2] for row in rows))
        expected += [
            (*row, i + 1, len(rows), totals[i], totals[-1])
            for i, row in enumerate(rows)
        ]
    assert_same_rows(ranked_df.collect(), expected)


def test_descending_ranks_without_group_keys(spark, limits):
    rows = make_skewed_teams()["huge"]
    ranked_df = ranking.with_rank(
        make_teams_df(spark, {"huge": rows}), [desc("value"), desc("id")]
    )
    expected = [(*row, i + 1, len(rows)) for i, row in enumerate(reversed(rows))]
    assert_same_rows(ranked_df.collect(), expected)


def test_quartiles_match_pandas_qcut(spark, limits):
    teams = make_skewed_teams()
    binned_df = ranking.with_quantile_bins(
        make_teams_df(spark, teams), {"value": "bin"}, "id", ["team"]
    )
    expected = []
    for rows in teams.values():
        bins = pd.qcut(range(len(rows)), 4, labels=False) + 1 if len(rows) > 1 else [1]
        expected += [(*row, int(quartile)) for row, quartile in zip(rows, bins)]
    assert_same_rows(binned_df.collect(), expected)


def test_medians(spark, limits):
    teams = make_skewed_teams()
    medians = ranking.compute_medians(
        make_teams_df(spark, teams), "value", ["team"]
    ).collect()
    assert dict(medians) == {
        t: statistics.median(r[1] for r in rows) for t, rows in teams.items()
    }


@pytest.mark.parametrize("bins", ["1", "14", "124", "112344", "1122344"])
def test_bins_use_quantile_boundaries_unlike_ntile(spark, bins):
    ranks_df = spark.range(1, len(bins) + 1)
    actual = ranks_df.select(
        ranking.quantile_bin(col("id"), lit(len(bins)), 4)
    ).collect()
    assert "".join(str(row[0]) for row in actual) == bins
