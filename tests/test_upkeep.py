"""Tests for persisted tables under duplicate, out-of-order and interrupted updates."""

from pathlib import Path

import pytest

from rxlantern.operators import profiles
from rxlantern.plans import upkeep
from rxlantern.plans.dataset import ClaimsDataset
from rxlantern.plans.sql import statement
from rxlantern.plans.stores import (
    ClaimLedger,
    CleanClaimsByYear,
    IncrementalScoreStore,
    SegmentHistory,
)
from rxlantern.runtime import create_local_df
from rxlantern.sources.provenance import InputChangedError
from tests.building import make_correction, make_claim, write_data_dir, write_table
from tests.comparing import assert_matches_sql, assert_same_rows

CLAIMS = [
    make_claim(1, 1, year=2021),
    make_claim(2, 2, claims=2),
    make_claim(3, 3, claims=3),
    make_claim(4, 3),
]
CORRECTIONS = [
    make_correction(1, "delete", 5, 1),
    make_correction(2, "upsert", 5, make_claim(2, 9, claims=20)),
    make_correction(3, "hold", 9, make_claim(3, 3, claims=99)),
    make_correction(4, "upsert", 1, make_claim(1, 1, claims=10)),
    make_correction(5, "upsert", 5, make_claim(2, 9, claims=21)),
    make_correction(6, "upsert", 1, make_claim(7, 3, claims=70)),
]


@pytest.fixture
def data(spark, tmp_path) -> ClaimsDataset:
    return ClaimsDataset(
        spark, write_data_dir(tmp_path / "data", CLAIMS, claim_corrections=CORRECTIONS)
    )


def test_late_and_duplicate_corrections_do_not_overwrite_newer_ones(
    spark, data, tmp_path
):
    ledger = ClaimLedger(spark, str(tmp_path))
    ledger.open(data.raw_claims)
    for batch_filter in ("change_id <= 3", "change_id > 3", "true"):
        ledger.apply(data.claim_corrections.filter(batch_filter))
    assert ledger.table.changes(version=3).isEmpty()
    assert_same_rows(
        ledger.claims().select("row_id", "total_claim_count", "origin").collect(),
        [(2, 21, "updated"), (3, 3, "kept"), (4, 1, "kept"), (7, 70, "inserted")],
    )
    invalid_df = ledger.quarantine.read().select("change_id", "reason")
    assert_same_rows(invalid_df.collect(), [(3, "unknown_change_type")])


def test_rescoring_without_broadcast_matches_sql(spark, data, monkeypatch):
    monkeypatch.setattr(profiles, "MAX_BROADCAST_PRESCRIBERS", 0)
    changes_df = upkeep.rescore_after_corrections(spark, data.data_dir)
    assert_matches_sql(
        changes_df, statement("rescore_after_corrections"), data.data_dir
    )
    outcomes = dict(changes_df.select("npi", "outcome").collect())
    assert outcomes == {1: "removed", 2: "removed", 3: "changed", 9: "added"}


def test_restating_year_with_no_rows_clears_only_that_partition(spark, data, tmp_path):
    table = CleanClaimsByYear(spark, f"{tmp_path}/clean")
    table.open(data.clean())
    other_year_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(table.path).glob("year=2022/*")
    }
    table.restate(data.clean().filter("npi > 1"), 2021)
    assert sorted(row.row_id for row in table.read().collect()) == [2, 3, 4]
    assert other_year_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in other_year_mtimes.items()
    )


def test_restating_second_year_preserves_first_restatement(spark, data, tmp_path):
    for year in (2021, 2022):
        totals_df = upkeep.restate_claim_year(spark, data.data_dir, str(tmp_path), year)
    assert_same_rows(totals_df.collect(), [(2022, 4, 2, 95, 4.0)])


def test_score_store_recovers_from_failed_batch_and_skips_duplicate_batch(
    spark, tmp_path, monkeypatch
):
    claims = [
        make_claim(5, last="LATE", state="TX"),
        make_claim(2, last="EARLY", state=None),
    ]
    claims += [make_claim(3, drug="Eliquis", year=2020), make_claim(9, drug="Xarelto")]
    clean_df = ClaimsDataset(spark, write_data_dir(tmp_path / "data", claims)).clean()
    store = IncrementalScoreStore(spark, f"{tmp_path}/book")
    assert store.add("first", clean_df.filter("row_id = 5"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.table, "replace", lambda *_, **__: 1 / 0)
        store.add("never finished", clean_df.filter("row_id IN (3, 9)"))
    assert store.add("second", clean_df.filter("row_id < 5"))
    assert not store.add("first", clean_df)
    actual_df = store.scores().select(
        "last_name", "state", "frequency", "unique_drugs", "years_active"
    )
    assert_same_rows(actual_df.collect(), [("EARLY", "CA", 3, 2, 2)])


def test_history_opens_new_interval_on_segment_reentry_and_ignores_stale_snapshots(
    spark, tmp_path
):
    history = SegmentHistory(spark, str(tmp_path))
    snapshots = [
        (2019, [(1, "Growth")]),
        (2020, [(1, "Dormant"), (2, "Growth")]),
        (2021, [(1, "Growth"), (2, "Growth")]),
        (2021, [(1, "Dormant")]),
        (2019, [(2, "Dormant")]),
    ]
    for year, rows in snapshots:
        history.merge(create_local_df(spark, rows, "npi bigint, segment string"), year)
    assert_same_rows(
        history.read().collect(),
        [
            (1, 2019, 2019, "Growth", False),
            (1, 2020, 2020, "Dormant", False),
            (1, 2021, None, "Growth", True),
            (2, 2020, None, "Growth", True),
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        upkeep.merge_claim_corrections,
        upkeep.restate_claim_year,
        upkeep.segment_history,
        upkeep.incremental_score_refresh,
    ],
)
def test_rerun_in_same_output_dir_is_idempotent_and_rejects_changed_input(
    spark, tmp_path, job
):
    data_dir = write_data_dir(tmp_path / "data", CLAIMS[:1])
    output_dir = f"{tmp_path}/out"
    first_result = job(spark, data_dir, output_dir).collect()
    assert (
        len(first_result) == 1
        and job(spark, data_dir, output_dir).collect() == first_result
    )
    with pytest.raises(InputChangedError, match="new output folder"):
        job(spark, write_data_dir(tmp_path / "data", CLAIMS), output_dir)


def test_incremental_refresh_applies_new_batch_exactly_once(spark, data, tmp_path):
    output_dir = f"{tmp_path}/out"
    batch_path = tmp_path / "later.parquet"
    upkeep.incremental_score_refresh(spark, data.data_dir, output_dir, "raw_claims")
    write_table(
        batch_path, "raw_claims", [make_claim(8, 1, claims=9), make_claim(9, 4)]
    )
    for _ in range(2):
        scores_df = upkeep.incremental_score_refresh(
            spark, data.data_dir, output_dir, "later", str(batch_path)
        )
    assert dict(scores_df.select("npi", "frequency").collect()) == {
        1: 10,
        2: 2,
        3: 4,
        4: 1,
    }
