"""Tests for properties of the sales targeting outputs that the SQL comparison does not cover."""

import pytest

from rxlantern.operators import targeting
from rxlantern.operators.clustering import SEGMENTS
from rxlantern.operators.spend import spend_concentration
from rxlantern.plans import outreach
from rxlantern.plans.dataset import ClaimsDataset
from rxlantern.runtime import create_local_df
from tests.comparing import load_expected_frame


def test_ranked_targets_are_sorted_by_territory_segment_and_rank(spark, awkward):
    min_npi_by_territory = (
        load_expected_frame("score_prescribers", awkward).groupby("territory").npi.min()
    )
    rows = outreach.ranked_targets(spark, awkward).collect()
    sort_keys = [
        (
            min_npi_by_territory[r.territory],
            SEGMENTS.index(r.segment),
            r.rank_in_segment,
        )
        for r in rows
    ]
    assert len(sort_keys) > 50 and sort_keys == sorted(sort_keys)


def test_rep_assignments_cover_all_prescribers_and_balance_workload(spark, awkward):
    segmented_df = ClaimsDataset(spark, awkward).segmented("territory", "state")
    assignments_df = targeting.assign_reps(segmented_df, capacity=100).toPandas()
    assert assignments_df.npi.nunique() == len(assignments_df) == segmented_df.count()
    for _, territory_df in assignments_df.groupby("territory"):
        workloads = territory_df.groupby("rep_no").visits.sum()
        assert workloads.index.tolist() == list(range(1, territory_df.reps.max() + 1))
        assert 100 * (len(workloads) - 1) < workloads.sum() <= 100 * len(workloads)
        assert (workloads - workloads.mean()).abs().max() < max(
            targeting.VISITS_PER_YEAR.values()
        )


def test_rank_based_gini_matches_pairwise_definition(spark):
    volumes = [800.0, 100.0, 40.0, 40.0, 19.99, 0.01]
    rows = [(npi, "West", volume) for npi, volume in enumerate(volumes)]
    profiles_df = create_local_df(
        spark, rows, "npi bigint, territory string, volume double"
    )
    west = spend_concentration(profiles_df).where("territory = 'West'").first()
    pairwise_diff_sum = sum(abs(x - y) for x in volumes for y in volumes) / 2
    assert west.gini == pytest.approx(pairwise_diff_sum / len(volumes) / 1000)
    assert (west.prescribers_for_80, west.top_1_share) == (1, 0.8)
