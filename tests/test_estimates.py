"""Test sample- and sketch-based estimates against exact values."""

import numpy as np
import pandas as pd
import pytest

from rxlantern.operators import targeting
from rxlantern.plans import drugs, outreach, segmentation, steps
from tests.comparing import load_expected_frame


def test_sample_has_exact_size_and_is_representative(spark, large):
    population = load_expected_frame("assign_segments", large)
    sample = segmentation.sample_prescribers(spark, large).toPandas()
    assert (
        sample.npi.nunique()
        == len(sample.merge(population, on=["npi", "segment"]))
        == 10_000
    )
    share_diffs = sample.segment.value_counts(True) - population.segment.value_counts(
        True
    )
    assert share_diffs.abs().max() < 0.025
    assert (sample.npi <= population.npi.median()).mean() == pytest.approx(
        0.5, abs=0.025
    )
    assert {row.npi for row in steps.sample_profiles(spark, large).collect()} == set(
        sample.npi
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def draw_samples(partitions: int, seed: int) -> tuple[set, set]:
        df = (
            spark.range(500)
            .selectExpr("id AS npi", "id % 3 AS team")
            .repartition(partitions)
        )
        controls_df = targeting.with_control_group(df, ["team"], seed=seed).where(
            "is_control"
        )
        return set(targeting.sample_exact(df, 50, seed).collect()), set(
            controls_df.collect()
        )

    baseline = draw_samples(1, seed=1)
    assert baseline == draw_samples(7, seed=1)
    assert all(left != right for left, right in zip(baseline, draw_samples(1, seed=2)))


@pytest.mark.parametrize(("tables", "tolerance"), [("awkward", 1e-9), ("large", 0.02)])
def test_sampled_silhouette_approximates_exact_score(spark, request, tables, tolerance):
    data_dir = request.getfixturevalue(tables)
    exact = (
        load_expected_frame("segment_silhouette", data_dir).set_index("cluster").loc[-1]
    )
    actual = segmentation.sampled_silhouette(spark, data_dir).first()
    assert actual.prescribers == exact.prescribers
    assert actual.sample_size == min(exact.prescribers, 10_000)
    assert actual.silhouette == pytest.approx(exact.silhouette, abs=tolerance)
    assert actual.actionable == (actual.silhouette > 0.35)


def test_control_group_is_unbiased_ten_percent_of_each_stratum(spark, medium):
    scored = load_expected_frame("final_prescribers", medium)
    actual = outreach.holdout_control_group(spark, medium).toPandas()
    joined = scored.merge(actual, on=["npi", "territory", "segment"])
    assert len(joined) == len(actual) == len(scored)
    for _, group in joined.groupby(["territory", "segment"]):
        control_count = group.is_control.sum()
        assert control_count == len(group) // 10
        for column in ("volume", "npi") if control_count >= 25 else ():
            in_lower_half = group[column] <= group[column].median()
            assert (
                abs(in_lower_half[group.is_control].mean() - in_lower_half.mean())
                <= 2.5 / control_count**0.5
            )


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_approx_quartiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = outreach.approx_quartile_scores(spark, data_dir).toPandas()
    exact = load_expected_frame("score_prescribers", data_dir)
    assert len(
        actual.merge(exact, on=["npi", "frequency", "volume", "r_score"])
    ) == len(exact)
    for measure, score in (("frequency", "f_score"), ("volume", "v_score")):
        lower_rank = (actual[measure].rank(method="min") - 1) / len(actual)
        upper_rank = actual[measure].rank(method="max") / len(actual)
        assert (upper_rank >= (actual[score] - 1) / 4 - 0.005).all()
        assert (lower_rank <= actual[score] / 4 + 0.005).all()
        assert actual.groupby(measure)[score].nunique().max() == 1
        assert actual.sort_values(measure)[score].is_monotonic_increasing
    expected_rfm = actual.eval("0.25 * r_score + 0.35 * f_score + 0.4 * v_score")
    assert np.allclose(actual.rfm_score, expected_rfm)


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_approx_reach_is_within_tolerance_at_every_rollup_level(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    claims = load_expected_frame("clean_claims", data_dir).query(
        "drug_name.str.len() > 0"
    )
    keys = ["drug_name", "territory", "year"]
    aggregations = {
        "exact": ("npi", "nunique"),
        "total_claims": ("total_claim_count", "sum"),
    }
    exact = pd.concat(
        claims.groupby(keys[:n], as_index=False).agg(**aggregations) for n in (3, 2, 1)
    )
    actual = drugs.approx_prescriber_reach(spark, data_dir).toPandas()
    joined = actual.fillna(0).merge(exact.fillna(0), on=[*keys, "total_claims"])
    assert len(joined) == len(actual) == len(exact)
    error = (joined.prescribers - joined.exact).abs()
    assert (error <= np.maximum(0.05 * joined.exact, 2)).all()


@pytest.mark.parametrize("tables", ["awkward", "large"])
def test_approx_cost_percentiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    claims = load_expected_frame("clean_claims", data_dir).query(
        "drug_name.str.len() > 0"
    )
    cost_per_claim = claims.total_drug_cost / claims.total_claim_count
    grouped_costs = cost_per_claim.groupby([claims.drug_name, claims.year])
    actual = drugs.approx_cost_percentiles(spark, data_dir).collect()
    assert len(actual) == grouped_costs.ngroups
    for drug, year, row_count, *estimates in actual:
        values = grouped_costs.get_group((drug, year)).to_numpy()
        assert row_count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.95), estimates):
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )
