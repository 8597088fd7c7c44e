"""Test the query plan and result properties needed to handle large and skewed data."""

import re
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, xxhash64

from rxlantern import runtime
from rxlantern.cli import JOBS
from rxlantern.models import suggestions
from rxlantern.operators import audits, markets, ranking, similarity, targeting
from rxlantern.operators.sampling import take_smallest_by_hash
from rxlantern.operators.skew import skew_aware_join
from rxlantern.plans.dataset import ClaimsDataset
from rxlantern.plans.sql import statement
from rxlantern.plans.stores import ClaimLedger, IncrementalScoreStore
from rxlantern.sources import key_filter, tables
from tests.building import make_claim, write_data_dir
from tests.comparing import assert_matches_sql

HOT_KEY_ROWS = 4000


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_pushes_down_filters_and_does_not_shuffle(spark, small):
    plan = get_query_plan(ClaimsDataset(spark, small).clean())
    assert (
        "EqualTo(nppes_provider_country,US)" in plan
        and "GreaterThan(total_drug_cost" in plan
    )
    assert (
        count_shuffles(plan) == 0
        and "Python" not in plan
        and "total_day_supply" not in plan
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_LOOKUP_ROWS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for size in (10, 11):
        joined_df = session.range(100).join(
            runtime.prepare_lookup(session.range(size)), "id"
        )
        assert ("Broadcast" in get_query_plan(joined_df)) == (
            size == 10
        ) and joined_df.count() == size


def test_default_profiles_shuffle_once_with_partial_aggregation_and_prune_name_columns(
    spark, small
):
    plan = get_query_plan(ClaimsDataset(spark, small).profiles())
    assert count_shuffles(plan) == 1 and "partial_sum" in plan
    assert "Join" not in plan and "_name" not in plan


def test_scores_and_segments_are_applied_without_sorting_or_shuffling(spark, small):
    segmented_df = ClaimsDataset(spark, small).segmented("territory")
    plan = get_query_plan(segmented_df)
    assert count_shuffles(plan) == 0 and "Window" not in plan and "Sort" not in plan
    assert re.search(
        r"row_number\(\), 5, Partial",
        get_query_plan(targeting.top_k_per_segment(segmented_df)),
    )


def test_trends_and_profiles_use_single_aggregation(spark, small):
    plan = get_query_plan(
        ClaimsDataset(spark, small).profiles("years_active", "yoy_slope_pct")
    )
    assert count_shuffles(plan) == 1 and "Join" not in plan and "Expand" not in plan


@pytest.mark.parametrize("pushed_keys", [0, 1000])
def test_small_correction_batch_shuffles_few_rows_despite_large_change_history(
    spark, medium, tmp_path, monkeypatch, uncoalesced, shuffle_reads, pushed_keys
):
    monkeypatch.setattr(key_filter, "MAX_PUSHED_KEYS", pushed_keys)
    dataset = ClaimsDataset(spark, medium)
    ledger = ClaimLedger(spark, str(tmp_path))
    ledger.open(dataset.raw_claims)
    ledger.apply(dataset.claim_corrections)
    corrections_df = dataset.claim_corrections.limit(10).withColumn(
        "change_id", col("change_id") + 10**9
    )
    batch_df = runtime.pin(
        corrections_df.withColumn("changed_at", expr("TIMESTAMP_NTZ '2030-01-01'"))
    )
    stage_reads = shuffle_reads(lambda: ledger.apply(batch_df))
    assert (
        ledger.table.changes(1).count() > 1000 and ledger.table.changes(2).count() > 0
    )
    assert 0 < sum(map(sum, stage_reads)) < 150


def test_incremental_load_shuffles_drug_history_only_for_affected_prescribers(
    spark, tmp_path, uncoalesced, shuffle_reads
):
    claims = [make_claim(n, 1 + n % 5, drug=f"Drug {n}") for n in range(3000)] + [
        make_claim(-1, 9)
    ]
    clean_df = runtime.materialize(
        ClaimsDataset(spark, write_data_dir(tmp_path, claims)).clean()
    )
    store = IncrementalScoreStore(spark, f"{tmp_path}/book")
    store.add("many drugs", clean_df.filter("npi < 9"))
    stage_reads = shuffle_reads(
        lambda: store.add("one claim", clean_df.filter("npi = 9"))
    )
    assert 0 < sum(map(sum, stage_reads)) < 300


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_matches_regular_join_and_balances_tasks(
    spark, uncoalesced, shuffle_reads, how
):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 3 = 1 THEN NULL ELSE id END AS key"
    )
    skewed_df = spark.range(9000).selectExpr("id", key_expr)
    lookup_df = spark.range(0, 4000).selectExpr("id div 2 AS key", "id AS value")
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], "id", how)
    assert max(map(max, shuffle_reads(joined_df.collect))) < 3000
    assert Counter(joined_df.collect()) == Counter(
        skewed_df.join(lookup_df, "key", how).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_aware_join_applies_extra_join_condition(spark, uncoalesced, how):
    skewed_df = spark.range(900).selectExpr("id", "if(id < 600, 7, id % 20) AS key")
    lookup_df = spark.range(30).selectExpr("id div 2 AS key", "id AS value")
    condition = expr("id % 3 <= value % 2")
    expected_df = skewed_df.join(
        lookup_df.toDF("other", "value"), expr("key = other") & condition, how
    )
    joined_df = skew_aware_join(
        skewed_df, lookup_df, ["key"], "id", how, condition=condition
    )
    assert Counter(joined_df.collect()) == Counter(expected_df.drop("other").collect())


@pytest.fixture(scope="module")
def one_of_everything(tmp_path_factory) -> str:
    """Write skewed claims, with and without an NPI, that share one name, specialty and drug."""
    claims = [
        make_claim(n, n, year=2021, cost=n, kind=("brand", "x")[n % 2])
        for n in range(1, HOT_KEY_ROWS + 1)
    ]
    claims += [make_claim(-n, None) for n in range(1, HOT_KEY_ROWS + 1)]
    claims += [
        make_claim(0, 0, year=2021, drug="Eliquis"),
        make_claim(HOT_KEY_ROWS + 1, 1, drug="Eliquis"),
    ]
    return write_data_dir(tmp_path_factory.mktemp("hot"), claims)


@pytest.mark.parametrize(
    "job",
    [
        "recover_missing_npi",
        "cost_per_claim_outliers",
        "brand_opportunity",
        "recommend_next_drugs",
    ],
)
def test_hot_key_is_distributed_across_tasks(
    spark, one_of_everything, monkeypatch, uncoalesced, shuffle_reads, job
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 100)
    for module in (audits, markets, suggestions):
        monkeypatch.setattr(module, "pin", runtime.materialize)
    stage_reads = shuffle_reads(lambda: JOBS[job](spark, one_of_everything).collect())
    large_stages = [
        task_reads for task_reads in stage_reads if sum(task_reads) >= HOT_KEY_ROWS
    ]
    assert large_stages and all(
        max(task_reads) < sum(task_reads) / 2 for task_reads in large_stages
    )


def test_exact_sample_matches_full_sort_and_shuffles_few_rows(spark, shuffle_reads):
    df = spark.range(0, 50_000, numPartitions=20).toDF("npi")
    expected = df.orderBy(xxhash64(lit("sample 42"), "npi"), "npi").take(500)
    assert targeting.sample_exact(df, 500).collect() == expected
    stage_reads = shuffle_reads(
        lambda: runtime.materialize(targeting.sample_exact(df, 500))
    )
    assert 500 <= max(map(max, stage_reads)) < 1000
    assert take_smallest_by_hash(df, col("npi") + 2**62, 3).collect() == [
        (0,),
        (1,),
        (2,),
    ]


@pytest.mark.parametrize("block_size", [1, 20])
def test_coprescribed_pairs_do_not_depend_on_block_size(spark, awkward, block_size):
    clean_df = ClaimsDataset(spark, awkward).clean("npi", "drug_name")
    pairs_df = similarity.find_coprescribed_pairs(clean_df, block_size=block_size)
    assert_matches_sql(pairs_df, statement("drug_coprescribing"), awkward)


@pytest.mark.parametrize(
    "job",
    [
        "brand_opportunity",
        "drug_coprescribing",
        "lookalike_prescribers",
        "spend_concentration",
        "territory_call_plan",
        "unmapped_values_audit",
    ],
)
def test_results_do_not_depend_on_broadcasts(spark, awkward, nothing_is_small, job):
    result_df = JOBS[job](spark, awkward)
    assert not re.search("Broadcast|Cartesian", get_query_plan(result_df))
    assert_matches_sql(result_df, statement(job), awkward)


def test_single_small_file_is_cleaned_in_parallel_with_same_result(
    spark, awkward, monkeypatch
):
    monkeypatch.setattr(tables, "_UNSPLITTABLE_BYTES", range(1, 1 << 20))
    clean_df = JOBS["clean_claims"](spark, awkward)
    assert len(clean_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert_matches_sql(clean_df, statement("clean_claims"), awkward)
