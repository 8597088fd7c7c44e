"""Jobs for prescriber targeting and sales outreach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxlantern.operators import (
    field_force,
    scoring,
    similarity,
    targeting,
    trends,
    winback,
)
from rxlantern.operators.clustering import HIGH_PRIORITY
from rxlantern.operators.profiles import IDENTITY_COLUMNS, RFM_COLUMNS
from rxlantern.plans.dataset import SNAPSHOT_YEARS, ClaimsDataset
from rxlantern.runtime import materialize, resolve_output_dir
from rxlantern.sources.sinks import materialize_table


def ranked_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five prescribers per territory and segment."""
    data = ClaimsDataset(spark, data_dir)
    detail_columns = (
        "last_name",
        "first_name",
        "state",
        "specialty",
        "brand_sov",
        "yoy_slope_pct",
    )

    def enrich_targets(targets: DataFrame) -> DataFrame:
        return trends.classify_trends(data.described(targets, detail_columns))

    return targeting.ranked_targets(
        data.segmented("territory"), describe=enrich_targets
    )


def territory_call_plan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the call plan partitioned by territory, with a separate win-back track."""
    final = ClaimsDataset(spark, data_dir).final("territory", "specialty")
    plan = targeting.call_plan(winback.with_recovery(final))
    materialize_table(
        plan,
        f"{resolve_output_dir(spark, out_dir)}/call_plan",
        partition_by=["territory"],
    )
    return plan


def rep_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size each territory's sales force and assign prescribers to reps with balanced workloads."""
    return targeting.assign_reps(
        ClaimsDataset(spark, data_dir).segmented("territory", "state")
    )


def holdout_control_group(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hold out a random 10%, stratified by territory and segment, to measure outreach lift."""
    strata = ["territory", "segment"]
    prescribers = (
        ClaimsDataset(spark, data_dir).segmented("territory").select("npi", *strata)
    )
    assignment = targeting.with_control_group(prescribers, strata)
    return materialize_table(
        assignment, f"{resolve_output_dir(spark, out_dir)}/control_group"
    )


def call_plan_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual visits with each segment's planned visits, by year and territory."""
    data = ClaimsDataset(spark, data_dir)
    visits = materialize(field_force.annual_visits(data.visits))
    territories = data.profiles("territory").select("npi", "territory")
    members = data.segmented_going_into(visits).join(territories, "npi")
    return field_force.plan_attainment(members, visits, data.outreach_holdouts)


def outreach_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lift as the growth of visited prescribers relative to the control group."""
    data = ClaimsDataset(spark, data_dir)
    holdouts = data.outreach_holdouts
    visits = field_force.annual_visits(data.visits)
    members = data.segmented_going_into(holdouts)
    return field_force.visit_lift(members, visits, holdouts, data.annual_claims())


def visit_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how claims change with the number of visits, to review each segment's cadence."""
    data = ClaimsDataset(spark, data_dir)
    visits = materialize(field_force.annual_visits(data.visits))
    return field_force.visit_response(
        data.segmented_going_into(visits), visits, data.annual_claims()
    )


def rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rep's target adherence and compliance with the control group holdout."""
    data = ClaimsDataset(spark, data_dir)
    visits = materialize(field_force.annual_visits(data.visits, "rep_id"))
    return field_force.rep_scorecard(
        data.segmented_going_into(visits), visits, data.outreach_holdouts
    )


def winback_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all lapsed high-volume prescribers with their expected recoverable spend."""
    targets = winback.select_winback_targets(
        ClaimsDataset(spark, data_dir).scored(*IDENTITY_COLUMNS)
    )
    columns = (
        "npi",
        *IDENTITY_COLUMNS,
        *RFM_COLUMNS,
        "recovery_rate",
        "recoverable_volume",
    )
    return materialize_table(
        targets.select(*columns),
        f"{resolve_output_dir(spark, out_dir)}/winback_targets",
    )


def winback_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the win-back opportunity: candidates, recoverable spend and mean recovery rate."""
    scored = ClaimsDataset(spark, data_dir).scored("specialty")
    return winback.summarize_winback(winback.select_winback_targets(scored))


def winback_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the assumed recovery rates against observed reactivation of lapsed prescribers."""
    data = ClaimsDataset(spark, data_dir)
    snapshots = data.scored_as_of(SNAPSHOT_YEARS[:-1], "specialty")
    return winback.backtest_recovery(snapshots, data.annual_spend())


def lookalike_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each top High Priority target, find the most similar drug mixes in other segments."""
    data = ClaimsDataset(spark, data_dir)
    segmented = data.segmented("territory")
    is_high_priority = col("segment") == HIGH_PRIORITY
    return similarity.find_similar_prescribers(
        materialize(
            similarity.compute_drug_mix(
                data.clean("npi", "drug_name", "total_claim_count")
            )
        ),
        targets=targeting.top_k_per_segment(segmented.filter(is_high_priority)),
        candidates=segmented.filter(~is_high_priority).select("npi", "segment"),
    )


def prescriber_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prescriber's exact national rank and decile by claims and by spend."""
    measures = ("frequency", "volume")
    profiles = materialize(
        ClaimsDataset(spark, data_dir).profiles().select("npi", *measures)
    )
    rank_columns = (
        f"{measure}_{suffix}" for suffix in ("rank", "decile") for measure in measures
    )
    return scoring.with_deciles(profiles, measures).select(
        "npi", *measures, *rank_columns
    )


def approx_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prescribers using approximate quartile boundaries, which is faster than exact ranks."""
    profiles = ClaimsDataset(spark, data_dir).profiles()
    return scoring.score_profiles_approximately(profiles).drop("recency_year")


def territory_relative_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prescribers within their territory, so each team can find its top local targets."""
    scored = ClaimsDataset(spark, data_dir).scored("territory")
    territory_scores = scoring.with_local_scores(scored, by=["territory"])
    return territory_scores.drop(*RFM_COLUMNS, "f_score", "v_score")


def score_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the set of high scorers changes under alternative RFM weights."""
    return targeting.compute_weight_sensitivity(ClaimsDataset(spark, data_dir).scored())
