"""Jobs that run the targeting pipeline, end to end or up to a given stage."""

from pyspark.sql import DataFrame, SparkSession

from rxlantern.models.score_grid import NORM_COLUMNS
from rxlantern.models.segments import STANDARD_CENTRES
from rxlantern.operators.quality import run_stage_checks
from rxlantern.plans.run import RunSettings, TargetingRun

_FIXED_CENTRE_SETTINGS = RunSettings(centres=STANDARD_CENTRES)


def clean_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop invalid claims, standardize specialties and drugs, add territories and persist."""
    run = TargetingRun(spark, data_dir, out_dir)
    run.build("clean")
    return run.read("clean")


def score_prescribers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Persist one profile per prescriber, scored on recency, frequency and volume."""
    run = TargetingRun(spark, data_dir, out_dir)
    run.build("scored")
    return run.read("scored")


def publish_sql_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the prescriber and claims views, run the five standard reports and export three."""
    run = TargetingRun(spark, data_dir, out_dir)
    run.build("reports")
    return run.read("reports")


def segment_prescribers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit four k-means segments on the standardized scores, label them and persist the table."""
    run = TargetingRun(spark, data_dir, out_dir)
    run.build("segmented")
    return run.read("segmented").select(
        "npi", *NORM_COLUMNS, "rfm_score", "cluster", "segment"
    )


def trend_and_winback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify prescriber trends, estimate win-back value and persist both tables."""
    run = TargetingRun(spark, data_dir, out_dir, _FIXED_CENTRE_SETTINGS)
    run.build("winback", "final")
    trends = run.read("final").select("npi", "segment", "yoy_slope_pct", "trend")
    recovery_estimates = run.read("winback").select(
        "npi", "recovery_rate", "recoverable_volume"
    )
    return trends.join(recovery_estimates, "npi", "left")


def export_ranked_targets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top targets per territory and segment, both dashboard extracts and the summary."""
    run = TargetingRun(spark, data_dir, out_dir, _FIXED_CENTRE_SETTINGS)
    run.build("ranked", "full", "annual", "summary")
    return run.ranked_targets()


def targeting_full_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every stage with freshly fitted segments, and return the final prescriber table."""
    run = TargetingRun(spark, data_dir, out_dir)
    run.build()
    return run.read("final")


def stage_quality_checks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run quality checks on the clean, scored and final tables, building missing or stale ones."""
    run = TargetingRun(spark, data_dir, out_dir)
    run.build("final", resume=True)
    return run_stage_checks(run.read("clean"), run.read("scored"), run.read("final"))
