"""Claims ingestion and data quality audit jobs."""

from pyspark.sql import DataFrame, SparkSession

from rxlantern.operators import audits, cleaning, quality
from rxlantern.operators.profiles import RFM_COLUMNS, build_profiles, claim_columns_for
from rxlantern.operators.scoring import score_profiles, diff_scored_tables
from rxlantern.plans.dataset import ClaimsDataset
from rxlantern.runtime import run_in_parallel, resolve_output_dir
from rxlantern.sources.claim_files import store_parsed
from rxlantern.sources.sinks import materialize_table


def land_raw_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the raw claims schema, write the claims unchanged and count data quality issues."""
    raw_claims = ClaimsDataset(spark, data_dir).raw_claims
    return quality.profile_raw_claims(
        materialize_table(raw_claims, f"{resolve_output_dir(spark, out_dir)}/raw")
    )


def parse_claim_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse CSV claim lines into a typed table and quarantine malformed records."""
    lines = ClaimsDataset(spark, data_dir).claim_file_lines
    return store_parsed(lines, resolve_output_dir(spark, out_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each cleaning rule drops and how many remain."""
    return quality.cleaning_funnel(ClaimsDataset(spark, data_dir).raw_claims)


def quarantine_rejected_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rejected rows with their rejection reasons, so that they can be fixed upstream."""
    rejected = cleaning.rejected_claims(ClaimsDataset(spark, data_dir).raw_claims)
    quarantined = materialize_table(
        rejected, f"{resolve_output_dir(spark, out_dir)}/rejected_claims"
    )
    return quarantined.select("row_id", "npi", "year", "reason", "all_reasons")


def repeated_claims_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows and measure how much they inflate claim counts and spend."""
    return audits.find_duplicate_claims(ClaimsDataset(spark, data_dir).raw_claims)


def resend_score_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prescribers whose score would change if the claims were deduplicated."""
    dataset = ClaimsDataset(spark, data_dir)
    columns = ["territory", *RFM_COLUMNS]
    deduplicated = audits.deduplicate_claims(dataset.raw_claims)
    clean_claims = cleaning.clean_claims(
        deduplicated, dataset, claim_columns_for(columns)
    )
    profiles = build_profiles(clean_claims, columns)
    scored_tables = run_in_parallel(
        spark, lambda: dataset.scored("territory"), lambda: score_profiles(profiles)
    )
    changes = diff_scored_tables(*scored_tables).filter(
        "old_rfm_score <> new_rfm_score"
    )
    return changes.drop("outcome", "new_territory").withColumnRenamed(
        "old_territory", "territory"
    )


def prescriber_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NPIs with conflicting last names, states, territories or specialties."""
    columns = (
        "row_id",
        "npi",
        "last_name",
        "state",
        "territory",
        "specialty",
        "total_claim_count",
    )
    return audits.find_identity_conflicts(
        ClaimsDataset(spark, data_dir).clean(*columns)
    )


def unmapped_values_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the states, specialties and drugs missing from the rule tables, with their spend."""
    dataset = ClaimsDataset(spark, data_dir)
    return audits.find_unmapped_values(dataset.raw_claims, dataset)


def recover_missing_npi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose NPIs for otherwise valid claims that lack one, matching on name and state."""
    return audits.propose_missing_npis(ClaimsDataset(spark, data_dir).raw_claims)


def cost_per_claim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clean claims that are high cost-per-claim outliers for their drug.

    These outliers inflate volume scores.
    """
    columns = (
        "row_id",
        "npi",
        "drug_name",
        "year",
        "total_claim_count",
        "total_drug_cost",
    )
    return audits.find_cost_outliers(ClaimsDataset(spark, data_dir).clean(*columns))
