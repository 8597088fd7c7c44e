"""Maintenance jobs that keep stored claims, scores and segment history up to date.

Jobs that reuse state from an earlier run in ``out_dir`` raise ``InputChangedError`` if that state
was built from different claims.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from rxlantern.functions.amounts import sum_dollars
from rxlantern.functions.scores import AS_OF_YEAR
from rxlantern.models.segments import with_standardized_scores
from rxlantern.operators import corrections, history
from rxlantern.operators.cleaning import clean_claims
from rxlantern.operators.profiles import (
    PROFILE_COLUMNS,
    RFM_COLUMNS,
    build_profiles,
    update_stale_profiles,
)
from rxlantern.operators.scoring import (
    SCORE_COLUMNS,
    score_profiles,
    diff_scored_tables,
)
from rxlantern.plans.dataset import SNAPSHOT_YEARS, ClaimsDataset
from rxlantern.plans.stores import (
    ClaimLedger,
    CleanClaimsByYear,
    IncrementalScoreStore,
    SegmentHistory,
)
from rxlantern.runtime import resolve_output_dir
from rxlantern.sources.provenance import (
    record_or_verify_fingerprint,
    compute_content_digest,
)
from rxlantern.sources.schemas import RAW_CLAIMS, SCORED_PRESCRIBERS
from rxlantern.sources.sinks import materialize_table
from rxlantern.sources.tables import read_validated_parquet
from rxlantern.sources.versioned import KeyedTable

# Predicates that split the raw claims into their original deliveries by report year.
DELIVERY_FILTERS = {
    "until-2020": "reported_at < TIMESTAMP_NTZ '2021-01-01'",
    "2021-2022": (
        "reported_at >= TIMESTAMP_NTZ '2021-01-01' AND reported_at < TIMESTAMP_NTZ '2023-01-01'"
    ),
    "from-2023": "reported_at >= TIMESTAMP_NTZ '2023-01-01'",
}

# The order in which the deliveries arrived. The second one was sent twice.
ARRIVAL_ORDER = (*DELIVERY_FILTERS, "2021-2022")


def merge_claim_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of updates, inserts and deletes into the stored raw claims."""
    dataset = ClaimsDataset(spark, data_dir)
    ledger = ClaimLedger(spark, resolve_output_dir(spark, out_dir))
    record_or_verify_fingerprint(
        spark, ledger.table.path, dataset.fingerprint("raw_claims")
    )
    ledger.open(dataset.raw_claims)
    ledger.apply(dataset.claim_corrections)
    return ledger.claims()


def rescore_after_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored scores after corrections and return the diff of old and new scores."""
    dataset = ClaimsDataset(spark, data_dir)
    output_dir = resolve_output_dir(spark, out_dir)
    scores_table = KeyedTable(
        spark, f"{output_dir}/corrected_scores", SCORED_PRESCRIBERS, ["npi"]
    )

    def score_and_store(profiles_df: DataFrame) -> DataFrame:
        scores_table.replace(
            with_standardized_scores(score_profiles(profiles_df)),
            scores_table.next_version(),
        )
        return scores_table.read()

    old_df = score_and_store(build_profiles(dataset.clean()))
    raw_df = dataset.raw_claims
    changes_df = dataset.claim_corrections
    clean_df = clean_claims(corrections.apply_corrections(raw_df, changes_df), dataset)
    stale_npis_df = corrections.affected_prescribers(raw_df, changes_df)
    new_df = score_and_store(
        update_stale_profiles(
            old_df.select("npi", *PROFILE_COLUMNS), clean_df, stale_npis_df
        )
    )
    return materialize_table(
        diff_scored_tables(old_df, new_df), f"{output_dir}/standing_changes"
    )


def restate_claim_year(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    year: int = AS_OF_YEAR - 1,
) -> DataFrame:
    """Overwrite one year partition of clean claims with corrected rows and return yearly totals."""
    dataset = ClaimsDataset(spark, data_dir)
    table = CleanClaimsByYear(
        spark, f"{resolve_output_dir(spark, out_dir)}/clean_by_year"
    )
    record_or_verify_fingerprint(spark, table.path, dataset.cleaning_fingerprint())
    table.open(dataset.clean())
    corrected_df = corrections.apply_corrections(
        dataset.raw_claims, dataset.claim_corrections
    )
    table.restate(clean_claims(corrected_df, dataset), year)
    grouped_by_year = table.read().groupBy("year")
    return grouped_by_year.agg(
        count("*").alias("row_count"),
        count_distinct("npi").alias("prescribers"),
        F.sum("total_claim_count").alias("total_claims"),
        sum_dollars("total_drug_cost").alias("total_drug_cost"),
    )


def incremental_score_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delivery: str = "",
    path: str = "",
) -> DataFrame:
    """Merge deliveries into the stored scores in arrival order, skipping duplicate deliveries.

    A ``delivery`` is a named batch of raw claims, read from ``path`` or else from ``data_dir``.
    If none is given, ``raw_claims`` is replayed as its original deliveries.
    """
    if path and not delivery:
        raise ValueError(f"The delivery at {path} needs a name.")
    dataset = ClaimsDataset(spark, data_dir)
    score_store = IncrementalScoreStore(
        spark, f"{resolve_output_dir(spark, out_dir)}/score_book"
    )
    if delivery:
        deliveries = [
            (
                delivery,
                read_validated_parquet(
                    spark, path or dataset.path(delivery), RAW_CLAIMS
                ),
            )
        ]
    else:
        deliveries = [
            (name, dataset.raw_claims.filter(DELIVERY_FILTERS[name]))
            for name in ARRIVAL_ORDER
        ]
    for name, raw_df in deliveries:
        clean_df = clean_claims(raw_df, dataset)
        score_store.add(name, clean_df, compute_content_digest(clean_df))
    return score_store.scores()


def scores_as_of_year(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write point-in-time snapshots of prescriber scores and segments for each year end."""
    snapshots_df = ClaimsDataset(spark, data_dir).segmented_as_of(SNAPSHOT_YEARS)
    columns = (
        "as_of_year",
        "npi",
        *RFM_COLUMNS,
        *SCORE_COLUMNS,
        "rfm_score",
        "segment",
    )
    path = f"{resolve_output_dir(spark, out_dir)}/snapshots"
    return materialize_table(
        snapshots_df.select(*columns), path, partition_by=["as_of_year"]
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year transitions of prescribers between segments."""
    snapshots_df = ClaimsDataset(spark, data_dir).segmented_as_of(SNAPSHOT_YEARS)
    return history.segment_migration(snapshots_df, SNAPSHOT_YEARS[0])


def segment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each yearly snapshot into the SCD Type 2 segment history table."""
    dataset = ClaimsDataset(spark, data_dir)
    history_store = SegmentHistory(
        spark, f"{resolve_output_dir(spark, out_dir)}/segment_history"
    )
    record_or_verify_fingerprint(
        spark, history_store.table.path, dataset.fingerprint("raw_claims")
    )
    snapshots_df = dataset.segmented_as_of(SNAPSHOT_YEARS)
    for year in SNAPSHOT_YEARS:
        history_store.merge(snapshots_df.filter(col("as_of_year") == year), year)
    return history_store.read()
