"""Incrementally maintained tables. Every update is safe to retry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from rxlantern.operators import corrections, history, running_profiles
from rxlantern.operators.profiles import PROFILE_COLUMNS
from rxlantern.operators.scoring import SCORE_COLUMNS, score_profiles
from rxlantern.runtime import run_in_parallel
from rxlantern.sources import files
from rxlantern.sources.key_filter import KeyFilter
from rxlantern.sources.provenance import InputChangedError, compute_content_digest
from rxlantern.sources.schemas import (
    CLAIM_CORRECTIONS,
    CLEAN_CLAIMS,
    SCORE_FIELDS,
    SOURCE_FIELDS,
)
from rxlantern.sources.sinks import materialize_table
from rxlantern.sources.versioned import AppendTable, KeyedTable


def _is_already_applied(
    applied_digests: dict[str, str], delivery: str, digest: str
) -> bool:
    """Return whether a delivery was already applied. Raise if its digest has changed since."""
    if applied_digests.get(delivery, digest) != digest:
        raise InputChangedError(
            f"Delivery {delivery} was applied before with other rows. "
            "Deliver new claims under a new name, or use a new output folder."
        )
    return delivery in applied_digests


class ClaimArchive:
    """Append-only table of the initial raw claims and subsequent named deliveries."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark, path, f"delivery_no int, row_id bigint, {SOURCE_FIELDS}"
        )

    def open(self, raw_df: DataFrame) -> None:
        """Load ``raw_df`` as delivery 0, unless the archive is already initialized."""
        self.table.append(raw_df.withColumn("delivery_no", lit(0)), version=0)

    def add(self, delivery: str, df: DataFrame) -> int:
        """Append a delivery idempotently and return its delivery number."""
        applied_digests = self.table.note()
        digest = compute_content_digest(df)
        if _is_already_applied(applied_digests, delivery, digest):
            return list(applied_digests).index(delivery) + 1
        delivery_no = len(applied_digests) + 1
        delivery_df = df.withColumn("delivery_no", lit(delivery_no))
        self.table.append(
            delivery_df, delivery_no, note={**applied_digests, delivery: digest}
        )
        return delivery_no

    def read(self, up_to: int) -> DataFrame:
        """Read the claims as of delivery ``up_to``, with a ``row_id`` ordered across deliveries."""
        df = self.table.read(before=up_to + 1)
        return df.withColumn("row_id", struct("delivery_no", "row_id")).drop(
            "delivery_no"
        )


class ClaimLedger:
    """Corrected raw claims keyed by ``row_id``, with a quarantine table for invalid changes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = KeyedTable(
            spark, f"{folder}/ledger", corrections.LEDGER_SCHEMA, ["row_id"]
        )
        self.quarantine = KeyedTable(
            spark,
            f"{folder}/invalid_changes",
            f"{CLAIM_CORRECTIONS}, reason string",
            ["change_id"],
        )

    def open(self, raw_df: DataFrame) -> None:
        """Load ``raw_df`` as version 0, unless the ledger is already initialized."""
        self.table.replace(corrections.init_ledger(raw_df), version=0)

    def apply(self, changes_df: DataFrame) -> None:
        """Merge corrections into the ledger as the next version."""
        version = self.table.next_version()
        self.commit(changes_df, self.updates(changes_df, version), version)

    def updates(self, changes_df: DataFrame, version: int) -> DataFrame:
        """Compute the rows to upsert against the ledger before ``version``, even on a retry."""
        affected_df = self.table.read(
            before=version, among=KeyFilter(changes_df, "row_id")
        )
        return corrections.compute_ledger_updates(affected_df, changes_df)

    def commit(
        self, changes_df: DataFrame, updates_df: DataFrame, version: int
    ) -> None:
        """Upsert the updates derived from ``changes_df`` and quarantine the invalid changes."""
        run_in_parallel(
            self.spark,
            lambda: self.quarantine.upsert(
                corrections.invalid_changes(changes_df), version
            ),
            lambda: self.table.upsert(updates_df, version),
        )

    def claims(self) -> DataFrame:
        return corrections.current_claims(self.table.read())


class IncrementalScoreStore:
    """Prescriber scores, updated incrementally with each delivery of clean claims."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        schema = f"{running_profiles.RUNNING_PROFILE_SCHEMA}, {SCORE_FIELDS}"
        self.table = KeyedTable(spark, f"{folder}/prescribers", schema, ["npi"])

    def add(self, delivery: str, clean_df: DataFrame, digest: str = "") -> bool:
        """Merge a delivery and rescore all prescribers. Return False if it was already applied.

        Raise ``InputChangedError`` if it was applied with a different ``digest``.

        The prescriber table is committed last, together with the delivery name. Drugs written for
        an uncommitted version are never read and are overwritten on retry. They are
        range-partitioned by NPI, and only those of the delivery's prescribers are read.
        """
        applied_digests = self.table.note()
        if _is_already_applied(applied_digests, delivery, digest):
            return False
        version = self.table.next_version()
        *seen_paths, new_path = (
            f"{self.folder}/drugs_seen/{n}" for n in range(version + 1)
        )
        drugs_df = clean_df.select("npi", "drug_name").distinct()
        if seen_paths:
            seen_df = self.spark.read.schema(drugs_df.schema).parquet(*seen_paths)
            drugs_df = drugs_df.join(
                KeyFilter(clean_df, "npi").apply(seen_df), drugs_df.columns, "left_anti"
            )
        delta_df = running_profiles.aggregate_running_profiles(
            clean_df, materialize_table(drugs_df.orderBy("npi"), new_path)
        )
        merged_df = running_profiles.merge(self.table.read(), delta_df)
        scored_df = score_profiles(running_profiles.with_profile_columns(merged_df))
        self.table.replace(
            scored_df, version, note={**applied_digests, delivery: digest}
        )
        return True

    def scores(self) -> DataFrame:
        profiles_df = running_profiles.with_profile_columns(self.table.read())
        return profiles_df.select("npi", *PROFILE_COLUMNS, *SCORE_COLUMNS, "rfm_score")


class SegmentHistory:
    """SCD Type 2 table: one row per prescriber and run of consecutive years in the same segment."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, history.HISTORY_SCHEMA, ["npi", "valid_from"]
        )

    def merge(self, snapshot_df: DataFrame, year: int) -> None:
        """Upsert the segment snapshot for ``year``. Years up to the latest merged are ignored."""
        self.table.upsert(
            history.compute_history_updates(self.read(), snapshot_df, year),
            version=year,
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CleanClaimsByYear:
    """Clean claims partitioned by year, so that each year can be overwritten independently."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def open(self, clean_df: DataFrame) -> None:
        """Load ``clean_df`` unless the table is already loaded, to preserve any restated years."""
        marker_path = f"{self.path}/_LOADED"
        if not files.exists(self.spark, marker_path):
            materialize_table(clean_df, self.path, partition_by=["year"])
            files.write_text(self.spark, marker_path, "")

    def restate(self, clean_df: DataFrame, year: int) -> None:
        """Overwrite the ``year`` partition with that year's rows from ``clean_df``.

        The partition directory is written directly because dynamic partition overwrite would keep
        the old rows if the restated year is empty.
        """
        partition_df = clean_df.filter(col("year") == year).drop("year")
        materialize_table(partition_df, f"{self.path}/year={year}")

    def read(self) -> DataFrame:
        return self.spark.read.schema(CLEAN_CLAIMS).parquet(self.path)
