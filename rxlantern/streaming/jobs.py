"""Streaming jobs. Each consumes a streaming DataFrame and maintains its tables in one directory.

Claims can arrive years late and all must be counted, so there are no watermarks and state is never
evicted. State is stored in RocksDB, off the executor heap. Each micro-batch is written under a
version derived from its batch ID, so retrying a batch after a failure is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from rxlantern.functions.amounts import to_dollars
from rxlantern.operators import cleaning, corrections, quality, running_profiles, trends
from rxlantern.operators.cleaning import VALIDITY_RULES
from rxlantern.operators.reports import with_share_of_voice
from rxlantern.plans.stores import ClaimLedger
from rxlantern.runtime import (
    run_in_parallel,
    is_single_machine,
    materialize,
    resolve_output_dir,
)
from rxlantern.sources import files, schemas
from rxlantern.sources.key_filter import KeyFilter
from rxlantern.sources.provenance import record_or_verify_fingerprint
from rxlantern.sources.tables import InputTables
from rxlantern.sources.versioned import AppendTable, KeyedTable

# Maximum number of drugs in each profile's state bitmap (128 bytes). Others are counted by name.
MAX_DRUG_BITS = 1024

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Hash aggregation of sets falls back to sorting after 128 groups; sorting up front is cheaper.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}


def read_parquet_stream(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories, using an explicit schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    Unlike an aggregation, a streaming ``distinct`` has no map-side combine, so every duplicate of a
    frequent row would be shuffled to one task. Each Arrow batch is deduplicated first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).distinct()


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults to queries started in this block, unless set on the session.

    Each shuffle partition has its own state store, so the default 200 is excessive on one machine.
    """
    settings = dict(_STATE_STORE_SETTINGS)
    if is_single_machine(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """Base class for jobs that can be stopped at any time and restarted on the same ``out_dir``.

    ``tables`` provides the static inputs, such as the rule tables. Output table versions are tied
    to the checkpoint's batch IDs, so the job's ``folder`` must be kept or deleted as a whole.
    """

    name: str
    input_schema = schemas.RAW_CLAIMS

    def __init__(self, tables: InputTables, out_dir: str | None = None):
        self.spark = tables.spark
        self.tables = tables
        self.folder = f"{resolve_output_dir(self.spark, out_dir)}/live/{self.name}"

    @abstractmethod
    def start(self, stream_df: DataFrame) -> StreamingQuery:
        """Start or resume the job on a stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of its latest micro-batch."""

    def _run(
        self,
        rows: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        writer = rows.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        with _use_state_store_settings(rows.sparkSession):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def _run_stateful(
        self,
        rows: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], bool],
    ) -> StreamingQuery:
        """Run a stateful query. ``write_batch`` returns False if the batch was already committed."""

        def write_or_drain(batch_df: DataFrame, batch_id: int) -> None:
            # Spark commits state only when the batch is evaluated, so a replayed one must still run.
            if not write_batch(batch_df, batch_id):
                batch_df.write.format("noop").mode("append").save()

        return self._run(rows, output_mode, write_or_drain)


class CleanClaimsJob(StreamJob):
    """Appends valid claims to the clean table and quarantines the rest with rejection reasons."""

    name = "clean_claims"

    def __init__(self, tables: InputTables, out_dir: str | None = None):
        super().__init__(tables, out_dir)
        self.clean = AppendTable(
            self.spark, f"{self.folder}/clean", schemas.CLEAN_CLAIMS
        )
        rejected_schema = f"{schemas.RAW_CLAIMS}, reason string, all_reasons string"
        self.quarantine = AppendTable(
            self.spark, f"{self.folder}/rejected", rejected_schema
        )

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        return self._run(stream_df, "append", self._store)

    def _store(self, raw_df: DataFrame, batch_id: int) -> None:
        run_in_parallel(
            self.spark,
            lambda: self.clean.append(
                cleaning.clean_claims(raw_df, self.tables), batch_id
            ),
            lambda: self.quarantine.append(cleaning.rejected_claims(raw_df), batch_id),
        )

    def result(self) -> DataFrame:
        return self.clean.read()


class PrescriberProfilesJob(StreamJob):
    """Keeps a running profile per prescriber in state and upserts those changed by each batch.

    Each profile tracks catalog drugs in a bitmap. Only drugs outside the bitmap need a state entry
    per prescriber, plus a lookup in every batch. Both methods give exact distinct counts.
    """

    name = "profiles"

    def __init__(self, tables: InputTables, out_dir: str | None = None):
        super().__init__(tables, out_dir)
        self.profiles = KeyedTable(
            self.spark, f"{self.folder}/profiles", schemas.PROFILES, ["npi"]
        )

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        layout = self._state_layout()
        bitmap = running_profiles.DrugBitmap(layout["drugs"])
        state_key = col("npi").cast(layout["key_type"])
        clean_df = cleaning.clean_claims(stream_df, self.tables).withColumn(
            "npi", state_key
        )
        drugs_df = cleaning.clean_claims(stream_df, self.tables, ["npi", "drug_name"])
        new_drugs_df = deduplicate_stream(bitmap.unmarked(drugs_df)).withColumn(
            "npi", state_key
        )
        agg_df = running_profiles.aggregate_running_profiles(
            bitmap.mark(clean_df), new_drugs_df, bitmap.words
        )
        agg_df = agg_df.withColumn("npi", col("npi").cast("bigint"))
        profile_updates_df = running_profiles.with_profile_columns(agg_df)
        return self._run_stateful(profile_updates_df, "update", self.profiles.upsert)

    def _state_layout(self) -> dict:
        """Return the bitmap's drug list and the state key type, both fixed at the first start.

        Persisting the layout lets the catalog change between restarts. A checkpoint created without
        a layout keeps its original state format. Sorted string keys match RocksDB's byte order, so
        each batch accesses state sequentially, whereas numeric keys would cause random access.
        """
        path = f"{self.folder}/state_layout.json"
        if not files.exists(self.spark, path):
            if files.exists(self.spark, f"{self.folder}/checkpoint"):
                return {"drugs": [], "key_type": "bigint"}
            drugs = self.tables.drug_catalog.orderBy("drug_name").take(MAX_DRUG_BITS)
            layout = {"drugs": [drug.drug_name for drug in drugs], "key_type": "string"}
            files.write_json(self.spark, f"{path}.pending", layout)
            files.move(self.spark, f"{path}.pending", path)
        return files.read_json(self.spark, path)

    def result(self) -> DataFrame:
        return self.profiles.read()


class BrandGenericShareJob(StreamJob):
    """Maintains share of voice per territory, year and drug type, with exact prescriber counts.

    Streaming does not support distinct aggregations, so prescribers are deduplicated within each
    group and then counted.
    """

    name = "share_of_voice"

    def __init__(self, tables: InputTables, out_dir: str | None = None):
        super().__init__(tables, out_dir)
        self.report = KeyedTable(
            self.spark,
            f"{self.folder}/share_of_voice",
            "territory string, year int, drug_type string, "
            "hcp_count bigint, total_claims bigint, sov_pct double",
            ["territory", "year", "drug_type"],
        )

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        group_cols = self.report.keys
        clean_df = cleaning.clean_claims(
            stream_df, self.tables, [*group_cols, "npi", "total_claim_count"]
        )
        new_prescribers_df = deduplicate_stream(clean_df.select(*group_cols, "npi"))
        totals_df = (
            clean_df.drop("npi")
            .unionByName(new_prescribers_df, allowMissingColumns=True)
            .groupBy(*group_cols)
            .agg(
                count("npi").alias("hcp_count"),
                F.sum("total_claim_count").alias("total_claims"),
            )
        )
        return self._run_stateful(totals_df, "complete", self._store)

    def _store(self, totals_df: DataFrame, batch_id: int) -> bool:
        return self.report.replace(
            with_share_of_voice(totals_df, ["territory", "year"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.report.read()


class QualityMonitorJob(StreamJob):
    """Maintains rejected and late claim counts per reporting week, including past weeks."""

    name = "quality"

    def __init__(self, tables: InputTables, out_dir: str | None = None):
        super().__init__(tables, out_dir)
        count_cols = ("row_count", *VALIDITY_RULES, "clean_rows", "late_reports")
        schema = "week_start date, " + ", ".join(
            f"{name} bigint" for name in count_cols
        )
        self.weeks = KeyedTable(
            self.spark, f"{self.folder}/weeks", schema, ["week_start"]
        )

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        return self._run_stateful(
            quality.compute_weekly_quality(stream_df), "update", self.weeks.upsert
        )

    def result(self) -> DataFrame:
        return self.weeks.read()


class DeduplicateClaimsJob(StreamJob):
    """Appends the first occurrence of each valid claim and drops duplicates, however late.

    State holds a SHA-256 digest of each claim rather than its contents. ``dropDuplicates`` would
    keep an arbitrary duplicate within a batch, so an aggregation keeps the lowest ``row_id``
    instead. A claim is new when its earliest and latest batch timestamps are equal. Full rows
    bypass the state store and are semi-joined to the new IDs in each batch.
    """

    name = "first_sends"

    def __init__(self, tables: InputTables, out_dir: str | None = None):
        super().__init__(tables, out_dir)
        schema = f"row_id bigint, {schemas.SOURCE_FIELDS}"
        self.claims = AppendTable(self.spark, f"{self.folder}/first_sends", schema)

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        valid_df = cleaning.filter_valid_claims(stream_df).select(*self.claims.columns)
        # JSON includes field names and omits nulls, so distinct claims never serialize identically.
        digest = unhex(sha2(to_json(struct(*schemas.SOURCE_COLUMNS)), 256))
        new_ids_df = (
            valid_df.select(
                digest.alias("digest"), "row_id", current_timestamp().alias("batch")
            )
            .groupBy("digest")
            .agg(
                F.min("row_id").alias("new_id"),
                (F.min("batch") == F.max("batch")).alias("new"),
            )
            .filter("new")
            .select("new_id")
        )
        combined_df = valid_df.unionByName(new_ids_df, allowMissingColumns=True)
        return self._run(combined_df, "update", self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = materialize(batch_df)
        new_ids_df = combined_df.selectExpr("new_id AS row_id").dropna()
        self.claims.append(
            combined_df.dropna(subset="row_id").join(new_ids_df, "row_id", "semi"),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.claims.read()


class ReturningPrescribersJob(StreamJob):
    """Maintains prescriber reactivations. A late claim can update or delete an existing row."""

    name = "returns"

    def __init__(self, tables: InputTables, out_dir: str | None = None):
        super().__init__(tables, out_dir)
        spend_schema = "npi bigint, year int, annual_cents bigint"
        self.spend = KeyedTable(
            self.spark, f"{self.folder}/spend", spend_schema, ["npi", "year"]
        )
        self.returns = KeyedTable(
            self.spark,
            f"{self.folder}/returns",
            "npi bigint, return_year int, last_year int, years_away int, "
            "prior_volume double, return_volume double",
            ["npi", "return_year"],
        )

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        spend_updates_df = trends.annual_spend(cleaning.filter_valid_claims(stream_df))
        return self._run_stateful(spend_updates_df, "update", self._store)

    def _store(self, spend_updates_df: DataFrame, batch_id: int) -> bool:
        """Recompute reactivations for the batch's prescribers and delete stale rows."""
        was_written = self.spend.upsert(spend_updates_df, batch_id)
        npi_filter = KeyFilter(self.spend.changes(batch_id), "npi")
        reactivations_df = trends.find_reactivations(self.spend.read(among=npi_filter))
        existing_keys_df = self.returns.read(among=npi_filter).select(
            *self.returns.keys
        )
        changes_df = reactivations_df.join(existing_keys_df, self.returns.keys, "full")
        self.returns.upsert(changes_df, batch_id, delete_if="last_year IS NULL")
        return was_written

    def result(self) -> DataFrame:
        return self.returns.read()


class ApplyCorrectionsJob(StreamJob):
    """Applies incoming corrections to the raw claims and incrementally updates annual totals."""

    name = "corrections"
    input_schema = schemas.CLAIM_CORRECTIONS

    def __init__(self, tables: InputTables, out_dir: str | None = None):
        super().__init__(tables, out_dir)
        self.ledger = ClaimLedger(self.spark, self.folder)
        self.totals = KeyedTable(
            self.spark,
            f"{self.folder}/annual_totals",
            "npi bigint, year int, row_count bigint, annual_claims bigint, annual_cents bigint",
            ["npi", "year"],
        )

    def start(self, stream_df: DataFrame) -> StreamingQuery:
        raw_df = self.tables.raw_claims
        record_or_verify_fingerprint(
            self.spark, self.ledger.table.path, self.tables.fingerprint("raw_claims")
        )
        run_in_parallel(
            self.spark,
            lambda: self.ledger.open(raw_df),
            lambda: self.totals.replace(corrections.annual_totals(raw_df), version=0),
        )
        return self._run(stream_df, "append", self._store)

    def _store(self, changes_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        updates_df = materialize(self.ledger.updates(changes_df, version))
        npi_filter = KeyFilter(corrections.updated_prescribers(updates_df), "npi")
        totals_df = corrections.compute_updated_totals(
            self.totals.read(version, npi_filter), updates_df
        )
        run_in_parallel(
            self.spark,
            lambda: self.ledger.commit(changes_df, updates_df, version),
            lambda: self.totals.upsert(totals_df, version, delete_if="row_count = 0"),
        )

    def result(self) -> DataFrame:
        totals_df = self.totals.read().withColumn(
            "annual_cost", to_dollars(col("annual_cents"))
        )
        return totals_df.drop("annual_cents")
