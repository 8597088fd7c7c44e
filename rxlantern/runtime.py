"""Spark session setup, shared scratch space and helpers for materializing DataFrames."""

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_LOOKUP_ROWS = 50_000

# Optional tuning that no job depends on. These settings must be applied at session startup.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(app_name: str = "rxlantern") -> SparkSession:
    """Build the CLI's SparkSession. Master, memory and partitions come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def log_findings(subject: str, findings: dict) -> None:
    """Log a job's findings as JSON. A False value is a failed check and triggers a warning."""
    has_failed_check = any(value is False for value in findings.values())
    level = logging.WARNING if has_failed_check else logging.INFO
    logging.getLogger("rxlantern").log(level, "%s: %s", subject, json.dumps(findings))


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that all executors share for intermediate data: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="rxlantern-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path in the shared scratch space."""
    return out_dir or f"{get_scratch_root(spark)}/rxlantern-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, which survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a JVM local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def pin(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is expected to be small.

    Up to ``MAX_LOOKUP_ROWS`` rows are held in driver memory. A larger DataFrame is recomputed and
    checkpointed, so exceeding the threshold costs time but is not an error.
    """
    head_rows = rows.take(MAX_LOOKUP_ROWS + 1)
    if len(head_rows) > MAX_LOOKUP_ROWS:
        return materialize(rows)
    return create_local_df(rows.sparkSession, head_rows, rows.schema.toDDL())


def broadcast_if_small(pinned_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``pin`` held the table in memory. Otherwise Spark may shuffle it."""
    return broadcast(pinned_df) if pinned_df.isLocal() else pinned_df


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table for a join, and broadcast it if it is small enough."""
    return broadcast_if_small(pin(rows))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
