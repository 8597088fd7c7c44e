"""Replay a stored table through a streaming job, for backfills and recovery testing.

The table is split into batches that are moved into the job's input directory one at a time. The job
is stopped after the first batch and resumes from its checkpoint, as it would after a failure.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64

from rxlantern.runtime import run_in_parallel
from rxlantern.sources import files
from rxlantern.sources.tables import InputTables
from rxlantern.streaming import jobs

NUM_DELIVERIES = 3


def split_by_hash(
    rows: DataFrame, key: str, num_batches: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows into batches by the hash of ``key``, in no particular order."""
    batch_index = pmod(xxhash64(key), lit(num_batches))
    return [rows.filter(batch_index == i) for i in range(num_batches)]


def split_by_range(
    rows: DataFrame, key: str, num_batches: int = NUM_DELIVERIES
) -> list[DataFrame]:
    """Split rows into batches of roughly equal size by ascending ranges of ``key``."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = rows.agg(percentile_approx(key, quantiles, 100)).first()[0] or []
    batch_index = sum(((col(key) > bound).cast("int") for bound in bounds), lit(0))
    return [rows.filter(batch_index == i) for i in range(num_batches)]


def replay(job: jobs.StreamJob, batches: Sequence[DataFrame]) -> DataFrame:
    """Feed each DataFrame as one micro-batch to a job that has not run yet, and return its output."""
    spark = job.spark
    staging_dir = f"{job.folder}/waiting"
    input_dir = f"{job.folder}/inbox"
    if files.exists(spark, job.folder):
        raise FileExistsError(
            f"{job.folder} is in use; a replay into it would count rows twice."
        )
    batch_ids = range(len(batches))
    run_in_parallel(
        spark,
        *(partial(batches[i].write.parquet, f"{staging_dir}/{i}") for i in batch_ids),
    )
    files.make_folder(spark, input_dir)
    for run_batch_ids in (batch_ids[:1], batch_ids[1:]):
        query = job.start(jobs.read_parquet_stream(spark, input_dir, job.input_schema))
        try:
            for batch_id in run_batch_ids:
                files.move(
                    spark, f"{staging_dir}/{batch_id}", f"{input_dir}/{batch_id}"
                )
                query.processAllAvailable()
        finally:
            query.stop()
    return job.result()


def stream_clean_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean claims as they arrive and append each to the clean table exactly once."""
    job = jobs.CleanClaimsJob(InputTables(spark, data_dir), out_dir)
    return replay(job, split_by_hash(job.tables.raw_claims, "row_id"))


def stream_prescriber_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update prescriber profiles incrementally as claims arrive."""
    job = jobs.PrescriberProfilesJob(InputTables(spark, data_dir), out_dir)
    return replay(job, split_by_hash(job.tables.raw_claims, "row_id"))


def stream_brand_generic_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the brand and generic share per territory and year as claims arrive."""
    job = jobs.BrandGenericShareJob(InputTables(spark, data_dir), out_dir)
    return replay(job, split_by_hash(job.tables.raw_claims, "row_id"))


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track weekly counts of late claims and of rejected claims by reason."""
    job = jobs.QualityMonitorJob(InputTables(spark, data_dir), out_dir)
    return replay(job, split_by_hash(job.tables.raw_claims, "row_id"))


def stream_drop_resent_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate re-sent claims as they arrive, so that each is counted once."""
    job = jobs.DeduplicateClaimsJob(InputTables(spark, data_dir), out_dir)
    return replay(job, split_by_range(job.tables.raw_claims, "row_id"))


def stream_returning_prescribers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table of prescribers who reactivated after a period of inactivity."""
    job = jobs.ReturningPrescribersJob(InputTables(spark, data_dir), out_dir)
    return replay(job, split_by_hash(job.tables.raw_claims, "row_id"))


def stream_apply_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply corrections as they arrive and update each prescriber's annual totals."""
    job = jobs.ApplyCorrectionsJob(InputTables(spark, data_dir), out_dir)
    return replay(job, split_by_hash(job.tables.claim_corrections, "change_id"))
