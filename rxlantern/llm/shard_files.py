"""Directories of binary shard files, written and read by executors and tracked in a Parquet index.

Each task attempt writes to a unique file name, and a file is visible only once it appears in the
index that Spark commits. A failed or speculative task leaves at worst an orphaned file.
"""

import math
import uuid
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rxlantern.sources import files

# Map Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class CorruptDataError(ValueError):
    """Raised when stored data fails an integrity check."""


def prepare_folder(spark: SparkSession, folder: str) -> str:
    """Create the folder and return a fully qualified path that is valid on every executor."""
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def commit_index(index_df: DataFrame, folder: str) -> DataFrame:
    """Run the shard write tasks, then commit and return the index. Fail if one already exists."""
    index_df.write.parquet(f"{folder}/index")
    return read_index(index_df.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/index")


def partition_for_reading(index_df: DataFrame, bytes_per_task: int) -> DataFrame:
    """Range-partition and sort index entries by ``file`` and ``offset``.

    The partition count is based on the size of the referenced data, which Spark cannot see.
    """
    num_entries, total_bytes = index_df.agg(count("*"), F.sum("length")).first()
    parallelism = index_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, min(num_entries, parallelism), math.ceil((total_bytes or 0) / bytes_per_task)
    )
    partitioned_df = index_df.repartitionByRange(num_partitions, "file", "offset")
    return partitioned_df.sortWithinPartitions("file", "offset")


def new_shard_name(suffix: str) -> str:
    """Return a unique file name for the current task. Names sort in partition order."""
    return f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"


def create(folder: str, name: str) -> BinaryIO:
    filesystem, path = _resolve_path(folder, name)
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_sequential(folder: str, name: str) -> BinaryIO:
    filesystem, path = _resolve_path(folder, name)
    return filesystem.open_input_stream(path, compression=None, buffer_size=8 << 20)


def open_random_access(folder: str, name: str) -> NativeFile:
    filesystem, path = _resolve_path(folder, name)
    return filesystem.open_input_file(path)


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = f"{folder}/{name}".partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )
