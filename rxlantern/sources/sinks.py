"""Parquet sinks for downstream jobs and CSV sinks for end users. All writes use overwrite mode."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from rxlantern.functions.text import format_plain_number

# Multiline CSV is not splittable, so one task reads each file. This many claims are about 30 MB.
CSV_ROWS_PER_FILE = 250_000

# Use RFC 4180 quoting and preserve whitespace. Spark defaults to backslash escapes and trimming.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def materialize_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so downstream steps do not recompute it."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, empty fields for nulls and no scientific notation.

    Sort order is preserved when the files are read in name order. A local DataFrame is coalesced
    to one partition. Files hold at most ``CSV_ROWS_PER_FILE`` rows, unless the session sets
    ``spark.sql.files.maxRecordsPerFile``.
    """
    session_limit = int(df.sparkSession.conf.get("spark.sql.files.maxRecordsPerFile"))
    formatted_cols = {
        name: format_plain_number(col(name))
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    output_df = df.coalesce(1) if df.isLocal() else df
    writer = output_df.withColumns(formatted_cols).write.mode("overwrite")
    writer = writer.option(
        "maxRecordsPerFile", session_limit if session_limit > 0 else CSV_ROWS_PER_FILE
    )
    writer.options(nullValue="", emptyValue="", **_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files written by ``write_csv``. Without a schema, all columns are strings."""
    return spark.read.options(multiLine=True, lineSep="\n", **_CSV_OPTIONS).csv(
        path, schema
    )
