"""Import a plain claims extract, such as a pandas export, into a data directory.

An extract has only the source columns, with arbitrary numeric types, and relies on row order.
Spark does not preserve row order, so it is captured once in ``row_id``.
"""

from pyspark.sql import DataFrame, SparkSession

from rxlantern.operators.ranking import with_rank
from rxlantern.runtime import prepare_lookup
from rxlantern.sources import files
from rxlantern.sources.schemas import SOURCE_TYPES, SchemaError
from rxlantern.sources.starter_rules import build_starter_rules
from rxlantern.sources.tables import InputTables

_ROW_INDEX_BITS = 36


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files as raw claims, assigning ``row_id`` by file path and then row index.

    Values that overflow their type become null. ``reported_at`` is the file's modification time.
    """
    extract_df = spark.read.parquet(path)
    if missing_columns := [
        name for name in SOURCE_TYPES if name not in extract_df.columns
    ]:
        raise SchemaError(f"{path} lacks the columns {', '.join(missing_columns)}")
    claims_df = extract_df.select(*SOURCE_TYPES, "_metadata.*")
    file_ranks_df = with_rank(claims_df.select("file_path").distinct(), ["file_path"])
    return claims_df.join(prepare_lookup(file_ranks_df), "file_path").selectExpr(
        f"shiftleft(rank - 1, {_ROW_INDEX_BITS}) + row_index AS row_id",
        *(
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in SOURCE_TYPES.items()
        ),
        "CAST(file_modification_time AS TIMESTAMP_NTZ) AS reported_at",
    )


def import_extract(spark: SparkSession, path: str, data_dir: str) -> None:
    """Write an extract as a new data directory's raw claims and seed any missing rule tables."""
    tables = InputTables(spark, data_dir)
    read_extract(spark, path).write.parquet(tables.path("raw_claims"))
    for name, rules_df in build_starter_rules(spark).items():
        if not files.exists(spark, tables.path(name)):
            rules_df.coalesce(1).write.parquet(tables.path(name))
