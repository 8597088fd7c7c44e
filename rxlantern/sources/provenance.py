"""Fingerprint checks that ensure a stored table is only updated from its original input."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, struct, to_json, xxhash64

from rxlantern.sources import files


class InputChangedError(RuntimeError):
    """A stored table was built from different input, so reusing it would give stale results."""


def record_or_verify_fingerprint(
    spark: SparkSession, table_path: str, fingerprint: str
) -> None:
    """Record a table's input fingerprint in a sidecar file, or verify it if already recorded."""
    parent_dir, table_name = posixpath.split(table_path)
    sidecar_path = f"{parent_dir}/_made_from/{table_name}"
    stored_fingerprint = (
        files.read_text(spark, sidecar_path)
        if files.exists(spark, sidecar_path)
        else ""
    )
    if not stored_fingerprint:
        files.write_text(spark, sidecar_path, fingerprint)
    elif stored_fingerprint != fingerprint:
        raise InputChangedError(
            f"{table_path} was started from other input files. Use a new output folder for these."
        )


def compute_content_digest(df: DataFrame) -> str:
    """Hash all rows, including duplicates, independently of row order and file layout."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(20, 0)")
    return df.agg(concat_ws(":", count("*"), F.sum(row_hash))).first()[0]
