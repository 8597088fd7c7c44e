"""Readers for the corpus tables in a data directory and their tokenizers."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxlantern.llm.tokenizing import Vocabulary


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased as ``label``, from the ``labels`` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def read_vocabulary(
    name: str, end_id: int, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load a tokenizer file from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Give tokenizer_dir, or set TOKENIZER_DIR, to the folder with {name}."
        )
    return Vocabulary.from_file(os.path.join(folder, name), end_id)
