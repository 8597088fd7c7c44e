"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA OUT [--resume]

``DATA`` contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage is written as
Parquet under ``OUT`` and read back by the next, so losing an executor never recomputes an earlier
stage. No stage truncates long texts. Extra columns of any name pass through every stage except the
last, and an empty input produces an empty output.
"""

import argparse
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from rxlantern.llm import (
    decontamination,
    line_dedup,
    packing,
    queries,
    simhash,
    toxicity,
)
from rxlantern.llm.tables import read_table, read_vocabulary
from rxlantern.runtime import build_session, log_findings, resolve_output_dir
from rxlantern.sources import files

INPUT_TABLES = ("documents", "labels", "benchmark")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the rows it flags.

    Each row is scored on its text alone, and null text is treated as empty. Null labels are
    ignored. If there are no toxic training examples, all rows are kept.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages, drop documents left empty, and recompute ``n_chars``.

    Null and blank texts are unchanged. Rows with the same id and text get the same result, and rows
    with a null id are ordered last.
    """
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2.

    Null, empty and blank texts form one cluster. Duplicate rows are reduced to one, and a row with
    a null id is kept only if every id in its cluster is null.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept, null and empty benchmark items match nothing, and duplicate rows
    get the same result.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks, with their token ids, packed into sequences of 1,024 tokens.

    Every row is packed, including duplicates and rows with a null id. A null or empty text produces
    only the end-of-text token.
    """
    packed_df = packing.pack(docs, read_vocabulary(*queries.PACKING_TOKENIZER))
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents``, writing each to a new folder, and return the final output.

    Each completed stage writes a manifest, ``<stage>.json``, with its folder and row count. With
    ``resume``, a stage is skipped if the input files and upstream stages are unchanged. Existing
    folders are never overwritten: if the stage's folder exists, the new one gets a build id suffix.
    """
    folder = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    source = files.fingerprint(
        spark, [f"{sf_dir}/{table}.parquet" for table in INPUT_TABLES]
    )
    for name, stage in STAGES:
        manifest = _read_stage_manifest(spark, folder, name) if resume else {}
        if manifest.get("source") != source:
            manifest = _store(stage(spark, docs, sf_dir), folder, name, source)
        log_findings(f"Stage {name}", manifest)
        docs = spark.read.parquet(f"{folder}/{manifest['folder']}")
        source = manifest["build"]
    return docs


def _store(rows: DataFrame, folder: str, name: str, source: str) -> dict:
    """Write a stage's output followed by its manifest, and return the manifest."""
    spark = rows.sparkSession
    build_id = uuid.uuid4().hex
    stage_dir = (
        f"{name}-{build_id}" if files.exists(spark, f"{folder}/{name}") else name
    )
    rows.write.parquet(f"{folder}/{stage_dir}")
    row_count = spark.read.parquet(f"{folder}/{stage_dir}").count()
    manifest = {
        "folder": stage_dir,
        "rows": row_count,
        "source": source,
        "build": build_id,
    }
    files.write_json(spark, f"{folder}/{name}.json", manifest)
    return manifest


def _read_stage_manifest(spark: SparkSession, folder: str, name: str) -> dict:
    """Return a stage's manifest, or ``{}`` if it is missing or truncated or its data is gone."""
    if not files.exists(spark, f"{folder}/{name}.json"):
        return {}
    try:
        manifest = files.read_json(spark, f"{folder}/{name}.json")
    except json.JSONDecodeError:
        return {}
    return manifest if files.exists(spark, f"{folder}/{manifest['folder']}") else {}


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("data", help="folder of the input tables")
    parser.add_argument("out", help="folder for the stages")
    parser.add_argument(
        "--resume", action="store_true", help="keep stages that are up to date"
    )
    arguments = parser.parse_args()
    run(
        build_session("corpus_pipeline"),
        arguments.data,
        arguments.out,
        arguments.resume,
    )
