"""Tests that duplicate (doc_id, text) rows do not cause task skew, even if they dominate a table."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rxlantern.llm import decontamination, documents, line_dedup, simhash
from tests.llm.corpus import prose, with_conflicting_columns
from tests.llm.test_decontamination import make_benchmark_df

ROWS, COPIES = 4000, 3600
PASSAGE = prose(1, 30)


def emptied(docs: DataFrame) -> DataFrame:
    return line_dedup.deduplicate_lines(docs).filter("text = ''")


def reported(docs: DataFrame) -> DataFrame:
    benchmark_df = make_benchmark_df(docs.sparkSession, [(1, PASSAGE)])
    return decontamination.contamination_report(docs, benchmark_df).filter(
        "contaminated"
    )


@pytest.mark.parametrize(
    ("operator", "expected_rows"),
    [
        (emptied, COPIES),
        (reported, COPIES + 1),
        (simhash.drop_near_duplicates, ROWS - COPIES),
    ],
)
def test_duplicate_rows_with_null_ids_do_not_skew_shuffles(
    spark, monkeypatch, uncoalesced, shuffle_reads, operator, expected_rows
):
    monkeypatch.setattr(documents, "MAX_BROADCAST_KEYS", 0)
    ids_df = spark.range(0, ROWS, numPartitions=24).selectExpr(
        "if(id % 10 = 0, id, NULL) AS doc_id"
    )
    text_col = when(col("doc_id") > 0, col("doc_id").cast("string")).otherwise(PASSAGE)
    docs_df = with_conflicting_columns(ids_df.withColumn("text", text_col))
    result_rows = []
    stage_reads = shuffle_reads(lambda: result_rows.extend(operator(docs_df).collect()))
    large_stages = [
        task_reads for task_reads in stage_reads if sum(task_reads) >= COPIES
    ]
    assert len(result_rows) == expected_rows
    assert large_stages and all(
        max(task_reads) < COPIES / 2 for task_reads in large_stages
    )
