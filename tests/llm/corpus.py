"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxlantern.runtime import create_local_df

SYLLABLES = "ka lo mi ne ru ta be so vé dü an el or ith pra gu".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "doc_key score predicted features strength fingerprint component_id leader count spans lines "
    "first last hash seed words start end item_id label ids offset length sketch scan matches "
    "content original payload _salt"
).split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 120) -> str:
    """Generate ``count`` random words as ten-word sentences, one sentence per line."""
    tokens = words(seed, count)
    sentences = (" ".join(tokens[i : i + 10]) for i in range(0, count, 10))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


# Exceeds the chunk and segment sizes that the operators use to process text.
LONG_TEXT = prose(999, 200_000)

EDGE_CASE_ROWS = [
    (1, prose(1)),
    (1, prose(1)),
    (2, prose(2)),
    (2, prose(3)),
    (3, None),
    (4, ""),
    (5, " \n\t\r\n"),
    (6, "one"),
    (7, "ÉTÉ à 東京 🙂\x00 <|endoftext|> it's  1,000.50!\r\n"),
    (8, LONG_TEXT),
    (9, prose(1)),
    (-(2**63), prose(4)),
    (2**63 - 1, prose(5)),
    (None, prose(2)),
    (None, prose(6)),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "a.b"])
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Convert rows to tuples and sort them with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def write_data_dir(folder, **tables: tuple[pa.Schema, list[tuple]]) -> str:
    for name, (schema, rows) in tables.items():
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
