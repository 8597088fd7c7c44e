"""Helpers for running NumPy and Arrow code on the executors over bounded chunks of text."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

import rxlantern
from rxlantern.llm.documents import text_or_empty
from rxlantern.runtime import resolve_output_dir
from rxlantern.sources import files

CHUNK_BYTES = 1 << 20

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    package_dir = Path(rxlantern.__file__).parent
    with _ship_lock:
        if spark.sparkContext not in _shipped_contexts and package_dir.is_dir():
            zip_path = files.qualify_path(
                spark, f"{resolve_output_dir(spark, None)}/rxlantern-workers.zip"
            )
            files.write_bytes(spark, zip_path, _zip_package(package_dir))
            spark.sparkContext.addPyFile(zip_path)
            _shipped_contexts.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def chunk_bounds(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterable[tuple[int, int]]:
    """Return (start, end) bounds that split a string or binary array into chunks.

    Each chunk holds about ``chunk_bytes``. Individual values are never split.
    """
    lengths = pc.binary_length(values).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    return pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    )


def map_columns(
    func: Callable[..., pa.Array], result_type: pa.DataType, *columns: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing one array for each of ``columns``.

    The function must be deterministic. The UDF is marked nondeterministic only to stop Spark from
    evaluating it a second time for a filter on its result.
    """
    ship_package(SparkSession.active())

    def apply(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()(*columns)


def map_texts(
    func: Callable[[pa.StringArray], object],
    result_type: pa.DataType,
    text_col: Column | str,
) -> Column:
    """Apply ``func`` to chunks of whole texts, after normalising them with ``text_or_empty``."""

    def apply(texts: pa.StringArray) -> pa.Array:
        results = (func(texts[start:end]) for start, end in chunk_bounds(texts))
        return pa.concat_arrays([pa.array(result, result_type) for result in results])

    return map_columns(apply, result_type, text_or_empty(text_col))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches that match ``schema``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def as_bytes(texts: pa.StringArray) -> list[bytes]:
    """Return the texts as UTF-8 bytes without decoding them."""
    return texts.cast(pa.binary()).to_pylist()


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty list of tuples to an Arrow record batch."""
    return pa.record_batch(
        [list(column) for column in zip(*rows, strict=True)], schema=schema
    )
