"""Skew-aware joins that salt hot keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from rxlantern.runtime import MAX_LOOKUP_ROWS, materialize, pin, get_shuffle_partitions

# A key is hot if its row count exceeds this fraction of an average partition.
_HOT_KEY_PARTITION_FRACTION = 0.5

# Keys with no more rows than this are not worth salting.
_MIN_ROWS_PER_SALT = 100


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    sizes: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` that has few rows per key.

    Supports inner, left, semi and anti joins. A lookup that ``pin`` held in memory is broadcast.
    Otherwise hot keys are salted and their lookup rows are replicated for each salt value. The salt
    hashes ``salt_by`` with the partition ID, so it spreads even duplicate rows and is deterministic
    across retries. Hot keys are detected by counting ``df``, unless ``sizes`` provides a precomputed
    ``count`` per key. These counts affect only load balancing, never the result.

    ``condition`` is an optional additional join predicate on the non-key columns.
    """
    keys = list(keys)
    if lookup.isLocal():
        return join_on_keys(df, broadcast(lookup), keys, how, condition)
    if sizes is None:
        sizes = materialize(df.groupBy(*keys).count())
    hot_keys = _find_hot_keys(sizes.select(struct(*keys).alias("_hot_key"), "count"))
    if hot_keys is None:
        return join_on_keys(df, lookup, keys, how, condition)

    # Generate unique names to avoid collisions with the caller's columns.
    hot_key_col, num_salts_col, salt_col = (f"_{uuid.uuid4().hex}" for _ in range(3))
    hot_keys = broadcast(hot_keys.toDF(hot_key_col, num_salts_col))

    def add_salt(side: DataFrame, salt_expr: Column) -> DataFrame:
        joined = side.join(hot_keys, struct(*keys) == col(hot_key_col), "left")
        return joined.withColumn(salt_col, salt_expr).drop(hot_key_col, num_salts_col)

    num_salts = coalesce(num_salts_col, lit(1))
    salted = add_salt(df, pmod(xxhash64(salt_by, spark_partition_id()), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return join_on_keys(
        salted, replicated_lookup, [*keys, salt_col], how, condition
    ).drop(salt_col)


def join_on_keys(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    """Join on the shared ``keys`` and an optional ``condition``, keeping the key columns of ``df``."""
    if condition is None:
        return df.join(lookup, list(keys), how)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = df.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(*key_aliases.values())


def _find_hot_keys(sizes: DataFrame) -> DataFrame | None:
    """Return the hot keys and their salt counts, or None if there are none or they are not local.

    There are at most twice as many hot keys as shuffle partitions.
    """
    total_rows = sizes.agg(F.sum("count")).first()[0] or 0
    num_buckets = min(
        get_shuffle_partitions(sizes.sparkSession) / _HOT_KEY_PARTITION_FRACTION,
        MAX_LOOKUP_ROWS,
    )
    num_salts = ceil(col("count") / max(total_rows / num_buckets, _MIN_ROWS_PER_SALT))
    hot_keys = pin(
        sizes.select("_hot_key", num_salts.alias("_salts")).filter("_salts > 1")
    )
    return hot_keys if hot_keys.isLocal() and not hot_keys.isEmpty() else None
