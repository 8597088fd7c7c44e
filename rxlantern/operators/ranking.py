"""Exact ranks, quantile bins and medians for groups of any size.

A window function sorts a whole group in one task, which does not scale to groups such as all
prescribers or the largest territory. These operators distribute each group across the cluster.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from rxlantern.runtime import prepare_lookup, broadcast_if_small, materialize, pin

# Maximum number of rows to sort in a single task.
MAX_WINDOW_ROWS = 100_000

# Resolution of the log-scale histogram: each bucket (band) has a relative width of 1/128, or 0.8%.
_BANDS_PER_LOG_UNIT = 128


def null_safe_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` with null-safe equality, so null keys match as in ``groupBy``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = rows.join(other.withColumnsRenamed(key_aliases), expr(join_condition))
    return joined.drop(*key_aliases.values())


def top_k_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so a group of any size shuffles at most ``k``
    rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(col(rank_column) <= k)


def with_rank(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    accumulate: str | None = None,
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``.

    ``order_by`` must have no ties. If ``accumulate`` names a column, also add its cumulative sum
    as ``running_total`` and its group sum as ``group_total``.

    Rows are range-partitioned and numbered within each partition. A row's rank is that number plus
    its group's row count in earlier partitions. Partition boundaries are sampled, so the sorted
    rows are checkpointed to ensure that the counts and the rows use the same boundaries.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
            "0 AS _table",
        )
    )
    keys = ["_table", *by]
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy("_range")
    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        count("*").alias("_rows"),
        F.min("_place").alias("_start"),
        F.sum(accumulate or lit(0)).alias("_sum"),
    )
    offsets = partition_stats.select(
        *by,
        "_range",
        (F.sum("_rows").over(cumulative_window) - expr("_rows + _start - 1")).alias(
            "_shift"
        ),
        (F.sum("_sum").over(cumulative_window) - col("_sum")).alias("_carried"),
        F.sum("_rows").over(group_window).alias("group_size"),
        F.sum("_sum").over(group_window).alias("group_total"),
    )
    new_columns = [expr("_place + _shift AS rank"), "group_size"]
    if accumulate:
        partition_running_total = F.sum(accumulate).over(
            Window.partitionBy(*by, "_range").orderBy("_place")
        )
        new_columns += [
            (col("_carried") + partition_running_total).alias("running_total"),
            "group_total",
        ]
    return null_safe_join(partitioned, prepare_lookup(offsets), [*by, "_range"]).select(
        *rows.columns, *new_columns
    )


def find_values_at_ranks(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    ranks_fn: Callable[[Column], Sequence[Column]],
    tiebreak: str | None = None,
) -> DataFrame:
    """Find the values at a few ascending ranks in each group, without fully sorting the groups.

    ``ranks_fn`` maps a group's size to the target ranks. The result has one row per group and
    rank, with ``by``, ``pick`` (the 0-based index into the target ranks), ``value`` and, if given,
    the unique ``tiebreak`` that distinguishes equal values. Values must be finite and non-null.

    A histogram locates the bucket containing each rank, and only those buckets are sorted. If any
    of them is too large for a single task, they are sorted with ``with_rank`` instead of a window.
    """
    order_by = [value, tiebreak] if tiebreak else [value]
    bucket_expr = f"floor(sign(`{value}`) * log1p(abs(`{value}`)) * {_BANDS_PER_LOG_UNIT}) AS _band"
    bucketed = rows.selectExpr(*by, *order_by, bucket_expr)
    group_window = Window.partitionBy(*by)
    target_buckets = pin(
        bucketed.groupBy(*by, "_band")
        .count()
        .withColumns(
            {
                "_last": F.sum("count").over(group_window.orderBy("_band")),
                "_size": F.sum("count").over(group_window),
            }
        )
        .select("*", posexplode(array(*ranks_fn(col("_size")))).alias("pick", "_rank"))
        .selectExpr(
            *by, "_band", "count", "pick", "_rank - (_last - count) AS _rank_in_band"
        )
        .filter("_rank_in_band BETWEEN 1 AND count")
    )
    candidates = null_safe_join(
        bucketed, broadcast_if_small(target_buckets), [*by, "_band"]
    )
    if tiebreak:
        candidates = candidates.withColumn("count", lit(1))
    else:
        candidates = candidates.groupBy(*by, "pick", "_rank_in_band", value).count()
    if target_buckets.filter(f"count > {MAX_WINDOW_ROWS}").isEmpty():
        bucket_window = Window.partitionBy(*by, "pick").orderBy(*order_by)
        cumulative_counts = candidates.withColumn(
            "running_total", F.sum("count").over(bucket_window)
        )
    else:
        cumulative_counts = with_rank(
            candidates, order_by, [*by, "pick"], accumulate="count"
        )
    matches = cumulative_counts.filter(
        "running_total - _rank_in_band BETWEEN 0 AND count - 1"
    )
    return matches.select(*by, "pick", *order_by)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def compute_medians(rows: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``median``, averaging the two middle values for an even count."""

    def median_ranks(size: Column) -> list[Column]:
        return [_integer_divide(size + 1, 2), _integer_divide(size + 2, 2)]

    middle_rows = find_values_at_ranks(rows, value, by, median_ranks)
    return middle_rows.groupBy(*by).agg(avg(value).alias("median"))


def quantile_bin(rank: Column, size: Column, num_bins: int) -> Column:
    """Return a rank's quantile bin: ``ceil(num_bins * (rank - 1) / (size - 1))``, at least 1.

    Unlike ``ntile``, which assigns remainder rows to the lowest bins, this splits at the quantiles.
    """
    rounded_up = _integer_divide(num_bins * (rank - 1) + size - 2, size - 1)
    return when(rank > 1, rounded_up).otherwise(1).cast("int")


def with_quantile_bins(
    rows: DataFrame,
    columns: Mapping[str, str],
    tiebreak: str,
    by: Sequence[str] = (),
    num_bins: int = 4,
) -> DataFrame:
    """Add the ``quantile_bin`` of each measure; ``columns`` maps measures to output column names.

    Ties are broken by ascending ``tiebreak``. Only the upper boundary of each bin is looked up and
    every row is compared against the boundaries, so ``rows`` is neither sorted nor shuffled. It is
    scanned three times and should be stored or checkpointed.
    """

    def boundary_ranks(size: Column) -> list[Column]:
        return [
            _integer_divide((size - 1) * bin_no, num_bins) + 1
            for bin_no in range(1, num_bins)
        ]

    def build_sort_key(measure_index: int, measure: str) -> Column:
        fields = f"{measure_index} AS _measure, double(`{measure}`) AS _value, `{tiebreak}` AS _key"
        return expr(f"struct({fields})")

    sort_keys = [build_sort_key(i, measure) for i, measure in enumerate(columns)]
    unpivoted = rows.select(*by, inline(array(*sort_keys)))
    boundaries = find_values_at_ranks(
        unpivoted, "_value", [*by, "_measure"], boundary_ranks, tiebreak="_key"
    )

    def assign_bin(measure_index: int) -> Column:
        measure_boundaries = (
            get("_limits", measure_index * (num_bins - 1) + i)
            for i in range(num_bins - 1)
        )
        return sum(
            (
                (sort_keys[measure_index] > boundary).cast("int")
                for boundary in measure_boundaries
            ),
            lit(1),
        )

    bin_columns = {name: assign_bin(i) for i, name in enumerate(columns.values())}
    return (
        _with_bin_boundaries(rows, boundaries, by)
        .withColumns(bin_columns)
        .drop("_limits")
    )


def _with_bin_boundaries(
    rows: DataFrame, boundaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``_limits``, a small array of the group's bin boundaries by measure, value and key."""
    fields = ("_measure", "_value", "_key")
    if by:
        sorted_boundaries = sort_array(collect_list(struct(*fields))).alias("_limits")
        return null_safe_join(
            rows, prepare_lookup(boundaries.groupBy(*by).agg(sorted_boundaries)), by
        )
    global_boundaries = boundaries.select(*fields)
    boundaries_json = json.dumps(
        [boundary.asDict() for boundary in sorted(global_boundaries.collect())]
    )
    return rows.withColumn(
        "_limits", from_json(lit(boundaries_json), ArrayType(global_boundaries.schema))
    )
