"""Standard reports on scored prescribers and clean claims."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    lit,
    sort_array,
    struct,
)

from rxlantern.functions.amounts import (
    to_cents,
    to_dollars,
    ratio_half_even,
    ratio_half_up,
    sum_dollars,
    to_wide_decimal,
)
from rxlantern.functions.scores import score_to_thousandths
from rxlantern.operators.clustering import SEGMENTS, segment_order
from rxlantern.operators.profiles import RFM_COLUMNS, Describe, as_they_are
from rxlantern.operators.winback import is_winback_candidate

CORE_SPECIALTIES = ("Cardiology", "Internal Medicine", "Endocrinology")
_PRESCRIBER_COLUMNS = ("npi", "last_name", "specialty", "state", "territory")


class Report(NamedTuple):
    """A report's rows and their display order, which has no ties."""

    rows: DataFrame
    order: list[Column]

    def ordered(self) -> DataFrame:
        return self.rows.orderBy(*self.order)

    def top(self, k: int) -> "Report":
        return Report(self.ordered().limit(k), self.order)


def _mean_score() -> Column:
    """Aggregate the mean ``rfm_score``, rounded to 3 decimal places."""
    return ratio_half_up(F.sum(score_to_thousandths()), count("*") * 1000, 3).alias(
        "avg_rfm"
    )


def top_prescribers(
    scored: DataFrame, k: int = 10, describe: Describe = as_they_are
) -> Report:
    """Report the ``k`` prescribers with the highest spend."""
    rows = scored.withColumnsRenamed(
        {"volume": "total_drug_cost", "frequency": "total_claims"}
    )
    top_k = Report(rows, [desc("total_drug_cost"), asc("npi")]).top(k)
    enriched = describe(top_k.rows).select(
        *_PRESCRIBER_COLUMNS, "total_drug_cost", "total_claims", "rfm_score"
    )
    return Report(enriched, top_k.order).top(k)


def top_states(scored: DataFrame, k: int = 10) -> Report:
    """Report the top ``k`` states by spend, attributing each prescriber to their first state."""
    rows = scored.groupBy("state").agg(
        count("*").alias("hcp_count"),
        F.sum("frequency").alias("total_claims"),
        F.round(sum_dollars("volume")).alias("total_drug_cost"),
        _mean_score(),
    )
    return Report(rows, [desc("total_drug_cost"), asc_nulls_first("state")]).top(k)


def with_share_of_voice(totals: DataFrame, market_keys: Sequence[str]) -> DataFrame:
    """Add ``sov_pct``: ``total_claims`` as a percentage of its market, to 2 decimal places."""
    market_total = F.sum("total_claims").over(Window.partitionBy(*market_keys))
    return totals.withColumn(
        "sov_pct", ratio_half_up(col("total_claims") * 100.0, market_total, 2)
    )


def brand_generic_share(clean: DataFrame) -> Report:
    """Report each drug type's share of claims by territory, using each claim's own territory."""
    totals = clean.groupBy("territory", "drug_type").agg(
        count_distinct("npi").alias("hcp_count"),
        F.sum("total_claim_count").alias("total_claims"),
    )
    rows = with_share_of_voice(totals, ["territory"])
    return Report(rows, [asc("territory"), desc_nulls_last("drug_type")])


def specialty_by_territory(
    scored: DataFrame, specialties: Sequence[str] = CORE_SPECIALTIES
) -> Report:
    """Report prescriber count, claims and mean score by territory for the given specialties."""
    rows = (
        scored.filter(col("specialty").isin(*specialties))
        .groupBy("territory", "specialty")
        .agg(
            count("*").alias("hcp_count"),
            F.sum("frequency").alias("total_claims"),
            _mean_score(),
        )
    )
    return Report(rows, [asc("territory"), desc("total_claims"), asc("specialty")])


def top_dormant_prescribers(
    scored: DataFrame, k: int = 10, describe: Describe = as_they_are
) -> Report:
    """Report the top ``k`` win-back candidates by spend, rounded to whole dollars."""
    rows = scored.filter(is_winback_candidate()).withColumn("volume", F.round("volume"))
    top_k = Report(rows, [desc("volume"), asc("npi")]).top(k)
    enriched = describe(top_k.rows).selectExpr(
        *_PRESCRIBER_COLUMNS, *RFM_COLUMNS, "rfm_score AS rfm"
    )
    return Report(enriched, top_k.order).top(k)


def _collect_sorted_array(summary: DataFrame, *order_by: Column) -> DataFrame:
    """Collect a summary with one row per segment or trend into a sorted array column, ``lines``."""
    sort_keys = [key.alias(f"_key_{i}") for i, key in enumerate(order_by)]
    return summary.agg(sort_array(collect_list(struct(*sort_keys, "*"))).alias("lines"))


def compute_trend_distribution(trends: DataFrame) -> DataFrame:
    """Count prescribers per trend, numbering the rows by descending count."""
    counts = trends.groupBy("trend").agg(count("*").alias("prescribers"))
    return (
        _collect_sorted_array(counts, -col("prescribers"), col("trend"))
        .selectExpr("posexplode(lines) AS (place, line)")
        .selectExpr("line.trend", "line.prescribers", "place + 1 AS row_no")
    )


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Compute size, mean score and mean spend per segment, numbered by descending mean score.

    ``order_ok`` is true if this ordering matches the expected order of all ``SEGMENTS``.
    """
    segment_size = count("*")
    segment_stats = segmented.groupBy("segment").agg(
        segment_size.alias("prescribers"),
        ratio_half_even(F.sum(score_to_thousandths()), segment_size * 1000, 2).alias(
            "avg_rfm"
        ),
        ratio_half_even(
            F.sum(to_wide_decimal(to_cents("volume"))), segment_size * 100, 2
        ).alias("avg_vol"),
    )
    return (
        _collect_sorted_array(segment_stats, -col("avg_rfm"), segment_order())
        .withColumn("order_ok", col("lines.segment") == lit(list(SEGMENTS)))
        .selectExpr("order_ok", "posexplode(lines) AS (place, line)")
        .selectExpr(
            *(f"line.{name}" for name in segment_stats.columns),
            "place + 1 AS row_no",
            "order_ok",
        )
    )


def compute_dashboard_totals(
    final: DataFrame,
    dimensions: Sequence[str] = ("territory", "specialty", "segment", "trend"),
) -> DataFrame:
    """Compute totals for every combination of ``dimensions``; a null dimension means "all".

    The input is pre-aggregated at the finest grain before the cube, so each prescriber is
    processed once rather than once per grouping set.
    """
    base_totals = final.groupBy(*dimensions).agg(
        count("*").alias("members"),
        F.sum("frequency").alias("claims"),
        F.sum(to_wide_decimal(to_cents("volume"))).alias("cents"),
        F.sum("brand_claims").alias("brand"),
        F.sum(score_to_thousandths()).alias("score"),
    )
    return base_totals.cube(*dimensions).agg(
        F.sum("members").alias("prescribers"),
        F.sum("claims").alias("total_claims"),
        to_dollars(F.sum("cents")).alias("volume"),
        expr("sum(brand) / sum(claims) AS brand_share"),
        expr("sum(score) / (1000 * sum(members)) AS avg_rfm"),
    )
