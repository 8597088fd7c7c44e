"""KPI summary of a run, as a single-row DataFrame and as a text report."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
)

from rxlantern.functions.amounts import percent, sum_dollars
from rxlantern.functions.scores import DECLINING, GROWING
from rxlantern.operators.clustering import HIGH_PRIORITY, SEGMENTS

_SEGMENT_COLUMNS = {name: name.lower().replace(" ", "_") for name in SEGMENTS}


def compute_kpi_summary(
    prescribers: DataFrame,
    winback_targets: DataFrame,
    raw_count: Column | int,
    clean_count: Column | int,
) -> DataFrame:
    """One row on data loss, segment sizes, the High Priority segment and the win-back value."""
    is_high_priority = col("segment") == HIGH_PRIORITY
    totals = prescribers.agg(
        count("*").alias("prescribers"),
        count_distinct("territory").alias("territories"),
        *(
            count_if(col("segment") == s).alias(name)
            for s, name in _SEGMENT_COLUMNS.items()
        ),
        sum_dollars("volume").alias("volume"),
        sum_dollars("volume", is_high_priority).alias("hp_volume"),
        count_if(is_high_priority & (col("trend") == GROWING)).alias("hp_growing"),
        count_if(is_high_priority & (col("trend") == DECLINING)).alias("hp_declining"),
    )
    winback_metrics = struct(
        count("*").alias("winback_candidates"),
        sum_dollars("recoverable_volume").alias("winback_volume"),
    )
    return totals.withColumns(
        {
            "raw_rows": lit(raw_count).cast("bigint"),
            "clean_rows": lit(clean_count).cast("bigint"),
            "winback": winback_targets.agg(winback_metrics).scalar(),
        }
    ).select(
        "raw_rows",
        "clean_rows",
        percent(expr("raw_rows - clean_rows"), col("raw_rows")).alias("removed_pct"),
        "prescribers",
        "territories",
        *_SEGMENT_COLUMNS.values(),
        "hp_volume",
        percent(col("hp_volume"), col("volume")).alias("hp_spend_pct"),
        percent(col("high_priority"), col("prescribers")).alias("hp_base_pct"),
        "hp_growing",
        "hp_declining",
        "winback.*",
    )


def format_kpi_summary(kpis: Row, silhouette: float | None = None) -> str:
    """Format a ``compute_kpi_summary`` row as a text report, with the silhouette score if given."""

    def format_percent(value: float | None) -> str:
        return "n/a" if value is None else f"{value:.1f}%"

    sections = {
        "Data": {
            "Raw claim rows": f"{kpis.raw_rows:,}",
            "Clean claim rows": f"{kpis.clean_rows:,}",
            "Removed by cleaning": format_percent(kpis.removed_pct),
            "Prescribers": f"{kpis.prescribers:,}",
            "Territories": f"{kpis.territories:,}",
        },
        "Segments": {
            **{
                segment: f"{kpis[column]:,}"
                for segment, column in _SEGMENT_COLUMNS.items()
            },
            **({} if silhouette is None else {"Silhouette": f"{silhouette:.2f}"}),
        },
        f"{HIGH_PRIORITY} (visit first)": {
            "Spend": f"${kpis.hp_volume:,.2f}",
            "Share of all spend": format_percent(kpis.hp_spend_pct),
            "Share of all prescribers": format_percent(kpis.hp_base_pct),
            "Growing (accelerate)": f"{kpis.hp_growing:,}",
            "Declining (protect)": f"{kpis.hp_declining:,}",
        },
        "Win-back (re-engagement track)": {
            "Candidates": f"{kpis.winback_candidates:,}",
            "Recoverable spend": f"${kpis.winback_volume:,.0f}",
        },
    }
    formatted_sections = (
        "\n".join(
            [title, *(f"  {label:<26}{value:>24}" for label, value in metrics.items())]
        )
        for title, metrics in sections.items()
    )
    recommendation = (
        f"Next step: book the {kpis.high_priority:,} {HIGH_PRIORITY} prescribers first,"
        f"\nand keep the {kpis.winback_candidates:,} win-back candidates on a track of their own."
    )
    return (
        "\n\n".join(
            ["Prescriber targeting summary", *formatted_sections, recommendation]
        )
        + "\n"
    )
