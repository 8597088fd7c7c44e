"""Point-in-time scores and segments, and segment changes over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, lit, try_divide, zeroifnull

from rxlantern.functions.amounts import to_dollars, sum_dollars, to_wide_decimal
from rxlantern.operators.profiles import RFM_COLUMNS, build_profiles
from rxlantern.operators.scoring import score_profiles

HISTORY_SCHEMA = (
    "npi bigint, valid_from int, valid_to int, segment string, is_current boolean"
)

# Placeholder segment for prescribers who had no claims yet when segments were last assigned.
NEW_SEGMENT = "New"


def explode_as_of_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Repeat each row for every ``as_of_year`` in ``years`` on or after its ``year``."""
    as_of_year = explode(lit(list(years)).cast("array<int>"))
    return df.withColumn("as_of_year", as_of_year).filter("year <= as_of_year")


def scores_as_of(
    clean: DataFrame, years: Sequence[int], attributes: Sequence[str] = ()
) -> DataFrame:
    """Score prescribers as of each year end, using claims up to that year, in a single scan."""
    columns = [*attributes, *RFM_COLUMNS]
    profiles = build_profiles(
        explode_as_of_years(clean, years), columns, by=["as_of_year"]
    )
    return score_profiles(profiles, by=["as_of_year"], as_of=col("as_of_year"))


def segment_migration(snapshots: DataFrame, first_year: int) -> DataFrame:
    """Count segment transitions into each year after ``first_year``.

    ``snapshots`` must have consecutive as-of years. Prescribers absent from the previous year
    transition from ``New``.
    """
    prescriber_window = Window.partitionBy("npi").orderBy("as_of_year")
    previous_segment = lag("segment", default=NEW_SEGMENT).over(prescriber_window)
    from_segment_total = F.sum("prescribers").over(
        Window.partitionBy("as_of_year", "from_segment")
    )
    return (
        snapshots.withColumn("from_segment", previous_segment)
        .filter(col("as_of_year") > first_year)
        .groupBy("as_of_year", "from_segment", col("segment").alias("to_segment"))
        .agg(count("*").alias("prescribers"), sum_dollars("volume").alias("volume"))
        .withColumn("share_of_from", col("prescribers") / from_segment_total)
    )


def with_next_year_spend(snapshots: DataFrame, spend: DataFrame) -> DataFrame:
    """Add ``next_cents``: the ``annual_spend`` in the year after ``as_of_year``, or null."""
    next_year_spend = spend.selectExpr(
        "npi", "bigint(year) - 1 AS as_of_year", "annual_cents AS next_cents"
    )
    return snapshots.join(next_year_spend, ["npi", "as_of_year"], "left")


def segment_outcomes(snapshots: DataFrame, spend: DataFrame) -> DataFrame:
    """Aggregate next-year spend per as-of year and segment.

    ``lift`` is a segment's share of that spend divided by its share of prescribers: the spend
    reached by a visit to that segment relative to a random visit.
    """
    year_window = Window.partitionBy("as_of_year")
    spend_share = try_divide("next_volume", F.sum("next_volume").over(year_window))
    return (
        with_next_year_spend(snapshots, spend)
        .groupBy("as_of_year", "segment")
        .agg(
            count("*").alias("prescribers"),
            count("next_cents").alias("active_next_year"),
            to_dollars(F.sum(to_wide_decimal(zeroifnull("next_cents")))).alias(
                "next_volume"
            ),
        )
        .withColumn(
            "lift",
            spend_share * F.sum("prescribers").over(year_window) / col("prescribers"),
        )
    )


def compute_history_updates(
    history: DataFrame, snapshot: DataFrame, year: int
) -> DataFrame:
    """Return the SCD Type 2 rows to close or open for a new year, omitting unchanged segments."""
    current = history.filter("is_current").selectExpr(
        "npi", "valid_from", "segment AS previous"
    )
    closed_row = f"(valid_from, {year - 1} AS valid_to, previous AS segment, false AS is_current)"
    new_row = f"({year} AS valid_from, NULL AS valid_to, segment, true AS is_current)"
    return (
        snapshot.select("npi", "segment")
        .join(current, "npi", "left")
        .filter("segment IS DISTINCT FROM previous")
        .selectExpr("npi", f"inline(array({closed_row}, {new_row}))")
        .filter("valid_from IS NOT NULL")
    )
