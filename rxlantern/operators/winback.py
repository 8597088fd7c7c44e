"""Win-back analysis: lapsed high-volume prescribers and their recoverable spend."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, count, expr, when, zeroifnull

from rxlantern.functions.amounts import (
    to_cents,
    to_dollars,
    sum_dollars,
    to_wide_decimal,
)
from rxlantern.functions.scores import AS_OF_YEAR, TOP_SCORE, recovery_rate, years_since
from rxlantern.operators.history import with_next_year_spend


def is_winback_candidate() -> Column:
    """Match prescribers in the top spend quartile with the lowest recency score, in any segment."""
    return expr(f"v_score = {TOP_SCORE} AND r_score = 1")


def _to_basis_points(rate_col: str) -> Column:
    return expr(f"CAST(rint({rate_col} * 10000) AS INT)")


def _expected_spend(rate_col: str) -> Column:
    """Multiply ``volume`` by a rate rounded to four decimal places, returning exact decimal dollars."""
    return (
        to_wide_decimal(to_cents("volume"))
        * _to_basis_points(rate_col)
        * expr("0.000001")
    )


def with_recovery(scored: DataFrame, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Add ``recovery_rate`` and ``recoverable_volume`` (whole dollars), null for non-candidates."""
    rate = recovery_rate(years_since(col("recency_year"), as_of), col("specialty"))
    with_rate = scored.withColumn("recovery_rate", when(is_winback_candidate(), rate))
    recoverable_volume = bround(_expected_spend("recovery_rate")).cast("double")
    return with_rate.withColumn("recoverable_volume", recoverable_volume)


def select_winback_targets(scored: DataFrame, as_of: int = AS_OF_YEAR) -> DataFrame:
    """Return the win-back candidates with their recovery rate and recoverable spend."""
    return with_recovery(scored.filter(is_winback_candidate()), as_of)


def summarize_winback(targets: DataFrame) -> DataFrame:
    """Return one row with the candidate count, recoverable spend and unweighted mean recovery rate."""
    return targets.agg(
        count("*").alias("candidates"),
        sum_dollars("recoverable_volume").alias("recoverable_volume"),
        (avg(_to_basis_points("recovery_rate")) / 10_000).alias("avg_recovery_rate"),
    )


def backtest_recovery(snapshots: DataFrame, yearly_spend: DataFrame) -> DataFrame:
    """Compare assumed with actual next-year recovery for prescribers lapsed at each ``as_of_year``.

    ``snapshots`` holds scores and specialties per as-of year. ``yearly_spend`` is the output of
    ``annual_spend``.
    """
    lapsed = (
        with_next_year_spend(snapshots, yearly_spend)
        .withColumn("gap", expr("as_of_year - recency_year"))
        .filter("gap >= 1")
        .withColumn("rate", recovery_rate(col("gap"), col("specialty")))
    )
    return lapsed.groupBy("as_of_year", "gap", "v_score").agg(
        count("*").alias("prescribers"),
        count("next_cents").alias("returned"),
        (count("next_cents") / count("*")).alias("observed_rate"),
        (avg(_to_basis_points("rate")) / 10_000).alias("assumed_rate"),
        F.sum(_expected_spend("rate")).cast("double").alias("expected_volume"),
        to_dollars(F.sum(to_wide_decimal(zeroifnull("next_cents")))).alias(
            "returned_volume"
        ),
    )
