"""Business rules for scoring a prescriber."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    expr,
    least,
    lit,
    rint,
    try_divide,
    when,
)

from rxlantern.functions.amounts import ratio_half_even

AS_OF_YEAR = 2022
TOP_SCORE = 4

GROWING = "Growing"
STABLE = "Stable"
DECLINING = "Declining"
SINGLE_YEAR = "Single Year"

# Per-specialty multipliers on the base recovery rate for lapsed prescribers.
RECOVERY_MODIFIERS = {
    "Cardiology": 1.15,
    "Endocrinology": 1.15,
    "Internal Medicine": 1.05,
    "Family Practice": 1.05,
}
DEFAULT_RECOVERY_MODIFIER = 0.90


class Weights(NamedTuple):
    """Weights of the three components of the RFM score."""

    recency: float = 0.25
    frequency: float = 0.35
    volume: float = 0.40


STANDARD_WEIGHTS = Weights()


def years_since(year: Column, as_of: Column | int = AS_OF_YEAR) -> Column:
    """Return the number of years from ``year`` to the as-of year, negative for later years."""
    return as_of - year.cast("bigint")


def recency_score(year: Column, as_of: Column | int = AS_OF_YEAR) -> Column:
    """Score the as-of year as 4, minus 1 per earlier year down to 1. Later years score 1."""
    years_ago = years_since(year, as_of)
    return (
        when(years_ago.between(0, TOP_SCORE - 1), TOP_SCORE - years_ago)
        .otherwise(1)
        .cast("int")
    )


def rfm_score(
    recency: Column,
    frequency: Column,
    volume: Column,
    weights: Weights = STANDARD_WEIGHTS,
) -> Column:
    """Return the weighted sum of the scores, rounded to 3 decimals so equal scores tie exactly."""
    total = (
        recency * weights.recency
        + frequency * weights.frequency
        + volume * weights.volume
    )
    return rint(total * 1000) / 1000


def score_to_thousandths(column: str = "rfm_score") -> Column:
    """Convert an RFM score to integer thousandths so it can be summed exactly."""
    return expr(f"CAST(rint(`{column}` * 1000) AS BIGINT)")


def brand_share(brand_claims: Column, claims: Column) -> Column:
    """Return the brand share of claims, clamped to [0, 1] at 4 decimals; null with no claims."""
    share = ratio_half_even(brand_claims, claims, 4)
    return when(share < 0, 0.0).when(share > 1, 1.0).otherwise(share)


def years_from_as_of(year: Column) -> Column:
    """Return the offset from the as-of year; small values keep ``slope_percent`` sums exact."""
    return year.cast("double") - AS_OF_YEAR


def slope_percent(
    points: Column, sum_x: Column, sum_xx: Column, sum_y: Column, sum_xy: Column
) -> Column:
    """Return the least-squares slope as a percentage of the mean at 2 decimals; null for one point.

    The slope is computed from integer sums because the low bits of ``regr_slope`` depend on row
    order, which would make the rounded result nondeterministic.
    """
    slope = try_divide(points * sum_xy - sum_x * sum_y, points * sum_xx - sum_x * sum_x)
    # Adding zero normalises any -0.0 produced by rounding to 0.0.
    return rint(slope / (sum_y / points + 1e-9) * 100 * 100) / 100 + 0.0


def classify_trend(slope_pct: Column, threshold: float = 10) -> Column:
    """Map a yearly percentage change to a trend label. A null slope means one active year."""
    return (
        when(slope_pct.isNull(), SINGLE_YEAR)
        .when(slope_pct >= threshold, GROWING)
        .when(slope_pct <= -threshold, DECLINING)
        .otherwise(STABLE)
    )


def recovery_rate(years_lapsed: Column, specialty: Column, cap: float = 0.35) -> Column:
    """Return the share of past spend expected to be recovered from a lapsed prescriber."""
    base_rate = (
        when(years_lapsed <= 2, 0.28).when(years_lapsed == 3, 0.20).otherwise(0.14)
    )
    modifiers = create_map(
        *(lit(x) for pair in RECOVERY_MODIFIERS.items() for x in pair)
    )
    modifier = coalesce(modifiers[specialty], lit(DEFAULT_RECOVERY_MODIFIER))
    return least(rint(base_rate * modifier * 10_000) / 10_000, lit(cap))
