"""Year-over-year prescribing trends. Years without claims are omitted, not zero-filled.

Window functions run over a prescriber's annual totals (one row per year), never over claim rows.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when

from rxlantern.functions.amounts import to_cents, to_dollars, percent, to_wide_decimal
from rxlantern.functions.scores import classify_trend, slope_percent, years_from_as_of
from rxlantern.operators.profiles import total_brand_claims


def _prescriber_year_window() -> WindowSpec:
    return Window.partitionBy("npi").orderBy("year")


def annual_claims(clean_claims: DataFrame, keys: Sequence[str] = ("npi",)) -> DataFrame:
    """Sum claim counts per key and year as ``annual_claims``."""
    return clean_claims.groupBy(*keys, "year").agg(
        F.sum("total_claim_count").alias("annual_claims")
    )


def annual_spend(clean_claims: DataFrame) -> DataFrame:
    """Sum drug cost per prescriber and year as ``annual_cents``."""
    return clean_claims.groupBy("npi", "year").agg(
        F.sum(to_cents("total_drug_cost")).alias("annual_cents")
    )


def fit_trend_slopes(
    yearly_claims: DataFrame, keys: Sequence[str] = ("npi",)
) -> DataFrame:
    """Fit a linear regression to each key's annual claims to get ``yoy_slope_pct`` and ``trend``."""
    x = years_from_as_of(col("year"))
    y = col("annual_claims")
    slope = slope_percent(count("*"), F.sum(x), F.sum(x * x), F.sum(y), F.sum(x * y))
    slopes = yearly_claims.groupBy(*keys).agg(
        count("*").alias("years_active"),
        F.max("year").alias("recency_year"),
        F.sum(y).alias("total_claims"),
        slope.alias("yoy_slope_pct"),
    )
    return classify_trends(slopes)


def classify_trends(slopes: DataFrame) -> DataFrame:
    """Add a ``trend`` label derived from ``yoy_slope_pct``."""
    return slopes.withColumn("trend", classify_trend(col("yoy_slope_pct")))


def with_trend(prescribers: DataFrame, yearly_claims: DataFrame) -> DataFrame:
    """Add each prescriber's ``yoy_slope_pct`` and ``trend``."""
    slopes = (
        fit_trend_slopes(yearly_claims)
        .filter("years_active > 1")
        .select("npi", "yoy_slope_pct")
    )
    return classify_trends(prescribers.join(slopes, "npi", "left"))


def build_multi_year_series(yearly_claims: DataFrame, min_years: int = 2) -> DataFrame:
    """Return annual claims with the percent change from the previous active year.

    Only prescribers active in at least ``min_years`` years are included.
    """
    unbounded_window = _prescriber_year_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_claims = lag("annual_claims").over(_prescriber_year_window())
    return yearly_claims.withColumns(
        {
            "years_active": count("*").over(unbounded_window),
            "previous_year": lag("year").over(_prescriber_year_window()),
            "change_pct": percent(
                col("annual_claims") - previous_claims, previous_claims
            ),
        }
    ).filter(col("years_active") >= min_years)


def find_brand_share_switchers(
    clean_claims: DataFrame, min_shift: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Find years in which a prescriber's brand share changed by at least ``min_shift`` year over year.

    Shares are compared by cross-multiplication, so rounding cannot exclude a shift that is exactly
    at the threshold.
    """
    yearly_totals = (
        clean_claims.groupBy("npi", "year")
        .agg(
            F.sum("total_claim_count").alias("claims"),
            total_brand_claims().alias("brand"),
        )
        .withColumns(
            {
                f"previous_{c}": lag(c).over(_prescriber_year_window())
                for c in ("year", "claims", "brand")
            }
        )
        .filter("previous_year + 1 = year")
    )
    claims = to_wide_decimal(col("claims"))
    previous_claims = to_wide_decimal(col("previous_claims"))
    shift = col("brand") * previous_claims - col("previous_brand") * claims
    meets_threshold = (
        F.abs(shift) * min_shift.denominator
        >= claims * previous_claims * min_shift.numerator
    )
    return yearly_totals.filter(meets_threshold).select(
        "npi",
        "year",
        "previous_claims",
        "claims",
        expr("previous_brand / previous_claims AS previous_share"),
        expr("brand / claims AS brand_share"),
        when(shift > 0, "to brand").otherwise("from brand").alias("direction"),
    )


def find_reactivations(yearly_spend: DataFrame) -> DataFrame:
    """Find years in ``annual_spend`` in which a prescriber resumed after at least one inactive year."""
    prior_years_window = _prescriber_year_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_active_year = lag("year").over(_prescriber_year_window())
    return yearly_spend.select(
        "npi",
        col("year").alias("return_year"),
        last_active_year.alias("last_year"),
        (col("year").cast("bigint") - last_active_year - 1)
        .try_cast("int")
        .alias("years_away"),
        to_dollars(F.sum("annual_cents").over(prior_years_window)).alias(
            "prior_volume"
        ),
        to_dollars(col("annual_cents")).alias("return_volume"),
    ).filter("last_year + 1 < return_year")
