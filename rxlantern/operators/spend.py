"""Spend concentration, cohort retention and year-over-year spend bridges."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from rxlantern.functions.amounts import to_cents, to_dollars, to_wide_decimal
from rxlantern.operators.profiles import first_non_null
from rxlantern.operators.ranking import with_rank
from rxlantern.runtime import materialize, pin


def spend_concentration(profiles: DataFrame) -> DataFrame:
    """Compute spend concentration per territory, plus an overall row with a null territory.

    Reports the top 1% and top 10% shares, the number of prescribers covering 80% of spend, and the
    Gini index. The Gini index is defined over all pairs but can be derived from ranks: in descending
    order, a row is the larger of a pair ``n - rank`` times and the smaller ``rank - 1`` times.
    """
    territory_spend = materialize(profiles.select("npi", "territory", "volume")).select(
        expr("explode(array(territory, NULL)) AS territory"),
        "npi",
        to_wide_decimal(to_cents("volume")).alias("cents"),
    )
    ranked = with_rank(
        territory_spend, [desc("cents"), "npi"], by=["territory"], accumulate="cents"
    )
    total_cents = F.sum("cents").cast("double")

    def top_share(num_quantiles: int) -> Column:
        in_top_quantile = (col("rank") - 1) * num_quantiles < col("group_size")
        return F.sum(when(in_top_quantile, col("cents"))) / total_cents

    pairwise_diff_sum = F.sum(expr("(group_size - 2 * rank + 1) * cents"))
    return ranked.groupBy("territory").agg(
        count("*").alias("prescribers"),
        to_dollars(F.sum("cents")).alias("volume"),
        top_share(100).alias("top_1_share"),
        top_share(10).alias("top_10_share"),
        expr(
            "count_if(100 * (running_total - cents) < 80 * group_total) AS prescribers_for_80"
        ),
        (pairwise_diff_sum / total_cents / count("*")).alias("gini"),
    )


def cohort_retention(yearly_spend: DataFrame) -> DataFrame:
    """Compute yearly retention and spend per cohort (first active year) from ``annual_spend``."""
    activity = pin(
        yearly_spend.withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy("npi"))
        )
        .groupBy("cohort_year", "year")
        .agg(
            count("*").alias("active"),
            to_dollars(F.sum(to_wide_decimal(col("annual_cents")))).alias("volume"),
        )
    )
    year_spine = (
        activity.filter("year = cohort_year")
        .selectExpr("cohort_year", "active AS cohort_size")
        .withColumn("years", activity.agg(collect_set("year")).scalar())
        .selectExpr("cohort_year", "explode(years) AS year", "cohort_size")
        .filter("year >= cohort_year")
    )
    return (
        year_spine.join(activity, ["cohort_year", "year"], "left")
        .fillna(0, ["active", "volume"])
        .selectExpr(
            *year_spine.columns, "active", "active / cohort_size AS retention", "volume"
        )
    )


def compute_spend_bridge(clean_claims: DataFrame, years: Sequence[int]) -> DataFrame:
    """Decompose each territory's spend change into new, returned, grown, shrunk and lost spend.

    Each of ``years`` is compared with the previous year. All of a prescriber's spend is attributed
    to their first non-null territory.
    """

    def sum_spend_for_year(year: int) -> Column:
        return F.sum(when(col("year") == year, to_cents("total_drug_cost")))

    yoy_structs = (
        struct(
            lit(y).alias("year"),
            sum_spend_for_year(y - 1).alias("was"),
            sum_spend_for_year(y).alias("now"),
        )
        for y in years
    )
    prescribers = clean_claims.groupBy("npi").agg(
        first_non_null("territory").alias("territory"),
        F.min("year").alias("first_year"),
        array(*yoy_structs).alias("steps"),
    )
    components = {
        "opening": "was",
        "new_spend": "if(year = first_year, now, 0)",
        "returned_spend": "if(was IS NULL AND year > first_year, now, 0)",
        "grown_spend": "greatest(now - was, 0)",
        "shrunk_spend": "greatest(was - now, 0)",
        "lost_spend": "if(now IS NULL, was, 0)",
        "closing": "now",
    }
    totals = (
        to_dollars(F.sum(to_wide_decimal(zeroifnull(expr(sql))))).alias(name)
        for name, sql in components.items()
    )
    prescriber_years = prescribers.select("territory", "first_year", inline("steps"))
    return prescriber_years.groupBy("territory", "year").agg(*totals)
