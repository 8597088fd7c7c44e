"""Sales rep visit metrics: plan attainment and lift over the control group.

The operators take ``members``: the prescribers for each ``year`` with their scores and ``segment``
as of the end of the previous year. Visits and claims are aggregated per prescriber and year before
joining, so a high-volume prescriber does not skew the joins.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    sqrt,
    try_divide,
    var_samp,
    when,
    year,
)

from rxlantern.operators.clustering import HIGH_PRIORITY
from rxlantern.operators.targeting import VISITS_PER_YEAR, required_annual_visits
from rxlantern.operators.winback import is_winback_candidate

_JOIN_KEYS = ["npi", "year"]

# Lower bound on annual visits for each band of the response curve.
VISIT_BANDS = (0, 1, 2, 3, 6, 12)


def annual_visits(visits: DataFrame, *by: str) -> DataFrame:
    """Count distinct ``visits`` per calendar year and NPI. The NPI may be null."""
    deduplicated = visits.select(
        "visit_id", "npi", year("visited_at").alias("year"), *by
    ).distinct()
    return deduplicated.groupBy(*_JOIN_KEYS, *by).agg(count("*").alias("visits"))


def _with_holdout_flag(members: DataFrame, holdouts: DataFrame) -> DataFrame:
    holdout_flags = (
        holdouts.select(*_JOIN_KEYS).distinct().withColumn("held_back", lit(True))
    )
    return members.join(holdout_flags, _JOIN_KEYS, "left").fillna(False, "held_back")


def _with_outcomes(
    members: DataFrame, visit_counts: DataFrame, annual_claims: DataFrame
) -> DataFrame:
    """Add the year's ``visits`` and the year-over-year ``change`` in claims."""
    stack_expr = "stack(2, year, annual_claims, try_add(year, 1), -annual_claims) AS (year, part)"
    yoy_changes = (
        annual_claims.selectExpr("npi", stack_expr)
        .groupBy(*_JOIN_KEYS)
        .agg(F.sum("part").alias("change"))
    )
    joined = members.join(visit_counts, _JOIN_KEYS, "left").join(
        yoy_changes, _JOIN_KEYS, "left"
    )
    return joined.fillna(0, ["visits", "change"])


def _variance_of_mean(values: Column) -> Column:
    return try_divide(var_samp(values), count(values))


def plan_attainment(
    members: DataFrame,
    visit_counts: DataFrame,
    holdouts: DataFrame,
    visit_targets: Mapping[str, int] = VISITS_PER_YEAR,
) -> DataFrame:
    """Compare ``annual_visits`` with the plan, per year, ``territory`` and segment.

    Win-back candidates and the control group have no planned visits. Excess visits to one
    prescriber do not offset another's shortfall. Each year has an extra row, with null territory
    and segment, for visits to non-members.
    """
    is_exempt = is_winback_candidate() | col("held_back")
    planned = _with_holdout_flag(members, holdouts).select(
        *_JOIN_KEYS,
        "territory",
        "segment",
        when(is_exempt, 0).otherwise(required_annual_visits(visit_targets)).alias("due")
    )
    # Add a null-NPI placeholder so the extra row exists even if all of a year's visits were to members.
    padded_counts = visit_counts.unionByName(
        visit_counts.select("year").distinct(), allowMissingColumns=True
    )
    is_member = col("segment").isNotNull()
    return (
        planned.join(padded_counts, _JOIN_KEYS, "full")
        .fillna(0, ["due", "visits"])
        .groupBy("year", "territory", "segment")
        .agg(
            count_if(is_member).alias("prescribers"),
            count_if(is_member & (col("visits") > 0)).alias("reached"),
            F.sum("due").alias("planned_visits"),
            F.sum("visits").alias("made_visits"),
            F.sum(least("due", "visits")).alias("on_plan_visits"),
        )
        .withColumn("attainment", try_divide("on_plan_visits", "planned_visits"))
    )


def visit_lift(
    members: DataFrame,
    visit_counts: DataFrame,
    holdouts: DataFrame,
    annual_claims: DataFrame,
) -> DataFrame:
    """Compute the difference in mean claim growth between visited prescribers and controls.

    Returns one row per year and segment, with Welch's standard error. Controls stay in the control
    group even if they were visited, since excluding them would introduce selection bias.
    """
    visited_change = when(~col("held_back") & (col("visits") > 0), col("change"))
    control_change = when(col("held_back"), col("change"))
    return (
        _with_outcomes(
            _with_holdout_flag(members, holdouts), visit_counts, annual_claims
        )
        .groupBy("year", "segment")
        .agg(
            count(visited_change).alias("visited"),
            count(control_change).alias("controls"),
            avg(visited_change).alias("visited_change"),
            avg(control_change).alias("control_change"),
            (avg(visited_change) - avg(control_change)).alias("lift"),
            sqrt(
                _variance_of_mean(visited_change) + _variance_of_mean(control_change)
            ).alias("standard_error"),
        )
    )


def visit_response(
    members: DataFrame,
    visit_counts: DataFrame,
    annual_claims: DataFrame,
    bands: Sequence[int] = VISIT_BANDS,
) -> DataFrame:
    """Compute the mean change in ``annual_claims`` per year, segment and visit band.

    Shows where additional visits stop correlating with growth. Reps choose whom to visit, so
    unlike ``visit_lift`` this is not a causal estimate.
    """
    reached_bands = F.filter(
        lit(list(bands)), lambda lower_bound: lower_bound <= col("visits")
    )
    return (
        _with_outcomes(members, visit_counts, annual_claims)
        .groupBy("year", "segment", array_max(reached_bands).alias("min_visits"))
        .agg(
            count("*").alias("prescribers"),
            F.sum("visits").alias("visits"),
            avg("change").alias("mean_change"),
            sqrt(_variance_of_mean(col("change"))).alias("standard_error"),
        )
    )


def rep_scorecard(
    members: DataFrame, visit_counts: DataFrame, holdouts: DataFrame
) -> DataFrame:
    """Summarize visits per rep and year, given ``annual_visits`` grouped by ``rep_id``.

    ``control_visits`` are visits to the control group, which dilute the measured lift.
    ``unscored_visits`` are visits to non-members. Visits with no rep share one row per year.
    """

    def sum_visits_if(condition: Column) -> Column:
        return F.sum(when(condition, col("visits")).otherwise(0))

    segments = members.select(*_JOIN_KEYS, "segment")
    return (
        _with_holdout_flag(visit_counts.join(segments, _JOIN_KEYS, "left"), holdouts)
        .groupBy("rep_id", "year")
        .agg(
            F.sum("visits").alias("visits"),
            count("npi").alias("prescribers"),
            sum_visits_if(col("segment") == HIGH_PRIORITY).alias("priority_visits"),
            sum_visits_if(col("held_back")).alias("control_visits"),
            sum_visits_if(col("segment").isNull()).alias("unscored_visits"),
        )
        .withColumn("priority_share", expr("priority_visits / visits"))
    )
