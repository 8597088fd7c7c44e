"""Data quality metrics and checks for each stage. They are informational and never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from rxlantern.functions.scores import SINGLE_YEAR, TOP_SCORE
from rxlantern.operators.cleaning import VALIDITY_RULES

UNKNOWN_SPECIALTY = "specialty = 'Unknown'"

# The SQL condition that each observed metric must satisfy.
EXPECTATIONS = {
    "clean_rows": "> 0",
    "prescribers": "> 0",
    "specialties": "> 0",
    "unknown_specialty_rows": "= 0",
    "min_r_score": "= 1",
    "max_r_score": f"= {TOP_SCORE}",
    "max_rfm_score": f"= {TOP_SCORE}",
    "duplicate_npis": "= 0",
    "single_year_with_slope": "= 0",
    "multi_year_without_slope": "= 0",
}


def profile_raw_claims(raw: DataFrame) -> DataFrame:
    """Return one row of defect counts for raw claims. A claim counts toward every defect it has."""
    return raw.selectExpr(
        "count(*) AS row_count",
        "count_if(npi IS NULL) AS null_npis",
        "count_if(specialty_description IS NULL) AS null_specialties",
        "count_if(total_drug_cost < 0) AS negative_costs",
        "count_if(total_claim_count = 0) AS zero_claims",
    )


def validity_rule_counts() -> list[Column]:
    """Return aggregates over raw claims: ``row_count``, rows dropped per rule and ``clean_rows``.

    A dropped row is attributed to the first rule it fails.
    """
    count_exprs = ["count(*) AS row_count"]
    passed_condition = "true"
    for rule, condition in VALIDITY_RULES.items():
        count_exprs.append(
            f"count_if({passed_condition} AND ({condition}) IS NOT TRUE) AS {rule}"
        )
        passed_condition += f" AND ({condition})"
    return [
        F.expr(expr)
        for expr in [*count_exprs, f"count_if({passed_condition}) AS clean_rows"]
    ]


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Return the dropped and remaining row counts for each validity rule, in a single scan."""
    rules = list(VALIDITY_RULES)
    step_exprs = (
        f"struct({rule_no} AS rule_no, '{rule}' AS rule_name, {rule} AS dropped, "
        f"row_count - {' - '.join(rules[:rule_no])} AS remaining)"
        for rule_no, rule in enumerate(rules, start=1)
    )
    return raw.agg(*validity_rule_counts()).selectExpr(
        f"inline(array({', '.join(step_exprs)}))"
    )


def compute_weekly_quality(raw: DataFrame) -> DataFrame:
    """Compute ``validity_rule_counts`` and the late report count per week of ``reported_at``.

    Weeks start on Monday. A report is late if it arrives after the end of the calendar year
    following the prescription year.
    """
    week_start = F.expr("trunc(date(reported_at), 'week') AS week_start")
    late_reports = F.expr("count_if(year(reported_at) - 1 > year) AS late_reports")
    return raw.groupBy(week_start).agg(*validity_rule_counts(), late_reports)


def profile_clean_claims(clean: DataFrame) -> DataFrame:
    """Return one row of size and specialty metrics for the clean table."""
    return clean.agg(
        count("*").alias("clean_rows"),
        count_distinct("npi").alias("prescribers"),
        count_distinct("specialty").alias("specialties"),
        count_if(F.expr(UNKNOWN_SPECIALTY)).alias("unknown_specialty_rows"),
    )


def compute_score_checks(scored: DataFrame) -> DataFrame:
    """Return one row with the score ranges and the number of duplicate NPIs."""
    return scored.selectExpr(
        "min(r_score) AS min_r_score",
        "max(r_score) AS max_r_score",
        "max(rfm_score) AS max_rfm_score",
        "count(*) - count(DISTINCT npi) AS duplicate_npis",
    )


def compute_trend_checks(final: DataFrame) -> DataFrame:
    """Return one row counting the prescribers whose slope and trend are inconsistent."""
    return final.selectExpr(
        f"count_if(trend = '{SINGLE_YEAR}' AND isnotnull(yoy_slope_pct)) AS single_year_with_slope",
        f"count_if(trend <> '{SINGLE_YEAR}' AND isnull(yoy_slope_pct)) AS multi_year_without_slope",
    )


def evaluate_expectations(observations: DataFrame) -> DataFrame:
    """Evaluate a row of observed metrics against ``EXPECTATIONS``, returning one row per check."""
    check_exprs = (
        f"struct('{name}' AS check_name, double({name}) AS observed, "
        f"({name} {EXPECTATIONS[name]}) IS TRUE AS passed)"
        for name in observations.columns
    )
    return observations.selectExpr(f"inline(array({', '.join(check_exprs)}))")


def run_stage_checks(
    clean: DataFrame, scored: DataFrame, final: DataFrame
) -> DataFrame:
    """Run all checks on the clean, scored and final tables and union the results."""
    return (
        evaluate_expectations(profile_clean_claims(clean))
        .union(evaluate_expectations(compute_score_checks(scored)))
        .union(evaluate_expectations(compute_trend_checks(final)))
    )
