"""Sales targeting outputs: target lists, call plans, rep assignments and control groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    element_at,
    expr,
    lit,
    rint,
    when,
    xxhash64,
)

from rxlantern.functions.amounts import to_cents, to_dollars, to_wide_decimal
from rxlantern.functions.scores import DECLINING, GROWING, STANDARD_WEIGHTS
from rxlantern.functions.text import percent_label
from rxlantern.operators.clustering import HIGH_PRIORITY, SEGMENTS, segment_order
from rxlantern.operators.profiles import Describe, as_they_are
from rxlantern.operators.ranking import top_k_per_group, with_rank
from rxlantern.operators.sampling import take_smallest_by_hash
from rxlantern.operators.scoring import SCORE_COLUMNS
from rxlantern.operators.winback import is_winback_candidate
from rxlantern.runtime import create_local_df

TARGETS_PER_SEGMENT = 5

# A common call cadence: monthly, every other month, twice a year and once a year.
VISITS_PER_YEAR = dict(zip(SEGMENTS, (12, 6, 2, 1), strict=True))

RANKED_COLUMNS = (
    "territory",
    "segment",
    "rank_in_segment",
    "npi",
    "last_name",
    "first_name",
    "specialty",
    "state",
    "trend",
    "yoy_slope_pct",
    "recency_year",
    "frequency",
    "volume",
    "brand_sov",
    "rfm_score",
)

FULL_EXPORT_COLUMNS = (
    "npi",
    "last_name",
    "first_name",
    "state",
    "territory",
    "specialty",
    "recency_year",
    "frequency",
    "volume",
    "brand_sov",
    *SCORE_COLUMNS,
    "rfm_score",
    "segment",
    "trend",
    "yoy_slope_pct",
)


def top_k_per_segment(segmented: DataFrame, k: int = TARGETS_PER_SEGMENT) -> DataFrame:
    """Return the top ``k`` prescribers by score per territory and segment, breaking ties by lowest NPI."""
    order_by = [desc("rfm_score"), "npi"]
    return top_k_per_group(
        segmented, ["territory", "segment"], order_by, k, "rank_in_segment"
    )


def ranked_targets(
    prescribers: DataFrame,
    k: int = TARGETS_PER_SEGMENT,
    describe: Describe = as_they_are,
) -> DataFrame:
    """Return the formatted target list, sorted by territory, segment priority and rank.

    Territories are ordered by their lowest NPI.
    """
    territories = prescribers.groupBy("territory").agg(F.min("npi").alias("lowest_npi"))
    return (
        describe(top_k_per_segment(prescribers, k))
        .withColumns(
            {"volume": rint("volume"), "brand_sov": percent_label(col("brand_sov"))}
        )
        .join(territories, "territory")
        .orderBy("lowest_npi", segment_order(), "rank_in_segment")
        .select(*RANKED_COLUMNS)
    )


def build_full_export(prescribers: DataFrame) -> DataFrame:
    """Build the dashboard extract of all prescribers with their scores, segment and trend."""
    return prescribers.select(*FULL_EXPORT_COLUMNS)


def build_annual_export(yearly_claims: DataFrame, prescribers: DataFrame) -> DataFrame:
    """Build the line-chart extract: annual claims joined to prescriber dimensions for filtering."""
    dimensions = prescribers.select("npi", "segment", "trend", "specialty", "territory")
    return yearly_claims.join(dimensions, "npi", "left")


def call_plan(prescribers: DataFrame) -> DataFrame:
    """Rank prescribers in call order within each territory and track (visit or re-engagement).

    Visits are ordered by segment, then score. Win-back candidates are ordered by
    ``recoverable_volume``.
    """
    is_winback = is_winback_candidate()
    is_high_priority = col("segment") == HIGH_PRIORITY
    action = (
        when(is_winback, "win back")
        .when(is_high_priority & (col("trend") == GROWING), "accelerate")
        .when(is_high_priority & (col("trend") == DECLINING), "protect")
        .otherwise("standard")
    )
    calls = prescribers.select(
        "npi",
        "territory",
        "segment",
        "trend",
        when(is_winback, "reengage").otherwise("visit").alias("track"),
        action.alias("rep_action"),
        when(is_winback, 0).otherwise(segment_order()).alias("tier"),
        when(is_winback, col("recoverable_volume"))
        .otherwise(col("rfm_score"))
        .alias("worth"),
    )
    ranked = with_rank(calls, ["tier", desc("worth"), "npi"], by=["territory", "track"])
    return ranked.withColumnRenamed("rank", "call_order").drop(
        "tier", "worth", "group_size"
    )


def required_annual_visits(
    visits_per_year: Mapping[str, int] = VISITS_PER_YEAR,
) -> Column:
    """Return the number of annual visits required for each row's ``segment``."""
    return element_at(
        lit([visits_per_year[name] for name in SEGMENTS]), segment_order().cast("int")
    )


def assign_reps(
    segmented: DataFrame,
    capacity: int = 1500,
    visits_per_year: Mapping[str, int] = VISITS_PER_YEAR,
) -> DataFrame:
    """Split each territory evenly across the reps it needs at ``capacity`` visits per rep per year.

    Prescribers are sorted by state, so that each rep covers few states, and bucketed by cumulative
    visits. A rep's workload differs from an even split by less than one prescriber's visits.
    """
    required_visits = required_annual_visits(visits_per_year).alias("visits")
    accounts = segmented.select("npi", "territory", "state", "segment", required_visits)
    return (
        with_rank(accounts, ["state", "npi"], by=["territory"], accumulate="visits")
        .withColumn("reps", expr(f"(group_total + {capacity - 1}) div {capacity}"))
        .withColumn(
            "rep_no", expr("(running_total - visits) * reps div group_total + 1")
        )
        .select(*accounts.columns, "rep_no", "reps")
    )


def _sampling_hash(namespace: str, seed: int) -> Column:
    """Hash the NPI with ``namespace`` and ``seed``. Unlike ``rand``, this is stable across retries."""
    return xxhash64(lit(f"{namespace} {seed}"), "npi")


def sample_exact(
    prescribers: DataFrame, size: int = 10_000, seed: int = 42
) -> DataFrame:
    """Sample exactly ``size`` prescribers without replacement, or return all if there are fewer."""
    return take_smallest_by_hash(
        prescribers, _sampling_hash("sample", seed), size, "npi"
    )


def with_control_group(
    prescribers: DataFrame,
    strata: Sequence[str],
    rows_per_control: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Add ``is_control``, true for a random ``1 / rows_per_control`` of each stratum, rounded down."""
    hashed = prescribers.withColumn("lot", _sampling_hash("control", seed))
    ranked = with_rank(hashed, ["lot", "npi"], by=strata)
    is_control = col("rank") * rows_per_control <= col("group_size")
    return ranked.select(*prescribers.columns, is_control.alias("is_control"))


def compute_weight_sensitivity(
    scored: DataFrame, step: int = 5, min_weight: int = 10, threshold: int = 300
) -> DataFrame:
    """Count targets for each combination in a grid of RFM weights that sum to 100.

    Weights vary by ``step`` and are at least ``min_weight``. A target is a prescriber whose weighted
    score is at least ``threshold``. ``gained`` and ``lost`` are relative to the standard weights.
    Prescribers are pre-aggregated into their 64 score combinations.
    """
    weight_cols = ("r_weight", "f_weight", "v_weight")
    weight_range = range(min_weight, 100, step)
    weight_grid = [
        (r, f, 100 - r - f)
        for r in weight_range
        for f in weight_range
        if 100 - r - f >= min_weight
    ]
    grid_expr = expr(
        f"inline(array({', '.join(map(str, weight_grid))})) AS ({', '.join(weight_cols)})"
    )

    def meets_threshold(r: object, f: object, v: object) -> Column:
        return expr(f"{r} * r_score + {f} * f_score + {v} * v_score >= {threshold}")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    is_target = meets_threshold(*weight_cols)
    is_baseline_target = meets_threshold(
        *(round(100 * weight) for weight in STANDARD_WEIGHTS)
    )
    score_groups = scored.groupBy(*SCORE_COLUMNS).agg(
        count("*").alias("members"),
        F.sum(to_wide_decimal(to_cents("volume"))).alias("cents"),
    )
    # A zero-count placeholder row keeps every weight combination in the result for empty input.
    placeholder = create_local_df(scored.sparkSession, [(0,)], "members bigint")
    return (
        score_groups.unionByName(placeholder, allowMissingColumns=True)
        .select("*", grid_expr)
        .groupBy(*weight_cols)
        .agg(
            sum_if("members", is_target).alias("targets"),
            to_dollars(sum_if("cents", is_target)).alias("target_volume"),
            sum_if("members", is_target & ~is_baseline_target).alias("gained"),
            sum_if("members", is_baseline_target & ~is_target).alias("lost"),
        )
    )
