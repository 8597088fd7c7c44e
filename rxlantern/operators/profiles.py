"""Aggregate clean claims into prescriber profiles.

Claims can be heavily skewed toward one prescriber. No aggregation buffer here is larger than a set
of years, and all support partial aggregation, so a hot key shuffles only one row per input
partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    size,
    struct,
    transform,
)

from rxlantern.functions.amounts import to_cents, to_dollars
from rxlantern.functions.scores import brand_share, slope_percent, years_from_as_of
from rxlantern.operators.cleaning import RuleTables, apply_rule_tables, clean_claims
from rxlantern.runtime import materialize

IDENTITY_COLUMNS = ("last_name", "first_name", "state", "territory", "specialty")
RFM_COLUMNS = ("recency_year", "frequency", "volume")
PROFILE_COLUMNS = (
    *IDENTITY_COLUMNS,
    *RFM_COLUMNS,
    "unique_drugs",
    "patient_count",
    "years_active",
    "brand_claims",
    "brand_sov",
)

# Maps each supported profile column to the clean claim columns it is derived from.
_PROFILE_DEPENDENCIES = {
    **{name: ("row_id", name) for name in IDENTITY_COLUMNS},
    "recency_year": ("year",),
    "frequency": ("total_claim_count",),
    "volume": ("total_drug_cost",),
    "unique_drugs": ("drug_name",),
    "patient_count": ("bene_count",),
    "years_active": ("year",),
    "brand_claims": ("drug_type", "total_claim_count"),
    "brand_sov": ("drug_type", "total_claim_count"),
    "yoy_slope_pct": ("year", "total_claim_count"),
    "claim_rows": (),
    "as_sent": ("row_id", "as_sent"),
}

# Maximum number of NPIs to broadcast (tens of megabytes).
MAX_BROADCAST_PRESCRIBERS = 2_000_000

# Adds display-only columns to a top-k result, so they are computed only for the selected rows.
Describe = Callable[[DataFrame], DataFrame]


def as_they_are(prescribers: DataFrame) -> DataFrame:
    """Return the input unchanged: a no-op ``Describe`` for when all columns are present."""
    return prescribers


def claim_columns_for(profile_columns: Sequence[str]) -> list[str]:
    """Return the clean claim columns that ``build_profiles`` needs for these profile columns."""
    return [
        "npi",
        *dict.fromkeys(
            name for column in profile_columns for name in _PROFILE_DEPENDENCIES[column]
        ),
    ]


def first_non_null(column: str, order_by: str = "row_id") -> Column:
    """Aggregate to the first non-null value by ``order_by``, regardless of input row order."""
    return expr(f"min_by({column}, if({column} IS NULL, NULL, {order_by}))")


def total_brand_claims() -> Column:
    """Sum the claims for brand drugs, returning 0 if there are none."""
    return expr("sum(if(drug_type = 'brand', total_claim_count, 0))")


def _claims_slope() -> Column:
    """Aggregate the slope of annual claims using only the distinct years and two sums."""
    year_offsets = transform(collect_set("year"), years_from_as_of)
    return slope_percent(
        points=size(year_offsets),
        sum_x=aggregate(year_offsets, lit(0.0), lambda acc, x: acc + x),
        sum_xx=aggregate(year_offsets, lit(0.0), lambda acc, x: acc + x * x),
        sum_y=F.sum("total_claim_count"),
        sum_xy=F.sum(years_from_as_of(col("year")) * col("total_claim_count")),
    )


def profile_aggregate(column: str) -> Column:
    """Return the aggregate expression that computes a profile column from clean claims."""
    match column:
        case "recency_year":
            return F.max("year")
        case "frequency":
            return F.sum("total_claim_count")
        case "volume":
            return to_dollars(F.sum(to_cents("total_drug_cost")))
        case "unique_drugs":
            return count_distinct("drug_name")
        case "patient_count":
            return expr("sum(coalesce(bene_count, 0))")
        case "years_active":
            return size(collect_set("year")).cast("bigint")
        case "yoy_slope_pct":
            return _claims_slope()
        case "brand_claims":
            return total_brand_claims()
        case "brand_sov":
            return brand_share(total_brand_claims(), F.sum("total_claim_count"))
        case "claim_rows":
            return count("*")
        case _:
            return first_non_null(column)


def build_profiles(
    clean: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate claims to one row per prescriber, or per prescriber within each ``by`` group.

    ``patient_count`` is summed across rows, so a patient on two drugs is counted twice.
    """
    keys = [*by, "npi"]

    def aggregate_columns(names: list[str]) -> DataFrame:
        return clean.groupBy(*keys).agg(
            *(profile_aggregate(name).alias(name) for name in names)
        )

    other_columns = [name for name in columns if name != "unique_drugs"]
    if len(other_columns) in (0, len(columns)):
        return aggregate_columns(list(columns))
    # In a single aggregation, the distinct count would add a per-drug shuffle of the name columns.
    # Aggregated separately, both sides are co-partitioned by prescriber and join without a shuffle.
    return (
        aggregate_columns(other_columns)
        .join(aggregate_columns(["unique_drugs"]), keys, "left")
        .select(*keys, *columns)
    )


def profiles_from_raw(
    raw: DataFrame, rules: RuleTables, columns: Sequence[str]
) -> DataFrame:
    """Build profiles directly from raw claims, for jobs that do not need the clean claims.

    Specialty and territory are never null, so a profile takes them from its first claim. Keeping
    that claim's raw values lets the expensive specialty rules run per prescriber, not per claim.
    """
    if "specialty" not in columns:
        return build_profiles(
            clean_claims(raw, rules, claim_columns_for(columns)), columns
        )
    deferred_columns = [name for name in ("specialty", "territory") if name in columns]
    direct_columns = [name for name in columns if name not in deferred_columns] + [
        "as_sent"
    ]
    raw_fields = struct("specialty_description", "drug_name", "nppes_provider_state")
    clean = clean_claims(
        raw.withColumn("as_sent", raw_fields), rules, claim_columns_for(direct_columns)
    )
    profiles = build_profiles(clean, direct_columns).select("*", "as_sent.*")
    return apply_rule_tables(profiles, rules, deferred_columns).select("npi", *columns)


def update_stale_profiles(
    profiles: DataFrame, clean: DataFrame, stale: DataFrame
) -> DataFrame:
    """Refresh ``profiles`` from ``clean``, assuming only the ``stale`` prescribers have changed.

    If ``stale`` is small enough to broadcast, only those prescribers are re-aggregated. Otherwise
    all profiles are rebuilt, since a shuffle join would send all claims of a hot key to one task.
    """
    stale = materialize(stale.select("npi"))
    if stale.count() > MAX_BROADCAST_PRESCRIBERS:
        return build_profiles(clean)
    rebuilt = build_profiles(clean.join(broadcast(stale), "npi", "left_semi"))
    return profiles.join(broadcast(stale), "npi", "left_anti").unionByName(rebuilt)
