"""Drug market analytics: market share, cost percentiles, prescriber reach and brand opportunity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile_approx,
    rank,
    when,
    zeroifnull,
)

from rxlantern.functions.amounts import percent, to_wide_decimal
from rxlantern.operators.audits import cost_per_claim
from rxlantern.operators.cleaning import filter_named_drugs, with_drug_class
from rxlantern.operators.history import NEW_SEGMENT
from rxlantern.operators.profiles import RFM_COLUMNS, profile_aggregate
from rxlantern.operators.ranking import top_k_per_group
from rxlantern.operators.scoring import score_profiles
from rxlantern.operators.skew import skew_aware_join
from rxlantern.runtime import prepare_lookup, materialize, pin

# HyperLogLog with 2^13 registers: at most 8 KB per sketch, with a standard error of 1.2%.
_SKETCH_BITS = 13


def drug_market_share(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each drug's claim share and rank within its class, per territory and year.

    ``previous_share_pct`` is 0 if the market had claims in the previous year but the drug did not,
    and null if the market had none. Window partitions hold at most one row per catalog drug and
    year.
    """

    def previous_year_window(*keys: str) -> WindowSpec:
        year_window = Window.partitionBy("territory", *keys).orderBy(
            col("year").cast("bigint")
        )
        return year_window.rangeBetween(-1, -1)

    market_window = Window.partitionBy("territory", "drug_class", "year")
    market_existed = count("*").over(previous_year_window("drug_class")) > 0
    previous_share = zeroifnull(
        F.max("share_pct").over(previous_year_window("drug_class", "drug_name"))
    )
    return (
        with_drug_class(clean, catalog)
        .groupBy("territory", "year", "drug_name", "drug_class")
        .agg(
            count_distinct("npi").alias("prescribers"),
            F.sum("total_claim_count").alias("total_claims"),
        )
        .repartition("territory", "drug_class")
        .withColumn(
            "share_pct",
            percent(col("total_claims"), F.sum("total_claims").over(market_window)),
        )
        .withColumn(
            "market_rank", rank().over(market_window.orderBy(desc("total_claims")))
        )
        .withColumn("previous_share_pct", when(market_existed, previous_share))
    )


def _class_profiles(
    clean: DataFrame, catalog: DataFrame, attribute: str, measures: Sequence[str]
) -> DataFrame:
    """Aggregate measures by prescriber and drug class, with one non-null prescriber attribute.

    Drugs missing from the catalog are kept as a null class until the attribute is resolved across
    all of the prescriber's claims, which avoids a second scan.
    """
    prescriber_attribute = min_by(attribute, "first_row").over(
        Window.partitionBy("npi")
    )
    return (
        with_drug_class(clean, catalog, "left")
        .groupBy("npi", "drug_class")
        .agg(
            F.min("row_id").alias("first_row"),
            *(profile_aggregate(name).alias(name) for name in (attribute, *measures)),
        )
        .select("npi", "drug_class", prescriber_attribute.alias(attribute), *measures)
        .filter("drug_class IS NOT NULL")
    )


def drug_class_targets(clean: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Score prescribers within each drug class and keep the top ``k`` per class and territory."""
    profiles = _class_profiles(clean, catalog, "territory", RFM_COLUMNS)
    scored = score_profiles(profiles, by=["drug_class"])
    market_keys = ["drug_class", "territory"]
    targets = top_k_per_group(
        scored, market_keys, [desc("rfm_score"), "npi"], k, "target_rank"
    )
    return targets.select(*market_keys, "target_rank", "npi", *RFM_COLUMNS, "rfm_score")


def brand_opportunity(clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find prescribers whose brand share in a drug class is below that of their specialty peers.

    ``gap_claims`` is the additional brand claims needed to match the peer share. Peer totals are
    the specialty totals minus the prescriber's own, which avoids a pairwise self-join.
    """
    group_keys = ["specialty", "drug_class"]
    profiles = _class_profiles(
        clean, catalog, "specialty", ["frequency", "brand_claims"]
    )
    prescriber_totals = materialize(profiles.withColumnRenamed("frequency", "claims"))
    specialty_totals = prescriber_totals.groupBy(*group_keys).agg(
        F.sum("claims").alias("all_claims"), F.sum("brand_claims").alias("all_brand")
    )
    peer_claims = expr("all_claims - claims")
    peer_brand = expr("all_brand - brand_claims")
    shortfall = (
        to_wide_decimal(col("claims")) * peer_brand
        - to_wide_decimal(col("brand_claims")) * peer_claims
    )
    return (
        skew_aware_join(prescriber_totals, pin(specialty_totals), group_keys, "npi")
        .filter(shortfall > 0)
        .select(
            *prescriber_totals.columns,
            (peer_brand / peer_claims).alias("peer_share"),
            (shortfall.cast("double") / peer_claims).alias("gap_claims"),
        )
    )


def drug_launch_years(clean: DataFrame) -> DataFrame:
    """Return the first ``year`` in which each drug was prescribed."""
    return pin(
        filter_named_drugs(clean).groupBy("drug_name").agg(F.min("year").alias("year"))
    )


def launch_uptake(
    clean: DataFrame, launches: DataFrame, segmented: DataFrame
) -> DataFrame:
    """Compute each segment's adoption rate in a drug's launch year, from ``drug_launch_years``.

    ``segmented`` holds the segments as of the start of each ``year``, so the new drug's claims
    cannot leak into segment assignment. Prescribers whose first claims fall in that year form the
    ``New`` segment. Segments with no adopters are included.
    """
    new_prescribers = clean.groupBy("npi").agg(F.min("year"), lit(NEW_SEGMENT))
    members = materialize(
        segmented.select("npi", "year", "segment").union(new_prescribers)
    )
    segment_sizes = prepare_lookup(
        members.groupBy("year", "segment").agg(count("*").alias("prescribers"))
    )
    prescriber_claims = (
        filter_named_drugs(clean)
        .groupBy("drug_name", "year", "npi")
        .agg(F.sum("total_claim_count").alias("claims"))
    )
    uptake = (
        skew_aware_join(
            prescriber_claims, launches, ["drug_name", "year"], "npi", "left_semi"
        )
        .join(members, ["npi", "year"])
        .groupBy("drug_name", "year", "segment")
        .agg(count("*").alias("adopters"), F.sum("claims").alias("claims"))
    )
    return (
        launches.join(segment_sizes, "year")
        .join(uptake, ["drug_name", "year", "segment"], "left")
        .fillna(0, ["adopters", "claims"])
        .withColumn("adoption_rate", expr("adopters / prescribers"))
        .withColumnRenamed("year", "launch_year")
    )


def cost_percentiles(
    clean: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate cost-per-claim percentiles by drug and year, with rank error 1/``accuracy``."""
    approx_percentiles = percentile_approx(
        cost_per_claim(), [p / 100 for p in percentiles], accuracy
    )
    estimates = (
        approx_percentiles[i].alias(f"p{p}") for i, p in enumerate(percentiles)
    )
    grouped = filter_named_drugs(clean).groupBy("drug_name", "year")
    return grouped.agg(count("*").alias("row_count"), *estimates)


def reach_sketches(clean: DataFrame) -> DataFrame:
    """Aggregate claims and a mergeable HLL sketch of prescribers by drug, territory and year."""
    return (
        filter_named_drugs(clean)
        .groupBy("drug_name", "territory", "year")
        .agg(
            F.sum("total_claim_count").alias("total_claims"),
            hll_sketch_agg("npi", _SKETCH_BITS).alias("sketch"),
        )
    )


def prescriber_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct prescribers by drug, territory and year; subtotal rows have null keys."""
    keys = ["drug_name", "territory", "year"]
    return sketches.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("total_claims").alias("total_claims"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("prescribers"),
    )
