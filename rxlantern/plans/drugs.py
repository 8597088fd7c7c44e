"""Drug and market analysis jobs."""

from pyspark.sql import DataFrame, SparkSession

from rxlantern.operators import markets, similarity, trends
from rxlantern.operators.cleaning import filter_named_drugs
from rxlantern.plans.dataset import ClaimsDataset
from rxlantern.runtime import prepare_lookup, resolve_output_dir
from rxlantern.sources.sinks import materialize_table

_PRESCRIBING_COLUMNS = ("npi", "drug_name", "year", "total_claim_count")


def drug_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each drug's share and rank within its market, by territory and year."""
    dataset = ClaimsDataset(spark, data_dir)
    return markets.drug_market_share(
        dataset.clean(*_PRESCRIBING_COLUMNS, "territory"), dataset.drug_catalog
    )


def drug_class_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score prescribers within each drug market and list the top five per market and territory."""
    dataset = ClaimsDataset(spark, data_dir)
    clean_claims = dataset.clean(
        *_PRESCRIBING_COLUMNS, "row_id", "territory", "total_drug_cost"
    )
    return markets.drug_class_targets(clean_claims, dataset.drug_catalog)


def brand_opportunity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescribers whose brand share in a market is below their specialty's, and quantify the gap."""
    dataset = ClaimsDataset(spark, data_dir)
    clean_claims = dataset.clean(
        *_PRESCRIBING_COLUMNS, "row_id", "specialty", "drug_type"
    )
    return markets.brand_opportunity(clean_claims, dataset.drug_catalog)


def brand_share_switchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescribers with a large year-over-year shift to or from brand drugs."""
    clean_claims = ClaimsDataset(spark, data_dir).clean(
        "npi", "year", "drug_type", "total_claim_count"
    )
    return trends.find_brand_share_switchers(clean_claims)


def prescriber_drug_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the trend per prescriber and drug, to show which drugs drive an account's trend."""
    keys = ("npi", "drug_name")
    clean_claims = filter_named_drugs(
        ClaimsDataset(spark, data_dir).clean(*_PRESCRIBING_COLUMNS)
    )
    return trends.fit_trend_slopes(trends.annual_claims(clean_claims, keys), keys)


def new_drug_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-year uptake of each new drug by segment, to inform launch targeting.

    Every drug is listed with the first year it appears in the claims. Where known, ``market_year``
    distinguishes a real launch from an existing drug that is only new to the claims data.
    """
    dataset = ClaimsDataset(spark, data_dir)
    clean_claims = dataset.clean(*_PRESCRIBING_COLUMNS)
    launches = markets.drug_launch_years(clean_claims)
    uptake = markets.launch_uptake(
        clean_claims, launches, dataset.segmented_going_into(launches)
    )
    market_years = dataset.drug_launches.withColumnRenamed("launch_year", "market_year")
    return uptake.join(prepare_lookup(market_years), "drug_name", "left")


def drug_coprescribing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drug pairs that share prescribers, to plan which drugs to promote together."""
    return similarity.find_coprescribed_pairs(
        ClaimsDataset(spark, data_dir).clean("npi", "drug_name")
    )


def approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cost-per-claim percentiles for each drug and year, as price benchmarks."""
    clean_claims = ClaimsDataset(spark, data_dir).clean(
        *_PRESCRIBING_COLUMNS, "total_drug_cost"
    )
    return markets.cost_percentiles(clean_claims)


def approx_prescriber_reach(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write prescriber sketches per drug, territory and year, and estimate reach from them."""
    clean_claims = ClaimsDataset(spark, data_dir).clean(
        *_PRESCRIBING_COLUMNS, "territory"
    )
    path = f"{resolve_output_dir(spark, out_dir)}/reach_sketches"
    return markets.prescriber_reach(
        materialize_table(markets.reach_sketches(clean_claims), path)
    )
