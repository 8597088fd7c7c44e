"""Individual steps of the targeting pipeline, for inspecting one rule or formula in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from rxlantern.functions import scores, text
from rxlantern.models.score_grid import NORM_COLUMNS, ScoreGrid
from rxlantern.models.segments import (
    STANDARD_CENTRES,
    SegmentModel,
    silhouette_of_sample,
    with_standardized_scores,
)
from rxlantern.operators import (
    cleaning,
    clustering,
    quality,
    ranking,
    reports,
    targeting,
    trends,
)
from rxlantern.operators.profiles import IDENTITY_COLUMNS, build_profiles
from rxlantern.operators.scoring import SCORE_COLUMNS
from rxlantern.operators.winback import is_winback_candidate
from rxlantern.plans.dataset import ClaimsDataset
from rxlantern.plans.run import TargetingRun
from rxlantern.runtime import materialize, resolve_output_dir
from rxlantern.sources.sinks import read_csv, materialize_table, write_csv

# Example query that joins both published tables: top scorers' spend by territory and drug type.
TOP_SCORER_SPEND_SQL = """
    SELECT p.territory, p.drug_type, count(*) AS prescribers, sum(p.cents) / 100 AS drug_cost
    FROM (
        SELECT npi, territory, drug_type, sum(bigint(rint(total_drug_cost * 100))) AS cents
        FROM prescriptions
        GROUP BY npi, territory, drug_type
    ) AS p
    JOIN hcp_master AS h USING (npi)
    WHERE h.rfm_score >= 3.5
    GROUP BY p.territory, p.drug_type
"""


def read_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw claims and validate them against their declared schema."""
    return ClaimsDataset(spark, data_dir).raw_claims


def clean_claims_as_parquet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean claims as Parquet, partitioned by year, and return the stored table."""
    path = f"{resolve_output_dir(spark, out_dir)}/clean_claims_parquet"
    return materialize_table(
        ClaimsDataset(spark, data_dir).clean(), path, partition_by=["year"]
    )


def clean_claims_as_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean claims as CSV and read them back. Empty strings are read as null."""
    clean_df = ClaimsDataset(spark, data_dir).clean()
    path = f"{resolve_output_dir(spark, out_dir)}/clean_claims_csv"
    write_csv(clean_df, path)
    return read_csv(spark, path, clean_df.schema)


def answer_sql(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    statement: str = TOP_SCORER_SPEND_SQL,
) -> DataFrame:
    """Run a SQL query on hcp_master and prescriptions, building them first if missing or stale."""
    run = TargetingRun(spark, data_dir, out_dir)
    run.build("scored", resume=True)
    return run.sql(statement)


def drop_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw claims with a null NPI."""
    return cleaning.filter_valid_claims(read_raw_claims(spark, data_dir), ["null_npi"])


def keep_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only raw claims from the United States."""
    return cleaning.filter_valid_claims(read_raw_claims(spark, data_dir), ["non_us"])


def drop_suppressed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw claims that are flagged as suppressed."""
    return cleaning.filter_valid_claims(
        read_raw_claims(spark, data_dir), ["suppressed"]
    )


def keep_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only raw claims with a positive claim count and cost."""
    return cleaning.filter_valid_claims(
        read_raw_claims(spark, data_dir), ["bad_claims", "bad_cost"]
    )


def normalize_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw claim's original and normalized specialty."""
    dataset = ClaimsDataset(spark, data_dir)
    normalized_df = cleaning.normalize_specialty(
        dataset.raw_claims, dataset.specialty_synonyms
    )
    return normalized_df.select("row_id", "specialty_description", "specialty")


def impute_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw claim's specialty and whether it was imputed from the drug."""
    dataset = ClaimsDataset(spark, data_dir)
    normalized_df = cleaning.normalize_specialty(
        dataset.raw_claims, dataset.specialty_synonyms
    )
    flagged_df = normalized_df.withColumn("imputed", isnull("specialty"))
    imputed_df = cleaning.impute_specialty(flagged_df, dataset.drug_catalog)
    return imputed_df.select("row_id", "drug_name", "specialty", "imputed")


def normalize_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw claim's original and normalized drug name."""
    dataset = ClaimsDataset(spark, data_dir)
    drugs_df = dataset.raw_claims.selectExpr(
        "row_id", "drug_name AS sent_as", "drug_name"
    )
    return cleaning.normalize_drug(drugs_df, dataset.drug_catalog).select(
        *drugs_df.columns
    )


def assign_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw claim's state and sales territory."""
    dataset = ClaimsDataset(spark, data_dir)
    assigned_df = cleaning.assign_territory(
        dataset.raw_claims, dataset.state_territories
    )
    return assigned_df.select("row_id", "nppes_provider_state", "territory")


def fill_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw claim's first name, filling missing values with a placeholder."""
    return cleaning.fill_first_name(read_raw_claims(spark, data_dir)).select(
        "row_id", "first_name"
    )


def prescriber_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clean claims into one unscored profile per prescriber."""
    return build_profiles(ClaimsDataset(spark, data_dir).clean())


def brand_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's total and brand-drug claim counts."""
    profiles_df = ClaimsDataset(spark, data_dir).profiles("brand_claims")
    return profiles_df.select("npi", "frequency", "brand_claims")


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's brand share of claims."""
    return (
        ClaimsDataset(spark, data_dir).profiles("brand_sov").select("npi", "brand_sov")
    )


def brand_share_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's brand share with the percentage label used in the target list."""
    return brand_share(spark, data_dir).withColumn(
        "label", text.percent_label(col("brand_sov"))
    )


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's latest active year and recency score."""
    score_col = scores.recency_score(col("recency_year")).alias("r_score")
    return (
        ClaimsDataset(spark, data_dir)
        .profiles()
        .select("npi", "recency_year", score_col)
    )


def volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all prescribers by ascending spend, breaking ties by NPI."""
    volumes_df = materialize(
        ClaimsDataset(spark, data_dir).profiles().select("npi", "volume")
    )
    ranked_df = ranking.with_rank(volumes_df, ["volume", "npi"])
    return ranked_df.selectExpr("npi", "volume", "rank AS volume_rank")


def quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's claim count and spend with their quartile scores."""
    scored_df = ClaimsDataset(spark, data_dir).scored()
    return scored_df.select("npi", "frequency", "volume", "f_score", "v_score")


def rfm_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's three component scores and their weighted sum."""
    return (
        ClaimsDataset(spark, data_dir)
        .scored()
        .select("npi", *SCORE_COLUMNS, "rfm_score")
    )


def standardized_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's scores and the standardized scores used to fit segments."""
    return with_standardized_scores(rfm_score(spark, data_dir))


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prescriber to the nearest centroid in ``STANDARD_CENTRES``."""
    cluster_col = clustering.nearest_centre(NORM_COLUMNS, STANDARD_CENTRES).alias(
        "cluster"
    )
    return standardized_scores(spark, data_dir).select("npi", "rfm_score", cluster_col)


def label_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each prescriber's cluster with a segment name based on the rank of its mean score."""
    return clustering.label_segments(assign_clusters(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four segments with MLlib k-means, as a cross-check of the pipeline's own model."""
    segmented_df = clustering.kmeans_segments(
        standardized_scores(spark, data_dir), NORM_COLUMNS
    )
    return segmented_df.select("npi", *NORM_COLUMNS, "rfm_score", "cluster", "segment")


def fitted_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four segments and compute the silhouette score on 10,000 sampled prescribers."""
    scored_df = rfm_score(spark, data_dir)
    centroids = SegmentModel.fit(ScoreGrid.of(scored_df)).centres
    return silhouette_of_sample(scored_df, targeting.sample_exact(scored_df), centroids)


def sample_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic random sample of 10,000 unscored profiles."""
    return targeting.sample_exact(
        materialize(ClaimsDataset(spark, data_dir).profiles())
    )


def annual_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each prescriber's claims per year."""
    return ClaimsDataset(spark, data_dir).annual_claims()


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year slope, in percent, for prescribers active in multiple years."""
    slopes_df = trends.fit_trend_slopes(annual_claims(spark, data_dir)).filter(
        "years_active > 1"
    )
    return slopes_df.select("npi", "years_active", "yoy_slope_pct")


def classify_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's year-over-year slope and trend label."""
    slopes_df = trends.fit_trend_slopes(annual_claims(spark, data_dir))
    return slopes_df.select("npi", "yoy_slope_pct", "trend")


def attach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prescriber's trend to their recency, frequency and volume."""
    dataset = ClaimsDataset(spark, data_dir)
    return trends.with_trend(dataset.profiles(), dataset.annual_claims())


def dormant_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prescribers in the top spend quartile who have the lowest recency score."""
    return (
        ClaimsDataset(spark, data_dir)
        .scored(*IDENTITY_COLUMNS)
        .filter(is_winback_candidate())
    )


def recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery rate that each prescriber would have as a win-back candidate."""
    rate_col = scores.recovery_rate(
        scores.years_since(col("recency_year")), col("specialty")
    )
    profiles_df = ClaimsDataset(spark, data_dir).profiles("specialty")
    return profiles_df.select(
        "npi", "specialty", "recency_year", rate_col.alias("recovery_rate")
    )


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and data quality issues in the raw claims, directly at the source."""
    raw_df = read_raw_claims(spark, data_dir)
    return quality.profile_raw_claims(raw_df).withColumn(
        "column_count", lit(len(raw_df.columns))
    )


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, prescribers and specialties that remain after cleaning."""
    return quality.profile_clean_claims(
        ClaimsDataset(spark, data_dir).clean("npi", "specialty")
    )


def score_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score range and the number of duplicate prescribers."""
    return quality.compute_score_checks(rfm_score(spark, data_dir))


def segment_order_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that mean scores decrease in the order implied by the segment labels."""
    summary_df = reports.summarize_segments(ClaimsDataset(spark, data_dir).segmented())
    return summary_df.selectExpr(
        "count(*) AS segments", "count_if(order_ok) > 0 AS order_ok"
    )


def trend_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prescribers whose trend label is inconsistent with their slope."""
    return quality.compute_trend_checks(attach_trend(spark, data_dir))
