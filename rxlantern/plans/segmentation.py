"""Jobs that assign, evaluate and maintain prescriber segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, ln

from rxlantern.models import segments
from rxlantern.models.score_grid import NORM_COLUMNS, ScoreGrid
from rxlantern.models.segments import STANDARD_CENTRES, SegmentModel
from rxlantern.operators import clustering, history, reports
from rxlantern.operators.clustering import Centres
from rxlantern.operators.scoring import SCORE_COLUMNS
from rxlantern.operators.targeting import sample_exact
from rxlantern.plans.dataset import SNAPSHOT_YEARS, ClaimsDataset
from rxlantern.runtime import resolve_output_dir
from rxlantern.sources.sinks import materialize_table


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each prescriber to the segment of the nearest standard centroid, without fitting."""
    distance = clustering.distance_to_nearest(NORM_COLUMNS, STANDARD_CENTRES).alias(
        "distance"
    )
    return (
        ClaimsDataset(spark, data_dir)
        .segmented()
        .select("npi", "cluster", distance, "segment")
    )


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the segments and check that they rank in the expected order of value."""
    return reports.summarize_segments(ClaimsDataset(spark, data_dir).segmented())


def segment_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest whether historical segments ranked prescribers by their subsequent spend."""
    data = ClaimsDataset(spark, data_dir)
    return history.segment_outcomes(
        data.segmented_as_of(SNAPSHOT_YEARS[:-1]), data.annual_spend()
    )


def sample_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 10,000 prescribers for segment validation."""
    segmented = ClaimsDataset(spark, data_dir).segmented()
    return sample_exact(segmented.select("npi", *SCORE_COLUMNS, "rfm_score", "segment"))


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score per cluster, over all prescribers."""
    return segments.silhouette_by_cluster(ClaimsDataset(spark, data_dir).scored())


def sampled_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score from a sample of 10,000 to check if segments are actionable."""
    scored = ClaimsDataset(spark, data_dir).scored()
    return segments.silhouette_of_sample(scored, sample_exact(scored))


def refine_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: Centres = STANDARD_CENTRES,
) -> DataFrame:
    """Refit the centroids to current prescribers and persist them for the next refresh."""
    centroids = segments.refine_centres(ClaimsDataset(spark, data_dir).scored(), start)
    return materialize_table(
        centroids.coalesce(1), f"{resolve_output_dir(spark, out_dir)}/segment_centres"
    )


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare k-means cost and silhouette score for k = 2 to 8, to validate the choice of k = 4."""
    return segments.compare_segment_counts(ClaimsDataset(spark, data_dir).scored())


def segment_on_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster prescribers on standardized recency, log claims, log spend and brand share."""
    features = {
        "recency_z": col("recency_year"),
        "frequency_z": ln("frequency"),
        "volume_z": ln("volume"),
        "brand_z": col("brand_sov"),
    }
    scaled = clustering.standardize(
        ClaimsDataset(spark, data_dir).scored("brand_sov"), features
    )
    segmented = clustering.kmeans_segments(scaled, list(features))
    return segmented.select("npi", *features, "cluster", "segment")


def reuse_segment_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save last year's segment model, then apply it to both years with the same scaling."""
    last_year, this_year = SNAPSHOT_YEARS[-2:]
    snapshots = ClaimsDataset(spark, data_dir).scored_as_of([last_year, this_year])
    path = f"{resolve_output_dir(spark, out_dir)}/segment_model.json"
    grid = ScoreGrid.of(snapshots.filter(col("as_of_year") == last_year))
    SegmentModel.fit(grid).save(spark, path)
    segmented = SegmentModel.load(spark, path).apply(snapshots)
    return segmented.select("as_of_year", "npi", *NORM_COLUMNS, "cluster", "segment")
