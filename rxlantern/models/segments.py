"""Assignment of prescribers to named segments based on their standardised scores."""

from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from rxlantern.models.score_grid import SEED, Scaling, ScoreGrid
from rxlantern.operators import clustering
from rxlantern.operators.clustering import SEGMENTS, Centres
from rxlantern.operators.scoring import SCORE_COLUMNS
from rxlantern.runtime import create_local_df
from rxlantern.sources import files

# The agreed default segment centres in (r_norm, f_norm, v_norm), used when not refitting.
STANDARD_CENTRES = (
    (0.6, 0.9, 0.9),
    (-1.2, 0.5, 0.5),
    (0.5, -0.6, -0.6),
    (-1.3, -1.0, -1.0),
)

# Segments with a silhouette above this threshold are separated well enough for visit planning.
ACTIONABLE_SILHOUETTE = 0.35


@dataclass(frozen=True)
class SegmentModel:
    """The scaling, cluster centres and segment names needed to segment scored prescribers."""

    scaling: Scaling
    centres: list[list[float]]
    names: dict[int, str]

    @classmethod
    def from_centres(
        cls, grid: ScoreGrid, centres: Centres = STANDARD_CENTRES
    ) -> "SegmentModel":
        """Build a model from fixed centres, naming each cluster by its prescribers' mean score."""
        labels = grid.nearest(centres)
        mean_scores = {
            cluster_id: Fraction(
                int(grid.score_totals[labels == cluster_id].sum()),
                int(grid.prescribers[labels == cluster_id].sum()),
            )
            for cluster_id in sorted(set(labels.tolist()))
        }
        float_centres = [[float(x) for x in centre] for centre in centres]
        return cls(grid.scaling, float_centres, clustering.name_clusters(mean_scores))

    @classmethod
    def fit(cls, grid: ScoreGrid, seed: int = SEED) -> "SegmentModel":
        """Fit the centres with k-means."""
        return cls.from_centres(grid, grid.kmeans(len(SEGMENTS), seed).centres)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        params = files.read_json(spark, path)
        names = {int(cluster_id): name for cluster_id, name in params["names"].items()}
        return cls(Scaling(**params["scaling"]), params["centres"], names)

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    def apply(self, scored_df: DataFrame) -> DataFrame:
        """Add the standardised scores, ``cluster`` and ``segment`` without a join or shuffle."""
        return (
            scored_df.withColumns(self.scaling.columns())
            .withColumn("cluster", self.scaling.nearest_centre(self.centres))
            .withColumn("segment", clustering.cluster_name(col("cluster"), self.names))
        )


def with_standardized_scores(scored_df: DataFrame) -> DataFrame:
    """Add ``r_norm``, ``f_norm`` and ``v_norm``: the scores standardised over all rows."""
    return scored_df.withColumns(ScoreGrid.of(scored_df).scaling.columns())


def assign_segments(
    scored_df: DataFrame, centres: Centres = STANDARD_CENTRES
) -> DataFrame:
    """Add the standardised scores, ``cluster`` and ``segment`` using the given centres."""
    return SegmentModel.from_centres(ScoreGrid.of(scored_df), centres).apply(scored_df)


def assign_segments_per_year(
    snapshots_df: DataFrame, years: list[int], centres: Centres = STANDARD_CENTRES
) -> DataFrame:
    """Add ``segment``, computing the scaling and segment names separately for each ``as_of_year``.

    Segments are joined from a broadcast lookup table with at most 64 rows per year.
    """
    lookup_rows = []
    for year, grid in ScoreGrid.per_year(snapshots_df, years).items():
        names = SegmentModel.from_centres(grid, centres).names
        assignments = zip(grid.scores.tolist(), grid.nearest(centres), strict=True)
        lookup_rows += [
            (year, *scores, names[cluster_id]) for scores, cluster_id in assignments
        ]
    schema = "as_of_year int, r_score int, f_score int, v_score int, segment string"
    lookup_df = broadcast(
        create_local_df(snapshots_df.sparkSession, lookup_rows, schema)
    )
    return snapshots_df.join(lookup_df, ["as_of_year", *SCORE_COLUMNS], "left")


def is_actionable(silhouette: float | None) -> bool:
    return silhouette is not None and silhouette > ACTIONABLE_SILHOUETTE


def silhouette_by_cluster(
    scored_df: DataFrame, centres: Centres = STANDARD_CENTRES
) -> DataFrame:
    """Return the exact silhouette of each non-empty cluster, and overall as cluster -1."""
    grid = ScoreGrid.of(scored_df)
    labels = grid.nearest(centres)
    stats = [(-1, grid.prescribers, grid.silhouette(labels))]
    for cluster_id in sorted(set(labels.tolist())):
        counts = grid.prescribers[labels == cluster_id]
        stats.append((cluster_id, counts, grid.silhouette(labels, cluster_id)))
    return create_local_df(
        scored_df.sparkSession,
        [
            (cluster_id, int(counts.sum()), silhouette, is_actionable(silhouette))
            for cluster_id, counts, silhouette in stats
        ],
        "cluster int, prescribers bigint, silhouette double, actionable boolean",
    )


def silhouette_of_sample(
    scored_df: DataFrame, sample_df: DataFrame, centres: Centres = STANDARD_CENTRES
) -> DataFrame:
    """Return one row with the silhouette of ``sample_df``, using the scaling of ``scored_df``."""
    full_grid = ScoreGrid.of(scored_df)
    sample_grid = ScoreGrid.of(sample_df, full_grid.scaling)
    silhouette = sample_grid.silhouette(sample_grid.nearest(centres))
    sizes = (int(grid.prescribers.sum()) for grid in (full_grid, sample_grid))
    return create_local_df(
        scored_df.sparkSession,
        [(*sizes, silhouette, is_actionable(silhouette))],
        "prescribers bigint, sample_size bigint, silhouette double, actionable boolean",
    )


def collect_centres(centres_df: DataFrame) -> list[list[float]]:
    """Collect the centres from the output of ``refine_centres`` to warm-start the next refresh."""
    rows = centres_df.select("cluster", "r_centre", "f_centre", "v_centre").collect()
    return [centre for _, *centre in sorted(rows)]


def refine_centres(
    scored_df: DataFrame, centres: Centres = STANDARD_CENTRES
) -> DataFrame:
    """Run k-means from ``centres`` and return one row per centre, numbered in input order."""
    result = ScoreGrid.of(scored_df).refine(centres)
    stats = zip(
        result.centres.tolist(),
        result.sizes.tolist(),
        result.costs.tolist(),
        strict=True,
    )
    return create_local_df(
        scored_df.sparkSession,
        [
            (cluster_id, *centre, size, cost, result.iterations)
            for cluster_id, (centre, size, cost) in enumerate(stats)
        ],
        "cluster int, r_centre double, f_centre double, v_centre double, "
        "prescribers bigint, cost double, rounds int",
    )


def compare_segment_counts(
    scored_df: DataFrame, k_values: range = range(2, 9)
) -> DataFrame:
    """Fit k-means for each ``k`` and return one row per ``k`` and observed score combination.

    ``is_best`` marks the ``k`` with the highest silhouette, preferring the smaller one on a tie.
    """
    grid = ScoreGrid.of(scored_df)
    results = {k: grid.kmeans(k) for k in k_values if 2 <= k <= len(grid.points)}
    silhouettes = {k: grid.silhouette(result.clusters) for k, result in results.items()}
    best_k = max(silhouettes, key=silhouettes.get, default=None)
    rows = [
        (
            k,
            *scores,
            size,
            cluster_id,
            float(result.costs.sum()),
            silhouettes[k],
            k == best_k,
        )
        for k, result in results.items()
        for scores, size, cluster_id in zip(
            grid.scores.tolist(),
            grid.prescribers.tolist(),
            result.clusters.tolist(),
            strict=True,
        )
    ]
    return create_local_df(
        scored_df.sparkSession,
        rows,
        "k int, r_score int, f_score int, v_score int, prescribers bigint, cluster int, "
        "cost double, silhouette double, is_best boolean",
    )
