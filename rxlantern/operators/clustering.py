"""Feature scaling, k-means clustering and segment labelling for arbitrary numeric features."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    lit,
    rint,
    sqrt,
    stddev_pop,
    struct,
)

from rxlantern.functions.scores import score_to_thousandths
from rxlantern.runtime import run_in_parallel, materialize

# Segment names from the most to the least valuable.
SEGMENTS = ("High Priority", "Growth", "Maintenance", "Dormant")
HIGH_PRIORITY = SEGMENTS[0]

Centres = Sequence[Sequence[float]]

_POINTS_PER_TASK = 100_000


def segment_order() -> Column:
    """Return the 1-based rank of the row's ``segment``, most valuable first."""
    return array_position(lit(list(SEGMENTS)), col("segment"))


def standardize(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature's z-score, or 0 if the feature is constant.

    Uses the population standard deviation, whereas MLlib's scaler uses the sample one.
    """
    stats = df.agg(
        *(struct(avg(x), stddev_pop(x), F.min(x) < F.max(x)) for x in features.values())
    ).first()
    return df.withColumns(
        {
            name: (feature - mean) / stddev if has_variance else lit(0.0)
            for (name, feature), (mean, stddev, has_variance) in zip(
                features.items(), stats, strict=True
            )
        }
    )


def fit_centres(
    df: DataFrame,
    features: Sequence[str],
    k: int = len(SEGMENTS),
    seed: int = 42,
    starts: int = 10,
    max_iterations: int = 300,
) -> list[list[float]]:
    """Run MLlib k-means ``starts`` times on all rows and return the lowest-cost run's centres.

    Duplicate rows are merged into one weighted point. Random initialization depends on
    partitioning, so points are repartitioned and sorted by value for determinism. Returns fewer
    than ``k`` centres if there are fewer than ``k`` distinct points.
    """
    point = array(*(rint(col(feature) * 1e6) / 1e6 for feature in features))
    distinct_points = materialize(df.groupBy(point.alias("point")).count())
    num_points = distinct_points.count()
    if num_points <= k:
        return sorted(row.point for row in distinct_points.collect()) or [
            [0.0] * len(features)
        ]
    points = materialize(
        distinct_points.repartition(ceil(num_points / _POINTS_PER_TASK), "point")
        .sortWithinPartitions("point")
        .select(array_to_vector("point").alias("features"), "count")
    )

    def fit_once(run_index: int) -> tuple[float, list[list[float]]]:
        # The default initSteps=2 can produce fewer than k centres on small datasets.
        estimator = KMeans(
            k=k, initSteps=k, maxIter=max_iterations, tol=1e-3, weightCol="count"
        )
        estimator.setSeed(seed + run_index)
        model = estimator.fit(points)
        centres = sorted(centre.tolist() for centre in model.clusterCenters())
        return model.summary.trainingCost, centres

    runs = [
        lambda run_index=run_index: fit_once(run_index) for run_index in range(starts)
    ]
    return min(run_in_parallel(df.sparkSession, *runs))[1]


def _squared_distances(features: Sequence[str], centres: Centres) -> Column:
    """Return an array of the row's squared distances to each centre."""

    def squared_distance_sql(centre: Sequence[float]) -> str:
        diffs = (
            f"(`{x}` - {float(coord)!r}D)"
            for x, coord in zip(features, centre, strict=True)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(squared_distance_sql, centres))})")


def nearest_centre(features: Sequence[str], centres: Centres) -> Column:
    """Return the 0-based index of the nearest centre; ties go to the lowest index."""
    sq_distances = _squared_distances(features, centres)
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")


def distance_to_nearest(features: Sequence[str], centres: Centres) -> Column:
    """Return the Euclidean distance to the nearest centre."""
    return sqrt(array_min(_squared_distances(features, centres)))


def name_clusters(
    mean_scores: Mapping[int, Fraction], names: Sequence[str] = SEGMENTS
) -> dict[int, str]:
    """Name clusters by descending mean score. Ties share their average rank, rounded down."""
    if len(mean_scores) > len(names):
        raise ValueError(
            f"{len(mean_scores)} clusters need more names than {list(names)}"
        )
    sorted_means = sorted(mean_scores.values(), reverse=True)
    return {
        cluster: names[sorted_means.index(mean) + (sorted_means.count(mean) - 1) // 2]
        for cluster, mean in mean_scores.items()
    }


def cluster_name(cluster: Column, names: Mapping[int, str]) -> Column:
    """Look up a cluster's name; null if it has none."""
    names_by_index = [names.get(index) for index in range(max(names, default=0) + 1)]
    return get(lit(names_by_index).cast("array<string>"), cluster)


def label_segments(clustered: DataFrame, names: Sequence[str] = SEGMENTS) -> DataFrame:
    """Add ``segment`` by ranking each ``cluster`` on its mean ``rfm_score``."""
    totals = clustered.groupBy("cluster").agg(F.sum(score_to_thousandths()), count("*"))
    means = {
        cluster: Fraction(*sum_and_count)
        for cluster, *sum_and_count in totals.take(len(names) + 1)
    }
    segment = cluster_name(col("cluster"), name_clusters(means, names))
    return clustered.withColumn("segment", segment)


def kmeans_segments(
    scored: DataFrame, features: Sequence[str], starts: int = 10
) -> DataFrame:
    """Add ``cluster`` and ``segment`` from a k-means fit on ``features``."""
    centres = fit_centres(scored, features, starts=starts)
    return label_segments(
        scored.withColumn("cluster", nearest_centre(features, centres))
    )
