"""Weighted k-means clustering of prescribers, pre-aggregated by score combination.

Three scores from 1 to 4 have only 64 combinations (grid cells). One Spark aggregation counts the
prescribers per cell, and these counts exactly determine the scaling, k-means cost and silhouette of
the full table. All restarts and iterations therefore share one scan, regardless of table size.
"""

from dataclasses import dataclass
from itertools import product
from math import sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rxlantern.functions.scores import TOP_SCORE, score_to_thousandths
from rxlantern.operators.scoring import SCORE_COLUMNS

NORM_COLUMNS = ("r_norm", "f_norm", "v_norm")

# K-means hyperparameters for segmentation.
SEED = 42
NUM_RESTARTS = 10
MAX_ITERATIONS = 300


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation of each score."""

    means: list[float]
    deviations: list[float]

    def points(self, scores: np.ndarray) -> np.ndarray:
        """Standardise an (n, 3) array of scores. This is the NumPy equivalent of ``columns``."""
        return (scores - self.means) / [std or np.inf for std in self.deviations]

    def nearest_centre(self, centres: np.ndarray) -> Column:
        """Return the index of each row's nearest centre, looked up by score combination.

        The lookup is precomputed because Spark inlines an expression into every filter on it, so
        computing distances in the expression would bloat the query plan.
        """
        combinations = np.array(list(product(range(1, TOP_SCORE + 1), repeat=3)))
        labels = _squared_distances(
            self.points(combinations), np.asarray(centres)
        ).argmin(axis=1)
        index_expr = (
            f"((r_score - 1) * {TOP_SCORE} + f_score - 1) * {TOP_SCORE} + v_score - 1"
        )
        return expr(f"get(array({', '.join(map(str, labels))}), {index_expr})")

    def columns(self) -> dict[str, Column]:
        """Return the standardised score columns by name. A zero-variance score maps to 0."""
        return {
            norm_col: (col(score_col) - mean) / std if std else lit(0.0)
            for norm_col, score_col, mean, std in zip(
                NORM_COLUMNS, SCORE_COLUMNS, self.means, self.deviations, strict=True
            )
        }


@dataclass(frozen=True)
class Clustering:
    """A k-means result: centres, a label per grid cell, and prescribers and cost per cluster."""

    centres: np.ndarray
    clusters: np.ndarray
    sizes: np.ndarray
    costs: np.ndarray
    iterations: int


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _count_cells(scored_df: DataFrame, *group_cols: str) -> list[Row]:
    agg_exprs = count("*").alias("prescribers"), F.sum(score_to_thousandths()).alias(
        "score_total"
    )
    return sorted(
        scored_df.groupBy(*SCORE_COLUMNS, *group_cols).agg(*agg_exprs).collect()
    )


class ScoreGrid:
    """The observed score combinations and the prescriber count for each."""

    def __init__(self, cells: list[Row], scaling: Scaling | None = None):
        self.scores = np.array([cell[:3] for cell in cells], dtype=np.int64).reshape(
            -1, 3
        )
        self.prescribers = np.array(
            [cell.prescribers for cell in cells], dtype=np.int64
        )
        self.score_totals = np.array(
            [cell.score_total for cell in cells], dtype=np.int64
        )
        self.scaling = scaling or self._scaling()
        self.points = self.scaling.points(self.scores)

    @classmethod
    def of(cls, scored_df: DataFrame, scaling: Scaling | None = None) -> "ScoreGrid":
        """Build a grid from scored prescribers, fitting ``scaling`` to them if it is not given."""
        return cls(_count_cells(scored_df), scaling)

    @classmethod
    def per_year(
        cls, snapshots_df: DataFrame, years: list[int]
    ) -> dict[int, "ScoreGrid"]:
        """Build one grid per ``as_of_year`` in ``years`` with a single scan."""
        cells = _count_cells(
            snapshots_df.filter(col("as_of_year").isin(years)), "as_of_year"
        )
        return {
            year: cls([cell for cell in cells if cell.as_of_year == year])
            for year in years
        }

    def _scaling(self) -> Scaling:
        """Compute the moments from integer sums so the result is independent of row order."""
        n = max(int(self.prescribers.sum()), 1)
        sums = (self.prescribers @ self.scores).tolist()
        sq_sums = (self.prescribers @ self.scores**2).tolist()
        scaled_variances = [
            n * sq_sum - total**2 for total, sq_sum in zip(sums, sq_sums, strict=True)
        ]
        return Scaling(
            [total / n for total in sums], [sqrt(v) / n for v in scaled_variances]
        )

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each cell's nearest centre, breaking ties by lowest index."""
        return _squared_distances(self.points, np.asarray(centres)).argmin(axis=1)

    def refine(
        self, initial_centres: np.ndarray, max_iterations: int = MAX_ITERATIONS
    ) -> Clustering:
        """Run Lloyd's algorithm until the assignments converge or ``max_iterations`` is reached.

        Centres keep their indices, and the centre of an empty cluster is left unchanged.
        """
        centres = np.array(initial_centres, dtype=float)
        labels, converged, iterations = None, False, 0
        while not converged and iterations < max_iterations:
            prev_labels = labels
            labels = self.nearest(centres)
            converged = prev_labels is not None and np.array_equal(prev_labels, labels)
            iterations += 1
            centres = self._means(labels, centres)
        sq_errors = ((self.points - centres[labels]) ** 2).sum(axis=1)
        membership = self._membership(labels, np.arange(len(centres)))
        return Clustering(
            centres, labels, membership.sum(0), sq_errors @ membership, iterations
        )

    def kmeans(
        self, k: int, seed: int = SEED, num_restarts: int = NUM_RESTARTS
    ) -> Clustering:
        """Return the lowest-cost result of several k-means++ restarts.

        With ``k`` or fewer cells, each cell becomes its own cluster.
        """
        if len(self.points) <= k:
            return self.refine(self.points if len(self.points) else np.zeros((1, 3)))
        rng = np.random.default_rng(seed)
        results = (
            self._improve(self.refine(self._spread_out(k, rng)))
            for _ in range(num_restarts)
        )
        return min(results, key=lambda result: result.costs.sum())

    def _spread_out(self, k: int, rng: np.random.Generator) -> np.ndarray:
        """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007).

        Cells far from the existing centres are more likely to be sampled.
        """
        sq_dists = _squared_distances(self.points, self.points)
        centre_indices = [
            rng.choice(len(sq_dists), p=self.prescribers / self.prescribers.sum())
        ]
        while len(centre_indices) < k:
            min_sq_dists = sq_dists[centre_indices].min(axis=0)
            weights = min_sq_dists * self.prescribers
            candidates = rng.choice(len(sq_dists), size=3, p=weights / weights.sum())
            centre_indices.append(
                candidates[
                    (
                        np.minimum(sq_dists[candidates], min_sq_dists)
                        @ self.prescribers
                    ).argmin()
                ]
            )
        return self.points[centre_indices]

    def _improve(self, result: Clustering) -> Clustering:
        """Reassign one cell at a time while doing so lowers the cost (Hartigan and Wong, 1979).

        A heavily weighted cell dominates its centre, so ``refine`` alone gets stuck in poor local
        optima. Moving a cell to an empty cluster adds no cost, so this also fills empty clusters.
        """
        weights = self.prescribers[:, None]
        while True:
            sq_dists = _squared_distances(self.points, result.centres)
            assigned_sq_dists = np.take_along_axis(
                sq_dists, result.clusters[:, None], axis=1
            )
            assigned_sizes = result.sizes[result.clusters, None]
            removal_gains = (
                assigned_sq_dists
                * assigned_sizes
                / np.maximum(assigned_sizes - weights, 1)
                * (assigned_sizes > weights)
            )
            gains = weights * (
                removal_gains - sq_dists * result.sizes / (result.sizes + weights)
            )
            np.put_along_axis(gains, result.clusters[:, None], 0, axis=1)
            cell_index, target_cluster = np.unravel_index(gains.argmax(), gains.shape)
            if gains[cell_index, target_cluster] <= 1e-9 * result.costs.sum():
                return result
            labels = result.clusters.copy()
            labels[cell_index] = target_cluster
            result = self.refine(self._means(labels, result.centres))

    def _means(self, labels: np.ndarray, centres: np.ndarray) -> np.ndarray:
        """Return the weighted mean of each cluster, or its current centre if it is empty."""
        membership = self._membership(labels, np.arange(len(centres)))
        sizes = membership.sum(axis=0)[:, None]
        return np.where(
            sizes > 0, membership.T @ self.points / np.maximum(sizes, 1), centres
        )

    def _membership(self, labels: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
        """Return a matrix of prescriber counts by cell (rows) and cluster (columns)."""
        return (labels[:, None] == cluster_ids) * self.prescribers[:, None]

    def silhouette(
        self, labels: np.ndarray, cluster_id: int | None = None
    ) -> float | None:
        """Return the mean Euclidean silhouette, overall or for the cluster ``cluster_id``.

        Returns None if there are fewer than two clusters. MLlib's evaluator uses squared distances,
        which gives much higher values.
        """
        cluster_ids, label_indices = np.unique(labels, return_inverse=True)
        if len(cluster_ids) < 2:
            return None
        membership = self._membership(labels, cluster_ids)
        sizes = membership.sum(axis=0)
        dist_sums = np.sqrt(_squared_distances(self.points, self.points)) @ membership
        intra_dists = dist_sums[
            np.arange(len(label_indices)), label_indices
        ] / np.maximum(sizes[label_indices] - 1, 1)
        inter_dists = np.where(membership > 0, np.inf, dist_sums / sizes).min(axis=1)
        silhouettes = np.where(
            sizes[label_indices] > 1,
            (inter_dists - intra_dists) / np.maximum(intra_dists, inter_dists),
            0.0,
        )
        mask = True if cluster_id is None else labels == cluster_id
        return float(np.average(silhouettes, weights=self.prescribers * mask))
