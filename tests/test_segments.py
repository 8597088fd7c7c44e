"""Tests for fitted segments against row-level reference k-means and silhouette implementations."""

from fractions import Fraction
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import Row

from rxlantern.models.score_grid import NORM_COLUMNS, ScoreGrid
from rxlantern.models.segments import STANDARD_CENTRES, collect_centres
from rxlantern.operators.clustering import SEGMENTS, fit_centres, name_clusters
from rxlantern.plans import segmentation, stages, steps
from rxlantern.plans.sql import statement
from tests.building import make_claim, write_data_dir, read_tables
from tests.comparing import assert_matches_sql, load_expected_frame

NORMS = list(NORM_COLUMNS)
SCORES = ["r_score", "f_score", "v_score"]
MEASURES = ["recency_z", "frequency_z", "volume_z", "brand_z"]


def pairwise_distances(points, others) -> np.ndarray:
    return np.linalg.norm(
        np.asarray(points)[:, None] - np.asarray(others)[None], axis=2
    )


def cost(df: pd.DataFrame, features: list[str]) -> float:
    return (
        ((df[features] - df.groupby("cluster")[features].transform("mean")) ** 2)
        .sum()
        .sum()
    )


def excess_centroid_distances(
    df: pd.DataFrame, features: list[str], train_df: pd.DataFrame
) -> np.ndarray:
    """Return each row's distance to its assigned ``train_df`` centroid minus that to the nearest."""
    centroids = train_df.groupby("cluster")[features].mean()
    distances = pairwise_distances(df[features], centroids)
    return distances[
        np.arange(len(df)), centroids.index.get_indexer(df.cluster)
    ] - distances.min(1)


def reference_kmeans(
    points: np.ndarray, initial_centres
) -> tuple[np.ndarray, np.ndarray, int]:
    centres, labels = np.array(initial_centres), None
    for iteration in range(1, 301):
        previous_labels = labels
        labels = pairwise_distances(points, centres).argmin(axis=1)
        for label in set(labels):
            centres[label] = points[labels == label].mean(axis=0)
        if previous_labels is not None and (previous_labels == labels).all():
            return centres, labels, iteration
    raise AssertionError("The test data should converge.")


def silhouette(df: pd.DataFrame) -> float:
    labels, coefficients = df.cluster.to_numpy(), []
    for label, distances in zip(labels, pairwise_distances(df[NORMS], df[NORMS])):
        intra_cluster = distances[labels == label]
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        a = (
            intra_cluster.sum() / (len(intra_cluster) - 1)
            if len(intra_cluster) > 1
            else b
        )
        coefficients.append((b - a) / max(a, b))
    return float(np.mean(coefficients))


def assert_valid_segments(df: pd.DataFrame) -> None:
    assert sorted(set(df.cluster)) == [0, 1, 2, 3]
    assert df.groupby(NORMS).cluster.nunique().max() == 1
    assert excess_centroid_distances(df, NORMS, df).max() <= 0.01
    baseline_df = df.assign(
        cluster=reference_kmeans(df[NORMS].to_numpy(), STANDARD_CENTRES)[1]
    )
    assert cost(df, NORMS) <= 1.10 * cost(baseline_df, NORMS)
    assert tuple(df.groupby("segment").rfm_score.mean().nlargest(4).index) == SEGMENTS


@pytest.mark.parametrize("job", [stages.segment_prescribers, steps.kmeans_segments])
def test_fitted_segments(spark, awkward, job):
    df = job(spark, awkward).toPandas()
    assert sorted(df.npi) == sorted(
        load_expected_frame("score_prescribers", awkward).npi
    )
    assert_valid_segments(df)


def test_full_run_matches_sql_and_ignores_row_order(spark, awkward, tmp_path):
    result_df = stages.targeting_full_run(spark, awkward)
    scores_df = result_df.drop("cluster", "segment", "yoy_slope_pct", "trend")
    assert_matches_sql(scores_df, statement("score_prescribers"), awkward)
    trends_df = result_df.select("npi", "yoy_slope_pct", "trend")
    assert_matches_sql(trends_df, statement("classify_trend"), awkward)
    reversed_tables = {name: rows[::-1] for name, rows in read_tables(awkward).items()}
    rerun_df = stages.segment_prescribers(
        spark, write_data_dir(tmp_path, **reversed_tables)
    )
    assert sorted(rerun_df.collect()) == sorted(
        result_df.select(*rerun_df.columns).collect()
    )
    metrics = steps.fitted_silhouette(spark, awkward).first()
    assert metrics.silhouette == pytest.approx(silhouette(result_df.toPandas()))


def test_refined_centres_match_reference_kmeans(spark, awkward):
    points = load_expected_frame("score_prescribers", awkward)[NORMS].to_numpy()
    initial_centres = [*STANDARD_CENTRES[:3], (9.0, 9.0, 9.0)]
    centres, labels, iterations = reference_kmeans(points, initial_centres)
    refined_df = segmentation.refine_segments(spark, awkward, start=initial_centres)
    actual_df = refined_df.toPandas().sort_values("cluster")
    assert np.allclose(collect_centres(refined_df), centres) and centres[
        3
    ].tolist() == [9, 9, 9]
    assert actual_df.prescribers.tolist() == np.bincount(labels, minlength=4).tolist()
    assert actual_df.cost.sum() == pytest.approx(
        ((points - centres[labels]) ** 2).sum()
    )
    assert set(actual_df["rounds"]) == {iterations}


def test_cost_and_silhouette_match_reference_for_each_k(spark, awkward):
    scored_df = load_expected_frame("score_prescribers", awkward)
    fits_df = segmentation.choose_segment_count(spark, awkward).toPandas()
    assert sorted(set(fits_df.k)) == list(range(2, 9))
    for k, fit_df in fits_df.groupby("k"):
        df = scored_df.merge(fit_df, on=SCORES)
        assert len(df) == len(scored_df) == fit_df.prescribers.sum()
        assert (
            set(fit_df.cluster) == set(range(k))
            and excess_centroid_distances(df, NORMS, df).max() < 1e-9
        )
        assert np.allclose(fit_df.cost, cost(df, NORMS))
        assert np.allclose(fit_df.silhouette, silhouette(df))
    assert set(fits_df.k[fits_df.is_best]) == {fits_df.k[fits_df.silhouette.idxmax()]}


@pytest.mark.parametrize("seed", range(5))
def test_kmeans_cost_is_near_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    cells = rng.permutation(list(product(range(1, 5), repeat=3)))[:8].tolist()
    sizes = rng.integers(1, 1000, len(cells))
    rows = [
        Row(r=r, f=f, v=v, prescribers=n, score_total=0)
        for (r, f, v), n in zip(cells, sizes)
    ]
    grid = ScoreGrid(rows)
    memberships = np.eye(3)[list(product(range(3), repeat=8))] * sizes[:, None]
    sums = np.einsum("pck,cd->pkd", memberships, grid.points)
    explained = ((sums**2).sum(axis=2) / memberships.sum(axis=1).clip(1)).sum(axis=1)
    optimal_cost = sizes @ (grid.points**2).sum(axis=1) - explained.max()
    assert optimal_cost - 1e-6 <= grid.kmeans(3).costs.sum() <= 1.05 * optimal_cost


def test_segments_on_measures(spark, awkward):
    df = (
        segmentation.segment_on_measures(spark, awkward)
        .toPandas()
        .set_index("npi")
        .sort_index()
    )
    scored_df = (
        load_expected_frame("score_prescribers", awkward).set_index("npi").sort_index()
    )
    unscaled = [
        scored_df.recency_year,
        np.log(scored_df.frequency),
        np.log(scored_df.volume),
        scored_df.brand_sov,
    ]
    assert np.allclose(
        df[MEASURES].T, [(x - x.mean()) / x.std(ddof=0) for x in unscaled]
    )
    assert sorted(set(df.cluster)) == [0, 1, 2, 3]
    assert (excess_centroid_distances(df, MEASURES, df) == 0).mean() >= 0.99
    baseline_labels = (
        load_expected_frame("assign_segments", awkward).set_index("npi").cluster
    )
    assert cost(df, MEASURES) <= cost(df.assign(cluster=baseline_labels), MEASURES)
    assert (
        tuple(scored_df.rfm_score.groupby(df.segment).mean().nlargest(4).index)
        == SEGMENTS
    )


def test_segments_on_measures_use_lowest_cost_of_ten_initialisations(
    spark, small, monkeypatch
):
    costs, original_fit = [], KMeans.fit

    def fit_and_record_cost(estimator, points_df):
        model = original_fit(estimator, points_df)
        costs.append(model.summary.trainingCost)
        return model

    monkeypatch.setattr(KMeans, "fit", fit_and_record_cost)
    df = segmentation.segment_on_measures(spark, small).toPandas()
    assert len(costs) == 10 and min(costs) < 0.99 * max(costs)
    assert cost(df, MEASURES) == pytest.approx(min(costs), rel=1e-4)


def test_saved_model_reuses_training_year_scaling_and_segment_names(spark, awkward):
    actual_df = segmentation.reuse_segment_model(spark, awkward).toPandas()
    snapshots_df = load_expected_frame("scores_as_of_year", awkward).query(
        "as_of_year >= 2021"
    )
    df = actual_df.merge(snapshots_df.drop(columns="segment"), on=["as_of_year", "npi"])
    train_df = df[df.as_of_year == 2021]
    assert len(df) == len(actual_df) == len(snapshots_df)
    assert_valid_segments(train_df)
    scaled_df = (df[SCORES] - train_df[SCORES].mean()) / train_df[SCORES].std(ddof=0)
    assert (
        np.allclose(df[NORMS], scaled_df)
        and excess_centroid_distances(df, NORMS, train_df).max() < 1e-9
    )
    assert df.groupby("cluster").segment.nunique().max() == 1


@pytest.mark.parametrize(
    "job", [stages.segment_prescribers, segmentation.segment_on_measures]
)
def test_fewer_than_four_prescribers_get_one_segment_each(spark, tmp_path, job):
    data_dir = write_data_dir(
        tmp_path, [make_claim(1, 1, claims=9, cost=9), make_claim(2, 2)]
    )
    actual = job(spark, data_dir).select("npi", "segment").collect()
    assert dict(actual) == {1: "High Priority", 2: "Growth"}


def test_fit_centres_finds_four_clusters_across_orders_of_magnitude(spark):
    points_df = spark.range(5).selectExpr("pow(1000, id) AS x")
    assert fit_centres(points_df, ["x"], starts=1) == [[500.5], [1e6], [1e9], [1e12]]


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        (segmentation.refine_segments, 4),
        (segmentation.sampled_silhouette, 1),
        (segmentation.choose_segment_count, 0),
        (segmentation.segment_on_measures, 0),
        (segmentation.reuse_segment_model, 0),
    ],
)
def test_row_count_on_empty_input(spark, empty, job, rows):
    assert len(job(spark, empty).collect()) == rows


def test_tied_clusters_are_named_by_average_rank():
    def get_names(*means):
        return list(name_clusters(dict(enumerate(map(Fraction, means)))).values())

    assert get_names(3, 3, 2, 1) == [
        "High Priority",
        "High Priority",
        "Maintenance",
        "Dormant",
    ]
    assert get_names(2, 2, 2, 4) == [
        "Maintenance",
        "Maintenance",
        "Maintenance",
        "High Priority",
    ]
