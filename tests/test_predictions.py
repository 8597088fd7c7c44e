"""Test the ML models for held-out quality, target leakage and handling of insufficient data."""

import json

import numpy as np
import pandas as pd
import pytest

from rxlantern.models import specialty
from rxlantern.models.outlook import OutlookModel
from rxlantern.plans import predictions
from rxlantern.runtime import MAX_LOOKUP_ROWS, create_local_df
from tests.building import make_claim, write_data_dir, read_tables
from tests.comparing import assert_same_rows, load_expected_frame

# Jobs that predict one year ahead, each paired with its actual-outcome column.
FORECASTERS = [
    (predictions.predict_lapse_risk, "lapsed"),
    (predictions.learn_recovery_rate, "returned"),
    (predictions.forecast_annual_claims, "claims_2022"),
    (predictions.recommend_next_drugs, "adopted"),
]


@pytest.fixture(scope="module")
def annual(medium) -> pd.DataFrame:
    annual_pdf = load_expected_frame("annual_claims", medium)
    return annual_pdf.pivot(index="npi", columns="year", values="annual_claims").fillna(
        0
    )


def to_pandas_by_npi(df) -> pd.DataFrame:
    return df.toPandas().set_index("npi").sort_index()


def roc_area(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def read_quality_report(out_dir, model_name: str) -> dict:
    return json.loads((out_dir / model_name / "quality.json").read_text())


def test_lapse_risk(spark, medium, annual, tmp_path):
    result = to_pandas_by_npi(
        predictions.predict_lapse_risk(spark, medium, str(tmp_path))
    )
    active = annual[annual[2021] > 0]
    assert (result.claims_2021 == active[2021]).all() and (
        result.lapsed == (active[2022] == 0)
    ).all()
    auc = roc_area(result.lapse_risk, result.lapsed)
    assert auc >= 0.60 and abs(result.lapse_risk.mean() - result.lapsed.mean()) <= 0.10
    assert read_quality_report(tmp_path, "lapse_risk")["roc_area"] == pytest.approx(
        auc, abs=1e-12
    )
    assert OutlookModel.load(spark, f"{tmp_path}/lapse_risk/model.json").coefficients


def test_recovery_rate(spark, medium, annual):
    result = to_pandas_by_npi(predictions.learn_recovery_rate(spark, medium))
    is_active = annual.loc[:, :2021] > 0
    last_active_year = (
        (is_active * is_active.columns)
        .max(axis=1)
        .loc[lambda year: year.between(1, 2020)]
    )
    assert (result.gap == 2021 - last_active_year).all()
    assert (result.returned == (annual.loc[last_active_year.index, 2022] > 0)).all()
    assert set(result.rule_rate[result.gap <= 2]) == {0.322, 0.294, 0.252}
    model_auc, rule_auc = (
        roc_area(result[c], result.returned) for c in ("learned_rate", "rule_rate")
    )
    assert model_auc >= max(rule_auc, 0.58)
    assert abs(result.learned_rate.mean() - result.returned.mean()) <= 0.15


def test_claims_forecast(spark, medium, annual, tmp_path):
    result = to_pandas_by_npi(
        predictions.forecast_annual_claims(spark, medium, str(tmp_path))
    )
    assert (result.claims_2022 == annual[annual[2021] > 0][2022]).all()
    rmsle = (
        np.log1p(result).sub(np.log1p(result.claims_2022), axis=0) ** 2
    ).mean() ** 0.5
    assert (
        rmsle.forecast_2022 <= 0.95 * rmsle.claims_2021
        and result.forecast_2022.min() >= 0
    )
    assert read_quality_report(tmp_path, "claims_forecast")[
        "log_error"
    ] == pytest.approx(rmsle.forecast_2022)


def test_specialty_model_beats_majority_class_baseline(spark, medium, tmp_path):
    result = to_pandas_by_npi(
        predictions.learn_missing_specialty(spark, medium, str(tmp_path))
    )
    clean_claims = load_expected_frame("clean_claims", medium)[["row_id", "npi"]]
    stated = clean_claims.merge(
        load_expected_frame("normalize_specialty", medium)
    ).sort_values("row_id")
    first_stated = stated.groupby("npi").specialty.first()
    assert (result.stated_specialty.fillna("") == first_stated.fillna("")).all()
    assert result.predicted_specialty.isin(result.stated_specialty.dropna()).all()
    assert result.confidence.between(0, 1).all()
    labelled = result.dropna()
    accuracy = (labelled.stated_specialty == labelled.predicted_specialty).mean()
    assert accuracy >= labelled.stated_specialty.value_counts(True).max() + 0.15
    assert labelled.confidence.mean() == pytest.approx(accuracy, abs=0.05)
    assert read_quality_report(tmp_path, "specialty")["accuracy"] == pytest.approx(
        accuracy
    )


def test_specialty_label_does_not_leak_into_own_prediction(spark, awkward, tmp_path):
    tables = read_tables(awkward)
    for row in tables["raw_claims"]:
        if row["npi"] == 7:
            row["specialty_description"] = "one of a kind"
    before, after = (
        predictions.learn_missing_specialty(spark, data_dir).where("npi = 7").first()
        for data_dir in (awkward, write_data_dir(tmp_path, **tables))
    )
    assert after.stated_specialty == "One Of A Kind" and before[2:] == after[2:]


def test_recommendations_beat_popularity_baseline(spark, medium, tmp_path):
    result = predictions.recommend_next_drugs(spark, medium, str(tmp_path)).toPandas()
    catalog = pd.read_parquet(f"{medium}/drug_catalog.parquet")
    clean_claims = load_expected_frame("clean_claims", medium).merge(catalog)
    train_drugs = (
        clean_claims[clean_claims.year <= 2021].groupby("npi").drug_name.agg(set)
    )
    test_drugs = (
        clean_claims[clean_claims.year == 2022].groupby("npi").drug_name.agg(set)
    )
    prescriber_counts = train_drugs.explode().value_counts()
    popular_drugs = sorted(
        prescriber_counts.index, key=lambda drug: (-prescriber_counts[drug], drug)
    )
    adopters = baseline_hits = 0
    assert set(result.npi) == set(train_drugs.index)
    for npi, group in result.sort_values("suggestion_rank").groupby("npi"):
        candidates, actual = [
            d for d in popular_drugs if d not in train_drugs[npi]
        ], test_drugs.get(npi, set())
        assert group.suggestion_rank.tolist() == [1, 2, 3, 4, 5][: len(candidates)]
        assert group.drug_name.is_unique and set(group.drug_name) <= set(candidates)
        assert group.score.is_monotonic_decreasing
        assert group.adopted.tolist() == [drug in actual for drug in group.drug_name]
        adopters += not actual.isdisjoint(candidates)
        baseline_hits += not actual.isdisjoint(candidates[:5])
    model_hits = result.npi[result.adopted].nunique()
    assert model_hits >= 1.2 * baseline_hits
    expected_metrics = [adopters, model_hits / adopters, baseline_hits / adopters]
    assert (
        list(read_quality_report(tmp_path, "suggestions").values()) == expected_metrics
    )


@pytest.mark.parametrize(("job", "outcome"), FORECASTERS)
def test_future_claims_do_not_leak_into_predictions(
    spark, awkward, tmp_path, job, outcome
):
    tables = read_tables(awkward)
    tables["raw_claims"] = [
        row for row in reversed(tables["raw_claims"]) if row["year"] <= 2021
    ]
    with_future, without_future = (
        job(spark, data_dir).drop(outcome).collect()
        for data_dir in (awkward, write_data_dir(tmp_path, **tables))
    )
    assert with_future and sorted(with_future) == sorted(without_future)


@pytest.mark.parametrize(
    "job", [*dict(FORECASTERS), predictions.learn_missing_specialty]
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


@pytest.mark.parametrize(("job", "outcome"), FORECASTERS[:3])
def test_predictions_are_finite_for_few_identical_histories(
    spark, tmp_path, job, outcome
):
    active_years = [(2019,), (2019, 2021), (2020,), (2020, 2021)]
    claims = [
        make_claim(npi * y, npi, year=y)
        for npi, years in enumerate(active_years, 1)
        for y in years
    ]
    result = job(spark, write_data_dir(tmp_path, claims)).drop(outcome).toPandas()
    assert len(result) == 2 and np.isfinite(result).all(axis=None)


def test_returns_fewer_recommendations_when_few_candidates_remain(spark, tmp_path):
    claims = [
        make_claim(1, 1, year=2021),
        make_claim(2, 1, year=2020, drug="Eliquis", specialty=None),
    ]
    claims += [
        make_claim(3, 2, year=2021, specialty=None),
        make_claim(4, 2, drug="ELIQUIS"),
        make_claim(5, 3),
    ]
    result_df = predictions.recommend_next_drugs(
        spark, write_data_dir(tmp_path, claims)
    )
    assert_same_rows(result_df.drop("score").collect(), [(2, 1, "Eliquis", True)])


def make_drug_mixes(spark, rows):
    """Build a DataFrame of prescribers, each with a stated specialty and 30 drugs of one class."""
    schema = "npi bigint, stated_specialty string, mix array<struct<class string, drugs int>>"
    return create_local_df(
        spark,
        [(npi, label, [(drug_class, 30)]) for npi, label, drug_class in rows],
        schema,
    )


def test_predicts_rarest_of_601_specialties_regardless_of_block_size(spark):
    rows = [(n, f"Common {n % 600}", "statin") for n in range(13 * 600)]
    rows += [(-n, "Rare", "orphan") for n in range(1, 13)]
    single_block, multi_block = (
        specialty.predict_specialties(make_drug_mixes(spark, rows), size).collect()
        for size in (5000, 250)
    )
    assert [row.predicted_specialty for row in multi_block if row.npi < 0] == [
        "Rare"
    ] * 12
    assert_same_rows(multi_block, single_block)


def test_predicts_specialties_when_all_npis_hash_to_same_fold(spark):
    same_fold_ids = (
        spark.range(2000).where(f"pmod(xxhash64(id), {specialty.FOLDS}) = 0").take(120)
    )
    result_df = specialty.predict_specialties(
        make_drug_mixes(spark, [(n, "Only", "statin") for (n,) in same_fold_ids])
    )
    assert [row[2:] for row in result_df.collect()] == [("Only", 1.0)] * 120


def test_recommends_drugs_when_catalog_exceeds_lookup_limit(spark, tmp_path):
    names = [f"Drug {n:05d}" for n in range(MAX_LOOKUP_ROWS + 1)]
    catalog = [
        {"drug_name": name, "drug_class": "all", "default_specialty": "x"}
        for name in names
    ]
    claims = [
        make_claim(n, n // 100, year=2021, drug=name) for n, name in enumerate(names)
    ]
    claims += [
        make_claim(-1, 1, year=2021, drug=names[-1]),
        make_claim(-2, 0, drug=names[101]),
    ]
    data_dir = write_data_dir(tmp_path, claims, drug_catalog=catalog)
    result_df = predictions.recommend_next_drugs(spark, data_dir)
    top_drugs_df = (
        result_df.where("npi = 0")
        .orderBy("suggestion_rank")
        .select("drug_name", "adopted")
    )
    assert top_drugs_df.collect() == [
        (name, name == names[101]) for name in names[-1:] + names[100:104]
    ]
    assert result_df.count() == 5 * 501
