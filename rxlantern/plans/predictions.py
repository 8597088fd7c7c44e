"""Jobs that train models on prescribing history and report their quality on held-out data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, log1p

from rxlantern.functions.scores import AS_OF_YEAR
from rxlantern.models import specialty
from rxlantern.models.outlook import (
    OutlookModel,
    log_error,
    evaluate_probabilities,
    build_year_end_features,
)
from rxlantern.models.suggestions import DrugRecommender, drug_histories
from rxlantern.plans.dataset import ClaimsDataset
from rxlantern.runtime import log_findings, materialize, resolve_output_dir
from rxlantern.sources import files

# Models train on claims up to this year, so the as-of year is held out for evaluation.
CUTOFF_YEAR = AS_OF_YEAR - 1


def _write_quality_report(
    spark: SparkSession, folder: str, name: str, quality: dict
) -> None:
    log_findings(f"Quality of {name}", quality)
    files.write_json(spark, f"{folder}/{name}/quality.json", quality)


def _predict_next_year(
    data: ClaimsDataset,
    cutoff: int,
    condition: str,
    label: Column,
    logistic: bool,
    model_path: str,
) -> DataFrame:
    """Fit on rows matching ``condition`` at ``cutoff - 1``; add a ``prediction`` at ``cutoff``."""
    clean = data.clean("row_id", "npi", "specialty", "year", "total_claim_count")
    features = build_year_end_features(clean, [cutoff - 1, cutoff]).filter(condition)
    model = OutlookModel.fit(
        features.filter(col("as_of_year") < cutoff), label, logistic
    )
    model.save(data.spark, model_path)
    return features.filter(col("as_of_year") == cutoff).withColumn(
        "prediction", model.prediction()
    )


def predict_lapse_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: int = CUTOFF_YEAR,
) -> DataFrame:
    """Predict each active prescriber's probability of having no claims next year."""
    folder = resolve_output_dir(spark, out_dir)
    lapsed = col("next_claims") == 0
    data = ClaimsDataset(spark, data_dir)
    model_path = f"{folder}/lapse_risk/model.json"
    risks = _predict_next_year(
        data, cutoff, "gap = 0", lapsed, True, model_path
    ).select(
        "npi",
        col("latest_claims").alias(f"claims_{cutoff}"),
        lapsed.alias("lapsed"),
        col("prediction").alias("lapse_risk"),
    )
    _write_quality_report(
        spark,
        folder,
        "lapse_risk",
        evaluate_probabilities(risks, "lapse_risk", "lapsed"),
    )
    return risks


def learn_recovery_rate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: int = CUTOFF_YEAR,
) -> DataFrame:
    """Predict each lapsed prescriber's reactivation probability, alongside the rule-based rate."""
    folder = resolve_output_dir(spark, out_dir)
    returned = col("next_claims") > 0
    data = ClaimsDataset(spark, data_dir)
    model_path = f"{folder}/recovery_rate/model.json"
    rates = _predict_next_year(
        data, cutoff, "gap > 0", returned, True, model_path
    ).select(
        "npi",
        "gap",
        "rule_rate",
        returned.alias("returned"),
        col("prediction").alias("learned_rate"),
    )
    metrics = {
        c: evaluate_probabilities(rates, c, "returned")
        for c in ("learned_rate", "rule_rate")
    }
    _write_quality_report(spark, folder, "recovery_rate", metrics)
    return rates


def forecast_annual_claims(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: int = CUTOFF_YEAR,
) -> DataFrame:
    """Forecast each active prescriber's claims for next year, for setting sales goals."""
    folder = resolve_output_dir(spark, out_dir)
    label = log1p("next_claims")
    data = ClaimsDataset(spark, data_dir)
    model_path = f"{folder}/claims_forecast/model.json"
    latest_col = f"claims_{cutoff}"
    actual_col = f"claims_{cutoff + 1}"
    forecast_col = f"forecast_{cutoff + 1}"
    forecasts = _predict_next_year(
        data, cutoff, "gap = 0", label, False, model_path
    ).selectExpr(
        "npi",
        f"latest_claims AS {latest_col}",
        f"next_claims AS {actual_col}",
        f"greatest(expm1(prediction), 0) AS {forecast_col}",
    )
    metrics = forecasts.agg(
        log_error(forecast_col, actual_col).alias("log_error"),
        log_error(latest_col, actual_col).alias("log_error_of_repeating"),
    )
    _write_quality_report(spark, folder, "claims_forecast", metrics.first().asDict())
    return forecasts


def learn_missing_specialty(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict specialties from drug mixes, to impute missing values and flag suspect ones."""
    data = ClaimsDataset(spark, data_dir)
    drug_class_mix = specialty.build_drug_class_mix(data.raw_claims, data)
    predictions = specialty.predict_specialties(drug_class_mix)
    metrics = specialty.held_out_accuracy(predictions)
    _write_quality_report(
        spark, resolve_output_dir(spark, out_dir), "specialty", metrics
    )
    return predictions


def recommend_next_drugs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: int = CUTOFF_YEAR,
) -> DataFrame:
    """Recommend five drugs that each prescriber has not yet prescribed but is likely to adopt."""
    data = ClaimsDataset(spark, data_dir)
    clean = data.clean("row_id", "npi", "specialty_description", "drug_name", "year")
    recommender = DrugRecommender(drug_histories(clean, data.drug_catalog, cutoff))
    suggestions = materialize(recommender.suggestions())
    _write_quality_report(
        spark,
        resolve_output_dir(spark, out_dir),
        "suggestions",
        recommender.hit_rates(suggestions),
    )
    return suggestions
