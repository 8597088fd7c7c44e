"""Next-year predictions for each prescriber: churn, reactivation and claim volume.

Each model is trained on features from the year before the cutoff and labels from the cutoff year,
then applied to the cutoff year. Later claims are used only for evaluation.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from math import log

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log1p,
    min_by,
    sqrt,
)

from rxlantern.functions.scores import recovery_rate
from rxlantern.operators.history import explode_as_of_years
from rxlantern.operators.ranking import with_rank
from rxlantern.runtime import materialize
from rxlantern.sources import files

# Features shared by all three models, as SQL over the output of `build_year_end_features`.
FEATURES = {
    "latest_claims": "log1p(latest_claims)",
    "latest_rows": "log1p(latest_rows)",
    "usual_claims": "log1p(all_claims / years_active)",
    "usual_rows": "log1p(all_rows / years_active)",
    "several_years": "double(years_active > 1)",
    "steadiness": "years_active / years_spanned",
    "time_away": "ln(greatest(gap, 1))",
    "rule_rate": "rule_rate",
}


def build_year_end_features(clean_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Build point-in-time features and ``next_claims`` for each prescriber at each year end."""
    annual_df = clean_df.groupBy("npi", "year").agg(
        F.sum("total_claim_count").alias("claims"),
        count("*").alias("claim_rows"),
        F.min("row_id").alias("first_row"),
        min_by("specialty", "row_id").alias("specialty"),
    )
    next_active_year = expr(
        "lead(struct(year, claims)) OVER (PARTITION BY npi ORDER BY year)"
    )
    agg_exprs = [
        "as_of_year - max(year) AS gap",
        "min_by(specialty, first_row) AS specialty",
        "max_by(claims, year) AS latest_claims",
        "max_by(claim_rows, year) AS latest_rows",
        "sum(claims) AS all_claims",
        "sum(claim_rows) AS all_rows",
        "count(*) AS years_active",
        "max(year) - min(year) + 1 AS years_spanned",
        "sum(if(following.year = as_of_year + 1, following.claims, 0)) AS next_claims",
    ]
    return materialize(
        explode_as_of_years(annual_df.withColumn("following", next_active_year), years)
        .groupBy("npi", "as_of_year")
        .agg(*map(expr, agg_exprs))
        .withColumn("rule_rate", recovery_rate(col("gap"), col("specialty")))
    )


@dataclass(frozen=True)
class OutlookModel:
    """A linear model on ``FEATURES`` that predicts a probability when ``logistic`` is true.

    It is fitted with MLlib, saved as human-readable JSON and applied as a native column expression.
    """

    logistic: bool
    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, features_df: DataFrame, label: Column, logistic: bool
    ) -> "OutlookModel":
        """Fit with light L2 regularisation. A constant label gives an intercept-only model."""
        features = array_to_vector(expr(f"array({', '.join(FEATURES.values())})"))
        train_df = features_df.select(
            features.alias("features"), label.cast("double").alias("label")
        )
        num_rows, min_label, max_label = train_df.selectExpr(
            "count(*)", "min(label)", "max(label)"
        ).first()
        if min_label == max_label:
            constant = min_label or 0.0
            smoothed_odds = (
                (constant * num_rows + 1) / ((1 - constant) * num_rows + 1)
                if logistic
                else 1
            )
            return cls(logistic, log(smoothed_odds) if logistic else constant, {})
        family = "binomial" if logistic else "gaussian"
        model = GeneralizedLinearRegression(family=family, regParam=1e-3, tol=1e-4).fit(
            train_df
        )
        # Round for reproducibility: the trailing digits depend on task completion order.
        weights = [round(weight, 6) for weight in model.coefficients.tolist()]
        return cls(
            logistic,
            round(model.intercept, 6),
            dict(zip(FEATURES, weights, strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OutlookModel":
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    def prediction(self) -> Column:
        terms = (
            expr(FEATURES[name]) * weight for name, weight in self.coefficients.items()
        )
        linear_predictor = sum(terms, lit(self.intercept))
        return 1 / (1 + exp(-linear_predictor)) if self.logistic else linear_predictor


def evaluate_probabilities(df: DataFrame, probability_col: str, label_col: str) -> dict:
    """Return the row count, exact ROC AUC, mean predicted probability and observed rate."""
    label_counts_df = df.groupBy(col(probability_col).alias("step")).agg(
        count_if(label_col).alias("hits"), count_if(~col(label_col)).alias("misses")
    )
    terms = (
        "hits",
        "misses",
        "hits * (running_total - misses / 2)",
        "(hits + misses) * step",
    )
    positives, negatives, concordant_pairs, probability_sum = (
        with_rank(label_counts_df, ["step"], accumulate="misses")
        .selectExpr(*(f"zeroifnull(sum({term}))" for term in terms))
        .first()
    )
    num_rows = positives + negatives
    return {
        "prescribers": num_rows,
        "roc_area": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_probability": probability_sum / num_rows if num_rows else None,
        "observed_rate": positives / num_rows if num_rows else None,
    }


def log_error(forecast_col: str, actual_col: str) -> Column:
    """Return an aggregate expression for the root mean squared logarithmic error (RMSLE)."""
    return sqrt(avg((log1p(forecast_col) - log1p(actual_col)) ** 2))
