"""Recency, frequency and volume (RFM) scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from rxlantern.functions.scores import (
    AS_OF_YEAR,
    STANDARD_WEIGHTS,
    TOP_SCORE,
    Weights,
    recency_score,
    rfm_score,
)
from rxlantern.operators.ranking import quantile_bin, with_quantile_bins, with_rank
from rxlantern.runtime import materialize

SCORE_COLUMNS = ("r_score", "f_score", "v_score")
_QUARTILE_SCORE_COLUMNS = {"frequency": "f_score", "volume": "v_score"}
_COMPARISON_COLUMNS = ("territory", "frequency", "volume", "rfm_score")


def _with_recency_score(profiles: DataFrame, as_of: Column | int) -> DataFrame:
    return profiles.withColumn("r_score", recency_score(col("recency_year"), as_of))


def _with_rfm_score(scored: DataFrame, weights: Weights) -> DataFrame:
    return scored.withColumn("rfm_score", rfm_score(*map(col, SCORE_COLUMNS), weights))


def score_profiles(
    profiles: DataFrame,
    by: Sequence[str] = (),
    as_of: Column | int = AS_OF_YEAR,
    weights: Weights = STANDARD_WEIGHTS,
) -> DataFrame:
    """Add ``r_score``, ``f_score``, ``v_score`` (each 1 to 4) and their weighted ``rfm_score``.

    Frequency and volume are scored by exact quartile across all prescribers, or within each ``by``
    group. Quartiles are equal in size, with ties broken by ascending NPI.
    """
    recency_scored = _with_recency_score(materialize(profiles), as_of)
    binned = with_quantile_bins(
        recency_scored, _QUARTILE_SCORE_COLUMNS, "npi", by, TOP_SCORE
    )
    return _with_rfm_score(binned, weights)


def score_profiles_approximately(
    profiles: DataFrame,
    as_of: int = AS_OF_YEAR,
    weights: Weights = STANDARD_WEIGHTS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Score like ``score_profiles``, using quartile boundaries from a single-pass quantile sketch.

    Equal values get equal scores. Each boundary's rank is off by at most ``rank_error`` times the
    number of prescribers.
    """
    recency_scored = _with_recency_score(materialize(profiles), as_of)
    probabilities = [i / TOP_SCORE for i in range(1, TOP_SCORE)]
    all_boundaries = recency_scored.approxQuantile(
        list(_QUARTILE_SCORE_COLUMNS), probabilities, rank_error
    )
    scores = {
        score: sum(
            ((col(measure) > boundary).cast("int") for boundary in boundaries), lit(1)
        )
        for (measure, score), boundaries in zip(
            _QUARTILE_SCORE_COLUMNS.items(), all_boundaries, strict=True
        )
    }
    return _with_rfm_score(recency_scored.withColumns(scores), weights)


def with_local_scores(
    scored: DataFrame, by: Sequence[str], weights: Weights = STANDARD_WEIGHTS
) -> DataFrame:
    """Add ``local_f_score``, ``local_v_score`` and ``local_rfm_score`` within each ``by`` group."""
    local_columns = {
        measure: f"local_{score}" for measure, score in _QUARTILE_SCORE_COLUMNS.items()
    }
    binned = with_quantile_bins(scored, local_columns, "npi", by, TOP_SCORE)
    local_rfm_score = rfm_score(
        col("r_score"), *map(col, local_columns.values()), weights
    )
    return binned.withColumn("local_rfm_score", local_rfm_score)


def with_deciles(profiles: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add ``<measure>_rank`` and ``<measure>_decile`` (10 is highest) across all prescribers."""
    for measure in measures:
        profiles = (
            with_rank(profiles, [measure, "npi"])
            .withColumn(
                f"{measure}_decile", quantile_bin(col("rank"), col("group_size"), 10)
            )
            .withColumnRenamed("rank", f"{measure}_rank")
            .drop("group_size")
        )
    return profiles


def diff_scored_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return prescribers that were added or removed, or whose ``_COMPARISON_COLUMNS`` changed."""

    def to_comparison_struct(scored: DataFrame, name: str) -> DataFrame:
        return scored.select("npi", struct(*_COMPARISON_COLUMNS).alias(name))

    outcome_expr = "if(old IS NULL, 'added', if(new IS NULL, 'removed', 'changed'))"
    value_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for name in _COMPARISON_COLUMNS
        for side in ("old", "new")
    )
    return (
        to_comparison_struct(old, "old")
        .join(to_comparison_struct(new, "new"), "npi", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr("npi", f"{outcome_expr} AS outcome", *value_exprs)
    )
