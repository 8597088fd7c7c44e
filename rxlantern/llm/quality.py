"""Rank documents by quality with a Bradley-Terry model.

A document's strength is a weighted sum of its text features. The probability that one document is
preferred to another is the logistic function of the difference in their strengths. The weights are
learned from preference pairs. Strengths are only meaningful relative to each other, so the
acceptance threshold is a quantile of the strengths across the whole corpus.
"""

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, exp, expr, lit, xxhash64

from rxlantern.llm.documents import doc_id
from rxlantern.llm.labels import sample_labels, with_prediction
from rxlantern.llm.shingles import iter_text_chunks
from rxlantern.llm.workers import as_bytes, map_texts
from rxlantern.operators.ranking import find_values_at_ranks
from rxlantern.operators.sampling import take_smallest_by_hash
from rxlantern.runtime import materialize

MAX_LABELS = 20_000
MAX_PAIRS = 100_000

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "stops": ".,",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@\\^_`{|}~[]",
}
_CLASS_OF_BYTE = np.array(
    [
        [chr(byte) in chars for chars in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
RATIO_FEATURES = (
    *_CHARACTER_CLASSES,
    "repeated_words",
    "repeats_of_top_word",
    "doubled_words",
    "repeated_trigrams",
    "repeated_lines",
    "unfinished_lines",
)
# Include each ratio's square root so the model can weight small defect rates heavily or not at all.
FEATURES = (
    "log_words",
    "log_word_length",
    *RATIO_FEATURES,
    *(f"root_{name}" for name in RATIO_FEATURES),
)


def text_features(text: Column | str) -> Column:
    """Compute ``FEATURES`` over the full text as an array, all zeros if it has no words."""
    return map_texts(_extract_batch_features, pa.list_(pa.float32()), text)


def describe(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``features``, materialized for both fitting and scoring."""
    return materialize(docs.select(doc_id(), text_features("text").alias("features")))


@dataclass(frozen=True)
class BradleyTerry:
    weights: tuple[float, ...]

    def strength(self, features_col: str = "features") -> Column:
        return expr(
            " + ".join(
                f"{w!r}D * {features_col}[{i}]" for i, w in enumerate(self.weights)
            )
        )


def fit_bradley_terry(
    features_df: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    ridge: float = 1e-3,
) -> BradleyTerry:
    """Fit the model on up to ``max_pairs`` distinct ``pairs`` of ``winner`` and ``loser`` ids.

    Pairs with a null or unknown id are skipped. If no valid pairs remain, all weights are zero.
    Features are averaged for ids that have multiple texts.
    """
    distinct_pairs = materialize(pairs.select("winner", "loser").dropna().distinct())
    pair_hash = xxhash64("winner", "loser")
    sample = take_smallest_by_hash(
        distinct_pairs, pair_hash, max_pairs, "winner", "loser"
    ).toArrow()
    pair_ids = np.stack(
        [sample["winner"].to_numpy(), sample["loser"].to_numpy()]
    ).astype(np.int64)
    ids, features = _collect_features(features_df, np.unique(pair_ids))
    winners, losers = ids.searchsorted(pair_ids[:, np.isin(pair_ids, ids).all(axis=0)])
    if not len(winners):
        return BradleyTerry((0.0,) * len(FEATURES))
    scale = np.maximum(features.std(axis=0), 0.01)
    differences = (features[winners] - features[losers]) / scale
    return BradleyTerry(
        tuple((_minimize_logistic_loss(differences, ridge) / scale).tolist())
    )


def sample_preference_pairs(
    sample: DataFrame, max_pairs: int = MAX_PAIRS, seed: int = 42
) -> DataFrame:
    """Draw five random pairs per document from ``sample_labels`` output, with label 1 beating 0."""
    table = sample.toArrow().sort_by("doc_id")
    ids = table["doc_id"].to_numpy()
    labels = table["label"].to_numpy()
    ids_by_role = {"winner": ids[labels == 1], "loser": ids[labels == 0]}
    n_pairs = min(5 * len(ids), max_pairs) if all(map(len, ids_by_role.values())) else 0
    rng = np.random.default_rng(seed)
    pairs = {
        role: rng.permutation(np.resize(pool, n_pairs))
        for role, pool in ids_by_role.items()
    }
    return sample.sparkSession.createDataFrame(pa.table(pairs))


def strength_quantile(strengths_df: DataFrame, fraction: float) -> float:
    """Return the ``strength`` threshold separating the lowest ``fraction`` of rows from the rest.

    The threshold is the exact midpoint of the two adjacent strengths. If they tie, all rows with
    that strength meet the threshold.
    """
    total = strengths_df.count()
    n_below = round(fraction * total)
    if not 0 < n_below < total:
        lowest, highest = strengths_df.agg(F.min("strength"), F.max("strength")).first()
        return highest + 1 if n_below else (lowest or 0.0) - 1
    ranks = [lit(n_below), lit(n_below + 1)]
    single_group_df = strengths_df.select("strength", lit(0).alias("corpus"))
    neighbours = find_values_at_ranks(
        single_group_df, "strength", ["corpus"], lambda _: ranks
    )
    return neighbours.agg(avg("strength")).first()[0]


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labels: int = MAX_LABELS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` (0 to 1) and ``predicted`` (1 is good).

    The model is trained on pairs drawn from up to ``max_labels`` rows of ``labels`` (``doc_id`` and
    ``label``, where 1 is good). The score crosses 0.5 at the ``reject_share`` quantile of all
    strengths. This defaults to the corpus's expected low-quality fraction, estimated from the
    relationship between strength and the sampled labels.

    Every row is scored on its text, including duplicate rows and rows with a null id, and identical
    texts get the same score. Null text is treated as empty. If either class has no examples, every
    row is accepted. Other columns are ignored, and empty input returns no rows.
    """
    features_df = describe(docs)
    sample = sample_labels(labels, max_labels)
    strengths_df = _compute_strengths(features_df, sample_preference_pairs(sample))
    if reject_share is None:
        reject_share = _estimate_low_quality_share(strengths_df, sample)
    return _with_quality_predictions(strengths_df, reject_share)


def score_by_preferences(
    docs: DataFrame, pairs: DataFrame, reject_share: float, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Score like ``score_quality``, but train on annotated ``pairs`` of ``winner`` and ``loser``.

    Pairs may contradict each other. They only express relative quality, so ``reject_share`` is
    required. If there are no valid pairs, all rows tie and get the same prediction.
    """
    return _with_quality_predictions(
        _compute_strengths(describe(docs), pairs, max_pairs), reject_share
    )


def _compute_strengths(
    features_df: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> DataFrame:
    model = fit_bradley_terry(features_df, pairs, max_pairs)
    return materialize(features_df.select("doc_id", model.strength().alias("strength")))


def _with_quality_predictions(
    strengths_df: DataFrame, reject_share: float
) -> DataFrame:
    margin = F.col("strength") - strength_quantile(strengths_df, reject_share)
    return with_prediction(strengths_df.withColumn("score", 1 / (1 + exp(-margin))))


def _estimate_low_quality_share(strengths_df: DataFrame, sample: DataFrame) -> float:
    """Fit a logistic regression of label on strength, and average P(label = 0) over all rows.

    This estimate has much lower sampling variance than the raw label frequency.
    """
    labeled = (
        strengths_df.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("strength").alias("strength"))
        .toArrow()
        .sort_by("doc_id")
    )
    signs = 2.0 * labeled["label"].to_numpy() - 1
    if len(set(signs)) < 2:
        return 0.0
    signed_features = np.column_stack([signs * labeled["strength"].to_numpy(), signs])
    slope, intercept = _minimize_logistic_loss(signed_features, ridge=1e-8).tolist()
    return strengths_df.agg(
        avg(1 / (1 + exp(slope * F.col("strength") + intercept)))
    ).first()[0]


def _collect_features(
    features_df: DataFrame, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the matching ids, sorted, and their mean features. ``ids`` must be bounded in size."""
    ids_df = features_df.sparkSession.createDataFrame(pa.table({"doc_id": ids}))
    means = (expr(f"avg(features[{i}])") for i in range(len(FEATURES)))
    means_df = (
        features_df.join(broadcast(ids_df), "doc_id").groupBy("doc_id").agg(*means)
    )
    matched_ids, *features = (
        col.to_numpy() for col in means_df.toArrow().sort_by("doc_id").columns
    )
    return matched_ids, np.column_stack(features)


def _minimize_logistic_loss(rows: np.ndarray, ridge: float) -> np.ndarray:
    """Minimize the L2-regularized mean of ``log(1 + exp(-row @ weights))`` by damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, -rows @ weights).mean() + ridge * weights @ weights / 2

    weights = np.zeros(rows.shape[1])
    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, rows @ weights))
        gradient = ridge * weights - error_probs @ rows / len(rows)
        hessian = (rows.T * (error_probs * (1 - error_probs))) @ rows / len(rows)
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        current_loss = loss(weights)
        while loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _extract_batch_features(texts: pa.StringArray) -> pa.ListArray:
    stats = np.array(
        [_compute_text_stats(text) for text in as_bytes(texts)], np.float32
    )
    features = np.hstack([stats, np.sqrt(stats[:, -len(RATIO_FEATURES) :])])
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), features.ravel()
    )


def _compute_text_stats(text: bytes) -> list[float]:
    """Compute text statistics, using a size-weighted mean over chunks for very long texts."""
    chunks = list(iter_text_chunks(text))
    if len(chunks) == 1:
        return _compute_chunk_stats(text)
    return np.average(
        list(map(_compute_chunk_stats, chunks)), 0, list(map(len, chunks))
    ).tolist()


def _compute_chunk_stats(text: bytes) -> list[float]:
    if not (words := text.split()):
        return [0.0] * (len(FEATURES) - len(RATIO_FEATURES))
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASS_OF_BYTE
    )
    return [
        math.log(len(words)),
        math.log(len(text) / len(words)),
        *(class_counts / len(text)).tolist(),
        1 - len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (max(len(words) - 2, 0) - len(trigrams)) / len(words),
        1 - len(set(lines)) / len(lines),
        sum(line[-1] not in b".!?\"')" for line in lines) / len(lines),
    ]
