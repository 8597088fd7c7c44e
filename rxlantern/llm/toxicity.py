"""A fastText-style toxicity classifier using bag-of-subwords features.

A text is represented by the mean embedding of its words' character n-grams, and a linear softmax
layer predicts the probability that it is toxic (Joulin et al., "Bag of Tricks for Efficient Text
Classification", 2016). The embeddings and softmax layer are trained jointly. A misspelling unseen
in training still shares n-grams, and therefore embeddings, with the original word.

Only a few words per thousand make a text toxic, so a model with an embedding for every n-gram would
overfit to the remaining words. Embeddings are therefore trained only for n-grams that are
significantly more frequent in toxic texts. All others contribute zero vectors to the mean.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    expr,
    log,
    xxhash64,
    zeroifnull,
)

from rxlantern.llm.characters import CHUNK_CHARS, NormalizedTexts
from rxlantern.llm.documents import doc_id, text_or_empty
from rxlantern.llm.labels import sample_labels, with_prediction
from rxlantern.llm.workers import chunk_bounds, map_batches, map_texts
from rxlantern.runtime import materialize
from rxlantern.sources import files

_NGRAM_SIZES = range(3, 8)
_BUCKET_BITS = 22
_MULTIPLIER = np.uint32(0x9E3779B1)

# Cap on how many times one text can count toward an n-gram during feature selection.
_MAX_COUNT_PER_TEXT = 6

# Minimum G statistic for selecting an n-gram (p of about 1e-6). If there are too few examples for
# enough n-grams to reach it, the top _MIN_SUBWORDS are selected instead.
_SIGNIFICANCE_THRESHOLD = 24.0
_MIN_SUBWORDS = 64

# Smooth each mean with this many zero vectors so a single n-gram cannot dominate a short text.
_PADDING = 1000

_BUCKET_COUNT_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "clean": pa.int32(), "toxic": pa.int32()}
)
_BAG_TYPE = pa.list_(pa.struct({"subword": pa.int32(), "share": pa.float32()}))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and size limits for training.

    Up to ``max_documents`` labelled texts are sampled, and up to ``max_subwords`` n-grams get an
    embedding. The sample is randomly downsampled if its bags would exceed ``max_entries`` subwords
    in total, or if duplicate ids push the number of texts above ``max_documents``.
    """

    max_documents: int = 20_000
    max_subwords: int = 65_535
    max_entries: int = 3_000_000
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.05
    sparsity: float = 2e-4
    seed: int = 42


class Bags(NamedTuple):
    """A sparse (COO) text-by-subword matrix of frequencies per thousand n-grams."""

    rows: np.ndarray
    subwords: np.ndarray
    shares: np.ndarray

    def times(self, dense: np.ndarray, num_rows: int) -> np.ndarray:
        """Multiply by a dense matrix, returning a product with ``num_rows`` rows."""
        terms = (self.shares * column.take(self.subwords) for column in dense.T)
        return np.column_stack(
            [np.bincount(self.rows, term, num_rows) for term in terms]
        )

    def transposed(self) -> "Bags":
        return Bags(self.subwords, self.rows, self.shares)


@dataclass(frozen=True)
class SubwordVocabulary:
    """The hash buckets of the n-grams that have an embedding."""

    buckets: np.ndarray

    def bags(self, texts: pa.StringArray) -> Bags:
        normalized = NormalizedTexts(texts)
        totals = np.full(len(texts), _PADDING)
        occurrences = []
        for position, buckets in _hash_ngrams(normalized):
            totals += np.diff(
                np.flatnonzero(buckets != 0).searchsorted(normalized.bounds - position)
            )
            one_based_ids = self._numbers_from_one.take(buckets)
            indices = np.flatnonzero(one_based_ids != 0)
            occurrences.append(
                normalized.rows_at(position + indices) << 32
                | one_based_ids[indices] - 1
            )
        entries, counts = np.unique(np.concatenate(occurrences), return_counts=True)
        rows, subwords = np.divmod(entries, 1 << 32)
        return Bags(rows, subwords, 1000 * counts / totals[rows])

    def bags_as_lists(self, texts: pa.StringArray) -> pa.ListArray:
        rows, subwords, frequencies = self.bags(texts)
        fields = [subwords.astype(np.int32), frequencies.astype(np.float32)]
        entries = pa.StructArray.from_arrays(fields, fields=list(_BAG_TYPE.value_type))
        return pa.ListArray.from_arrays(
            rows.searchsorted(np.arange(len(texts) + 1)), entries
        )

    @cached_property
    def _numbers_from_one(self) -> np.ndarray:
        lookup = np.zeros(
            (1 << _BUCKET_BITS) + 1, np.min_scalar_type(len(self.buckets))
        )
        lookup[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return lookup


@dataclass(frozen=True)
class ToxicityModel:
    subwords: SubwordVocabulary
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that a full text is toxic. With no words, only bias applies."""
        return map_texts(self.chances, pa.float64(), text)

    def chances(self, texts: pa.StringArray) -> np.ndarray:
        return self.softmax(self.subwords.bags(texts), len(texts))[:, 1]

    def softmax(self, bags: Bags, num_rows: int) -> np.ndarray:
        """Return class probabilities.

        Projection and mean pooling are both linear, so the weights go first, which is cheaper.
        """
        logits = bags.times(self.vectors @ self.weights, num_rows) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single JSON file so it can be reused on unlabelled corpora."""
        arrays = {**vars(self), "subwords": self.subwords.buckets}
        files.write_json(
            spark, path, {name: array.tolist() for name, array in arrays.items()}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        arrays = {
            name: np.array(values)
            for name, values in files.read_json(spark, path).items()
        }
        vectors = arrays["vectors"].reshape(-1, len(arrays["weights"]))
        subwords = SubwordVocabulary(arrays["subwords"].astype(np.int64))
        return cls(subwords, vectors, arrays["weights"], arrays["bias"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of ``labels`` (``doc_id`` and ``label``, where 1 means toxic).

    N-gram counting and feature extraction run in Spark, and only the frequencies of the selected
    n-grams are collected to the driver. Identical texts are deduplicated, and labels with no
    matching document are ignored. With no toxic examples, every text scores below 0.5.
    """
    sampled_labels_df = sample_labels(labels, config.max_documents)
    examples_df = materialize(
        docs.select(doc_id(), text_or_empty())
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
        .agg((avg("label") >= 0.5).cast("int").alias("label"))
    )
    subwords, num_occurrences = _select_subwords(examples_df, config.max_subwords)
    text_hash = xxhash64("text")
    downsample_factor = max(
        num_occurrences / config.max_entries, examples_df.count() / config.max_documents
    )
    train_df = examples_df.filter((text_hash / 2.0**64 + 0.5) * downsample_factor <= 1)
    bag = map_texts(subwords.bags_as_lists, _BAG_TYPE, "text").alias("bag")
    table = (
        train_df.select(text_hash.alias("lot"), "label", bag).toArrow().sort_by("lot")
    )
    bag_lists = table["bag"].combine_chunks()
    subword_ids, frequencies = (
        field.to_numpy() for field in bag_lists.flatten().flatten()
    )
    bags = Bags(
        pc.list_parent_indices(bag_lists).to_numpy(),
        subword_ids.astype(np.intp),
        frequencies,
    )
    return _train(subwords, bags, table["label"].to_numpy(), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` label (1 for toxic).

    Each row is scored independently on its full text, including duplicates and rows with null ids.
    Null texts are treated as empty. Other columns are ignored, and empty input returns no rows.
    """
    return with_prediction(docs.select(doc_id(), model.score("text").alias("score")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _hash_ngrams(normalized: NormalizedTexts) -> Iterator[tuple[int, np.ndarray]]:
    """For each chunk and n-gram size, yield the chunk offset and the hash bucket at each position.

    Positions with no n-gram get bucket zero. An n-gram never spans words, but may start or end on
    the zero delimiter next to a word.
    """
    for position, chars in normalized.parts(lookahead=max(_NGRAM_SIZES) - 1):
        in_word = chars != 0
        hashes = ((chars[:-1] + 1) * _MULTIPLIER + chars[1:]) * _MULTIPLIER
        is_valid = np.ones(len(hashes), bool)
        for size in _NGRAM_SIZES:
            hashes = ((hashes ^ hashes >> 15)[:-1] + chars[size - 1 :]) * _MULTIPLIER
            is_valid = is_valid[:-1] & in_word[size - 2 : -1]
            yield position, (((hashes >> 32 - _BUCKET_BITS) + 1) * is_valid)[
                :CHUNK_CHARS
            ]


def _capped_occurrences(normalized: NormalizedTexts) -> np.ndarray:
    """Return occurrences packed as ``row << 32 | bucket``, at most ``_MAX_COUNT_PER_TEXT`` each."""

    def merge_and_cap(arrays: list[np.ndarray]) -> np.ndarray:
        keys = np.sort(np.concatenate(arrays))
        cap = _MAX_COUNT_PER_TEXT
        return np.append(keys[:cap], keys[cap:][keys[cap:] != keys[:-cap]])

    occurrences = []
    for position, buckets in _hash_ngrams(normalized):
        indices = np.flatnonzero(buckets != 0)
        occurrences.append(
            normalized.rows_at(position + indices) << 32 | buckets[indices]
        )
        if sum(map(len, occurrences[1:])) > max(len(occurrences[0]), 1 << 21):
            occurrences = [merge_and_cap(occurrences)]
    return merge_and_cap(occurrences)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each bucket's occurrences in the clean and toxic texts of each batch."""
    for batch in batches:
        counts = np.zeros((2, (1 << _BUCKET_BITS) + 1), np.int32)
        labels = batch["label"].to_numpy()
        for start, end in chunk_bounds(batch["text"], 1 << 18):
            rows, buckets = np.divmod(
                _capped_occurrences(NormalizedTexts(batch["text"][start:end])), 1 << 32
            )
            np.add.at(
                counts.ravel(),
                labels[start + rows] * counts.shape[1] + buckets,
                np.int32(1),
            )
        seen_buckets = np.flatnonzero((counts[0] | counts[1]) != 0).astype(np.int32)
        yield pa.record_batch(
            [seen_buckets, *counts[:, seen_buckets]], schema=_BUCKET_COUNT_SCHEMA
        )


def _select_subwords(
    examples_df: DataFrame, limit: int
) -> tuple[SubwordVocabulary, int]:
    """Return the buckets overrepresented in toxic texts (by G-test) and their total occurrences."""
    counts_df = materialize(
        map_batches(examples_df, _count_buckets, _BUCKET_COUNT_SCHEMA)
        .groupBy("bucket")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    toxic_total, clean_total = counts_df.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return SubwordVocabulary(np.empty(0, np.int64)), 0

    def g_test_term(count_col: str, class_total: int) -> Column:
        expected = expr("toxic + clean") * (class_total / (toxic_total + clean_total))
        return zeroifnull(col(count_col) * log(col(count_col) / expected))

    ranked_df = (
        counts_df.filter(g_test_term("toxic", toxic_total) > 0)
        .withColumn(
            "g",
            2 * (g_test_term("toxic", toxic_total) + g_test_term("clean", clean_total)),
        )
        .orderBy(desc("g"), "bucket")
    )
    selected_rows = ranked_df.filter(col("g") >= _SIGNIFICANCE_THRESHOLD).take(limit)
    if len(selected_rows) < _MIN_SUBWORDS:
        selected_rows = ranked_df.take(min(_MIN_SUBWORDS, limit))
    buckets = np.array([row.bucket for row in selected_rows], np.int64)
    return SubwordVocabulary(buckets), sum(
        row.toxic + row.clean for row in selected_rows
    )


def _train(
    subwords: SubwordVocabulary, bags: Bags, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Minimize cross-entropy with full-batch Adam, using group lasso to shrink unneeded embeddings.

    To offset class imbalance, examples are weighted by the inverse square root of class frequency.
    """
    rng = np.random.default_rng(config.seed)
    vectors = np.zeros((len(subwords.buckets), config.dimensions))
    weights = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    class_counts = np.bincount(labels, minlength=2) + np.array([1, 0.5])
    parameters = vectors, weights, np.log(class_counts)
    model = ToxicityModel(subwords, *parameters)
    if not len(vectors):
        return model
    sample_weights = class_counts[labels, None] ** -0.5
    sample_weights /= sample_weights.sum()
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, config.steps + 1):
        errors = sample_weights * (model.softmax(bags, len(labels)) - np.eye(2)[labels])
        subword_grads = bags.transposed().times(errors, len(vectors))
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        gradients = (
            subword_grads @ weights.T + config.sparsity * vectors / (norms + 1e-3),
            vectors.T @ subword_grads + config.sparsity * weights,
            errors.sum(axis=0),
        )
        lr = config.learning_rate * (1 - (step - 1) / config.steps)
        for param, gradient, (exp_avg, exp_avg_sq) in zip(
            parameters, gradients, moments, strict=True
        ):
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient**2 - exp_avg_sq)
            param -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.99**step)) + 1e-12)
            )
    return model
