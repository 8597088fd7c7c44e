"""Predict a prescriber's specialty from the classes of the drugs they prescribe.

The model is multinomial naive Bayes. It is count-based, so the models for all cross-validation
folds come from a single aggregation, and predictions are deterministic.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from rxlantern.operators import cleaning
from rxlantern.operators.profiles import first_non_null
from rxlantern.operators.ranking import with_rank
from rxlantern.runtime import materialize

FOLDS = 5

# Specialty is high-cardinality free text, so the model is collected and applied in label blocks.
SPECIALTIES_PER_BLOCK = 5000

_CELLS_PER_STEP = 1_000_000

# Running state: the best specialty, its log score, and the log-sum-exp of all log scores so far.
_SCORE_STATE_SCHEMA = "name string, best double, total double"


def build_drug_class_mix(raw: DataFrame, rules: cleaning.RuleTables) -> DataFrame:
    """Return each prescriber's first ``stated_specialty`` and ``mix`` of distinct drugs per class.

    Missing specialties stay null because imputed values are not valid labels. All drugs outside
    the catalog count as one drug in an unnamed class, so the catalog bounds the collected arrays.
    """
    labelled_claims = cleaning.normalize_specialty(
        cleaning.filter_valid_claims(raw), rules.specialty_synonyms
    )
    claims = cleaning.normalize_drug(labelled_claims, rules.drug_catalog)
    catalog_drug = when(col("drug_class").isNotNull(), col("drug_name")).otherwise("")
    per_class = (
        cleaning.with_drug_class(claims, rules.drug_catalog, "left")
        .groupBy("npi", coalesce("drug_class", lit("")).alias("class"))
        .agg(
            size(collect_set(catalog_drug)).alias("drugs"),
            first_non_null("specialty").alias("specialty"),
            expr("min(if(specialty IS NULL, NULL, row_id)) AS first_row"),
        )
    )
    return per_class.groupBy("npi").agg(
        min_by("specialty", "first_row").alias("stated_specialty"),
        sort_array(collect_list(struct("class", "drugs"))).alias("mix"),
    )


def _aggregate_training_folds(mixes_with_fold: DataFrame) -> DataFrame:
    """For each ``fold``, compute each specialty's size, total mix and rank from the other folds."""
    other_folds = explode(array_remove(lit(list(range(FOLDS))), col("fold")))
    per_class = (
        mixes_with_fold.filter("stated_specialty IS NOT NULL")
        .select("fold", col("stated_specialty").alias("name"), posexplode("mix"))
        .select(other_folds.alias("fold"), "name", "pos", "col.*")
        .groupBy("fold", "name", "class")
        .agg(F.sum("drugs").alias("drugs"), count_if(col("pos") == 0).alias("members"))
    )
    specialties = per_class.groupBy("fold", "name").agg(
        F.sum("members").alias("members"),
        map_from_entries(collect_list(struct("class", "drugs"))).alias("mix"),
    )
    return materialize(with_rank(specialties, [desc("members"), "name"], by=["fold"]))


def _make_block_scorer(
    block: list[Row], classes_by_fold: dict[int, list[str]]
) -> Callable[..., Column]:
    """Build an Arrow UDF of (fold, mix, state) that merges a block's scores into the state.

    Uses Laplace smoothing: each class in a fold's model gets one pseudo-count per specialty.
    """
    models = {}
    chunk_size = max(_CELLS_PER_STEP // len(block), 1)
    for fold in {specialty.fold for specialty in block}:
        specialties = [specialty for specialty in block if specialty.fold == fold]
        drug_counts = np.array(
            [
                [s.mix.get(name, 0) + 1 for s in specialties]
                for name in classes_by_fold[fold]
            ]
        )
        # The last row is all zeros, so classes unseen in training do not affect the scores.
        log_likelihood = np.vstack(
            [np.log(drug_counts / drug_counts.sum(axis=0)), np.zeros(len(specialties))]
        )
        labels, label_counts = zip(
            *((s.name, s.members) for s in specialties), strict=True
        )
        models[fold] = (
            pa.array(classes_by_fold[fold]),
            log_likelihood,
            np.log(label_counts),
            np.array(labels, object),
        )

    @arrow_udf(_SCORE_STATE_SCHEMA)
    def update_scores(folds: pa.Array, mixes: pa.Array, states: pa.Array) -> pa.Array:
        best_label, best_score, log_total = (
            field.to_numpy(False, writable=True) for field in states.flatten()
        )
        for fold, (known_classes, log_likelihood, log_prior, labels) in models.items():
            fold_indices = np.flatnonzero(folds.to_numpy() == fold)
            for rows in np.split(
                fold_indices, range(chunk_size, len(fold_indices), chunk_size)
            ):
                mix = mixes.take(rows)
                class_names, drug_counts = mix.flatten().flatten()
                class_indices = (
                    pc.index_in(class_names, known_classes).fill_null(-1).to_numpy()
                )
                scores = np.tile(log_prior, (len(rows), 1))
                parent_indices = np.repeat(np.arange(len(rows)), mix.value_lengths())
                np.add.at(
                    scores,
                    parent_indices,
                    log_likelihood[class_indices] * drug_counts.to_numpy()[:, None],
                )
                block_max = scores.max(axis=1)
                best_label[rows] = np.where(
                    block_max > best_score[rows],
                    labels[scores.argmax(1)],
                    best_label[rows],
                )
                best_score[rows] = np.maximum(best_score[rows], block_max)
                log_sum_exp = block_max + np.log(
                    np.exp(scores - block_max[:, None]).sum(axis=1)
                )
                log_total[rows] = np.logaddexp(log_total[rows], log_sum_exp)
        fields = [pa.array(best_label, pa.string()), best_score, log_total]
        return pa.StructArray.from_arrays(fields, ["name", "best", "total"])

    return update_scores


def predict_specialties(
    mixes: DataFrame, block_size: int = SPECIALTIES_PER_BLOCK
) -> DataFrame:
    """Compute ``predicted_specialty`` and ``confidence`` from ``build_drug_class_mix`` output.

    Predictions are out-of-fold, so agreement with the stated specialty is held-out accuracy, and
    a high-confidence mismatch is worth reviewing. Labelled prescribers are assigned to folds
    round-robin, so two labelled rows are enough for every prescriber to get a prediction.
    """
    hashed = mixes.selectExpr(
        "*", "xxhash64(npi) AS lot", "isnull(stated_specialty) AS unlabelled"
    )
    initial_state = struct(lit(None), lit(-np.inf), lit(-np.inf)).cast(
        f"struct<{_SCORE_STATE_SCHEMA}>"
    )
    scored = with_rank(hashed, ["lot", "npi"], by=["unlabelled"]).select(
        *mixes.columns,
        expr(f"int(rank % {FOLDS}) AS fold"),
        initial_state.alias("standing"),
    )
    model = _aggregate_training_folds(scored)
    per_fold = (
        model.select("fold", "group_size", explode("mix"))
        .groupBy("fold")
        .agg(sort_array(collect_set("key")), F.max("group_size"))
        .collect()
    )
    classes_by_fold = {fold: class_names for fold, class_names, _ in per_fold}
    for offset in range(
        0, max((num_labels for *_, num_labels in per_fold), default=0), block_size
    ):
        block = model.filter(
            col("rank").between(offset + 1, offset + block_size)
        ).collect()
        update_scores = _make_block_scorer(
            sorted(block, key=lambda specialty: specialty.rank), classes_by_fold
        )
        scored = materialize(
            scored.withColumn("standing", update_scores("fold", "mix", "standing"))
        )
    return scored.selectExpr(
        "npi",
        "stated_specialty",
        "standing.name AS predicted_specialty",
        "nvl2(standing.name, exp(standing.best - standing.total), NULL) AS confidence",
    )


def held_out_accuracy(predictions: DataFrame) -> dict:
    """Return the accuracy on stated specialties and the majority-class baseline."""
    correct_count = count_if(col("predicted_specialty") == col("stated_specialty"))
    per_specialty = (
        predictions.filter("stated_specialty IS NOT NULL")
        .groupBy("stated_specialty")
        .agg(count("*").alias("members"), correct_count.alias("hits"))
    )
    totals = per_specialty.selectExpr(
        "zeroifnull(sum(members)) AS labelled",
        "sum(hits) / sum(members) AS accuracy",
        "max(members) / sum(members) AS most_common_share",
    )
    return totals.first().asDict()
