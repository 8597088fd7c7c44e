"""Prescriber similarity by drug mix, and co-prescribed drug pairs."""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    rint,
    xxhash64,
)

from rxlantern.operators.cleaning import filter_named_drugs
from rxlantern.operators.ranking import top_k_per_group
from rxlantern.runtime import prepare_lookup, broadcast_if_small, materialize, pin


def compute_drug_mix(clean_claims: DataFrame) -> DataFrame:
    """Return total ``claims`` per prescriber and named drug."""
    grouped = filter_named_drugs(clean_claims).groupBy("npi", "drug_name")
    return grouped.agg(F.sum("total_claim_count").cast("double").alias("claims"))


def find_similar_prescribers(
    drug_mix: DataFrame, targets: DataFrame, candidates: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` candidates for each target by cosine similarity of their drug mix.

    ``targets`` should be small, such as the top few prescribers per territory. Similarity is exact,
    computed by joining on shared drugs, and all candidate columns are preserved. The join fan-out
    of a popular drug is bounded by the number of targets.
    """
    target_mix = prepare_lookup(
        drug_mix.join(
            prepare_lookup(targets.select("npi")), "npi", "left_semi"
        ).selectExpr(
            "npi AS target_npi",
            "drug_name",
            "claims AS target_claims",
            "sum(claims * claims) OVER (PARTITION BY npi) AS target_square",
        )
    )
    squared_norm = F.sum(expr("claims * claims")).over(Window.partitionBy("npi"))
    cosine = expr(
        "sum(claims * target_claims) / sqrt(max(square) * max(target_square))"
    )
    matches = (
        drug_mix.withColumn("square", squared_norm)
        .join(candidates, "npi")
        .join(target_mix, "drug_name")
        .groupBy("target_npi", *candidates.columns)
        .agg((rint(cosine * 1e6) / 1e6).alias("similarity"))
    )
    top_matches = top_k_per_group(
        matches, ["target_npi"], [desc("similarity"), "npi"], k, "match_rank"
    )
    return top_matches.select(
        "target_npi", "match_rank", *candidates.columns, "similarity"
    )


def _make_gram_matrix_udf() -> (
    Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
):
    """Build a ``mapInArrow`` function that counts shared prescribers by matrix multiplication.

    Each tile (a pair of drug blocks) in a batch takes one matrix product. The function is nested so
    that it is pickled by value and executors do not need this package installed.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def build_incidence_matrix(
            baskets: pa.ListArray,
        ) -> tuple[np.ndarray, pa.Array]:
            drugs = baskets.flatten().dictionary_encode()
            row_indices = np.repeat(
                np.arange(len(baskets)), baskets.value_lengths().to_numpy()
            )
            matrix = np.zeros((len(baskets), len(drugs.dictionary)), np.float32)
            matrix[row_indices, drugs.indices.to_numpy()] = 1
            return matrix, drugs.dictionary

        for batch in batches:
            _, starts, sizes = np.unique(
                batch["tile"], return_index=True, return_counts=True
            )
            for start, size in zip(starts, sizes, strict=True):
                left, left_names = build_incidence_matrix(
                    batch["left"].slice(start, size)
                )
                right, right_names = build_incidence_matrix(
                    batch["right"].slice(start, size)
                )
                counts = left.T @ right
                i, j = np.nonzero(
                    np.triu(counts, 1) if left_names == right_names else counts
                )
                columns = [
                    left_names.take(i),
                    right_names.take(j),
                    counts[i, j].astype(np.int64),
                ]
                yield pa.record_batch(columns, names=["one", "other", "common"])

    return count_cooccurrences


def find_coprescribed_pairs(
    clean_claims: DataFrame, min_support: int = 5, block_size: int = 512
) -> DataFrame:
    """Return drug pairs that share at least ``min_support`` prescribers, with their lift.

    Co-occurrence counts come from the Gram matrix of the prescriber-by-drug incidence matrix, which
    avoids exploding each prescriber's drug pairs into rows. Drugs below ``min_support`` are pruned,
    the rest are hashed into blocks of about ``block_size``, and tasks multiply two blocks at a time.
    This bounds memory regardless of the number of drugs, and distributes the work even for a
    prescriber who prescribes every drug.
    """
    prescriber_drugs = materialize(
        filter_named_drugs(clean_claims).select("npi", "drug_name").distinct()
    )
    frequent_drugs = pin(
        prescriber_drugs.groupBy("drug_name")
        .count()
        .filter(col("count") >= min_support)
    )
    drug_counts = broadcast_if_small(frequent_drugs)
    num_blocks = max(ceil(frequent_drugs.count() / block_size), 1)
    baskets = (
        prescriber_drugs.join(drug_counts, "drug_name", "left_semi")
        .groupBy("npi", pmod(xxhash64("drug_name"), lit(num_blocks)).alias("block"))
        .agg(collect_list("drug_name").alias("drugs"))
    )
    if num_blocks == 1:
        tiles = baskets.selectExpr("block AS tile", "drugs AS left", "drugs AS right")
    else:
        tiles = (
            baskets.alias("a")
            .join(baskets.alias("b"), expr("a.npi = b.npi AND a.block <= b.block"))
            .repartition("a.npi", "a.block", "b.block")
            .selectExpr(
                f"a.block * {num_blocks} + b.block AS tile",
                "a.drugs left",
                "b.drugs right",
            )
            .sortWithinPartitions("tile")
        )
    pairs = (
        tiles.mapInArrow(
            _make_gram_matrix_udf(), "one string, other string, common bigint"
        )
        .groupBy(
            expr("least(one, other) AS drug_a"), expr("greatest(one, other) AS drug_b")
        )
        .agg(F.sum("common").alias("prescribers_both"))
        .filter(col("prescribers_both") >= min_support)
    )
    total_prescribers = prescriber_drugs.agg(count_distinct("npi")).scalar()
    lift = (
        expr("prescribers_both / (double(prescribers_a) * prescribers_b)")
        * total_prescribers
    )
    return (
        pairs.join(drug_counts.toDF("drug_a", "prescribers_a"), "drug_a")
        .join(drug_counts.toDF("drug_b", "prescribers_b"), "drug_b")
        .select(
            "drug_a", "drug_b", "prescribers_a", "prescribers_b", "prescribers_both"
        )
        .withColumn("lift", lift)
    )
