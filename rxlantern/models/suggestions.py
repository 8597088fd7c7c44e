"""Recommend catalog drugs that a prescriber has not prescribed yet.

A drug's score is the probability that the prescriber's next drug is in its class, times its share
of that class's prescribers. The class probability is the prescriber's own class mix, smoothed
towards the mix of their stated specialty, which is in turn smoothed towards the global mix.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    lit,
    lower,
    map_from_entries,
    nullif,
    sequence,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from rxlantern.functions.text import strip
from rxlantern.operators.cleaning import with_drug_class
from rxlantern.operators.profiles import first_non_null
from rxlantern.operators.ranking import top_k_per_group, with_rank
from rxlantern.operators.skew import skew_aware_join
from rxlantern.runtime import materialize, pin

# Prior strength as a pseudo-count of drugs. Used to smooth both a prescriber's mix towards their
# specialty's and a specialty's mix towards the global one.
PRIOR_DRUGS = 10


def drug_histories(clean: DataFrame, catalog: DataFrame, cutoff_year: int) -> DataFrame:
    """Collect each prescriber's catalog drugs up to ``cutoff_year`` and in the following year.

    ``written`` holds the drugs up to the cutoff, ``classes`` their classes, and ``taken_up`` the
    drugs adopted the next year. The catalog bounds all three arrays, regardless of claim volume.
    """
    in_training_period = col("year") <= cutoff_year
    stated_specialty = nullif(lower(strip(col("specialty_description"))), lit(""))
    return (
        with_drug_class(clean.filter(col("year") <= cutoff_year + 1), catalog)
        .withColumn("stated", when(in_training_period, stated_specialty))
        .groupBy("npi")
        .agg(
            coalesce(first_non_null("stated"), lit("")).alias("peer_group"),
            collect_set(
                when(in_training_period, struct("drug_name", "drug_class"))
            ).alias("drugs"),
            collect_set(when(~in_training_period, col("drug_name"))).alias("later"),
        )
        .filter("size(drugs) > 0")
        .selectExpr(
            "npi",
            "peer_group",
            "drugs.drug_name AS written",
            "drugs.drug_class AS classes",
            "array_except(later, drugs.drug_name) AS taken_up",
        )
    )


def _smoothed_rate(count: Column, total: Column, prior: Column) -> Column:
    return (zeroifnull(count) + PRIOR_DRUGS * prior) / (total + PRIOR_DRUGS)


def _collect_map(key: str, value: str) -> Column:
    return map_from_entries(collect_list(struct(key, value)))


class DrugRecommender:
    """Recommends the top ``k`` drugs for each prescriber in the output of ``drug_histories``."""

    def __init__(self, histories: DataFrame, k: int = 5):
        self.k = k
        self.histories = materialize(histories)
        self._uses = self.histories.selectExpr(
            "peer_group",
            "inline(arrays_zip(written, classes)) AS (drug_name, drug_class)",
        )
        self._drugs = pin(
            self._uses.groupBy("drug_name", "drug_class").agg(
                F.count("*").alias("users")
            )
        )
        self._most_used_first = [desc("users"), "drug_name"]

    def suggestions(self) -> DataFrame:
        """Return one ranked row per suggestion, flagged if it was ``adopted`` the next year.

        The drug ranking within a class is the same for all prescribers, so candidates are limited
        to the top ``k`` per class, plus one for each drug already prescribed in that class.
        """
        ranked_drugs = with_rank(self._drugs, self._most_used_first, ["drug_class"])
        candidate_ranks = self._class_chances().withColumn(
            "rank", explode(sequence(lit(1).cast("bigint"), col("own") + self.k))
        )
        candidates = (
            skew_aware_join(
                candidate_ranks, pin(ranked_drugs), ["drug_class", "rank"], "npi"
            )
            .filter(~array_contains("written", col("drug_name")))
            .selectExpr(
                "npi",
                "drug_name",
                "users",
                "chance * (users / class_users) AS score",
                "array_contains(taken_up, drug_name) AS adopted",
            )
        )
        order_by = [desc("score"), *self._most_used_first]
        top_k = top_k_per_group(
            candidates, ["npi"], order_by, self.k, "suggestion_rank"
        )
        return top_k.select("npi", "suggestion_rank", "drug_name", "score", "adopted")

    def _class_chances(self) -> DataFrame:
        """Explode histories by class, adding drug count (``own``) and probability (``chance``)."""
        class_totals = self._drugs.groupBy("drug_class").agg(
            F.sum("users").alias("users")
        )
        users_by_class = class_totals.agg(_collect_map("drug_class", "users")).scalar()
        peer_mixes = (
            self._uses.groupBy("peer_group", "drug_class")
            .count()
            .groupBy("peer_group")
            .agg(
                _collect_map("drug_class", "count").alias("mix"),
                F.sum("count").alias("peer_drugs"),
            )
        )
        global_rate = col("class_users") / class_totals.agg(F.sum("users")).scalar()
        peer_rate = _smoothed_rate(
            try_element_at("mix", "drug_class"), col("peer_drugs"), global_rate
        )
        return (
            skew_aware_join(self.histories, pin(peer_mixes), ["peer_group"], "npi")
            .withColumn("all_classes", users_by_class)
            .select("*", explode("all_classes").alias("drug_class", "class_users"))
            .withColumn(
                "own", expr("size(classes) - size(array_remove(classes, drug_class))")
            )
            .withColumn(
                "chance", _smoothed_rate(col("own"), size("classes"), peer_rate)
            )
        )

    def hit_rates(self, suggestions: DataFrame) -> dict:
        """Return the hit rate among adopters, for ``suggestions`` and for a popularity baseline.

        Drugs that nobody had prescribed before could not be suggested, so they are excluded.
        """
        popularity_ranks = pin(
            with_rank(self._drugs, self._most_used_first).select("drug_name", "rank")
        )
        adopter_drugs = self.histories.filter("size(taken_up) > 0").selectExpr(
            "npi",
            "size(written) AS known",
            "posexplode(written || taken_up) AS (at, drug_name)",
        )
        skipped_count = count_if(expr("at < known")).over(
            Window.partitionBy("npi").orderBy("rank")
        )
        adopters, baseline_hits = (
            skew_aware_join(adopter_drugs, popularity_ranks, ["drug_name"], "npi")
            .withColumn("popular", col("rank") - skipped_count <= self.k)
            .filter("at >= known")
            .groupBy("npi")
            .agg(bool_or("popular").alias("hit"))
            .agg(F.count("*"), count_if("hit"))
            .first()
        )
        hits = suggestions.filter("adopted").agg(count_distinct("npi")).first()[0]
        return {
            "adopters": adopters,
            "hit_rate": hits / adopters if adopters else None,
            "popular_hit_rate": baseline_hits / adopters if adopters else None,
        }
