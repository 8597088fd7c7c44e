"""Prescriber profiles that can be updated incrementally without rereading earlier claims.

A running profile stores the state needed for merging: the source row ID of each identity column,
the distinct years and the spend in cents. Drug names are free text with unbounded cardinality, so
the profile stores only their count, and the (prescriber, drug) pairs seen so far are kept in a
separate table. ``DrugBitmap`` keeps drugs that are known in advance out of that table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, broadcast, col, collect_set, size

from rxlantern.functions.amounts import to_cents, to_dollars
from rxlantern.functions.scores import brand_share
from rxlantern.operators.profiles import IDENTITY_COLUMNS
from rxlantern.runtime import create_local_df

_SUM_COLUMNS = ("frequency", "cents", "unique_drugs", "patient_count", "brand_claims")

RUNNING_PROFILE_SCHEMA = ", ".join(
    [
        "npi bigint",
        *(f"{name} string, {name}_row bigint" for name in IDENTITY_COLUMNS),
        *(f"{name} bigint" for name in _SUM_COLUMNS),
        "years array<int>",
    ]
)


class DrugBitmap:
    """Bitmap encoding of distinct drug names, with 64 bits per bigint column in ``words``."""

    def __init__(self, names: Sequence[str]):
        self.names = names
        self.words = [
            f"drug_bits_{offset // 64}" for offset in range(0, len(names), 64)
        ]

    def mark(self, claims: DataFrame) -> DataFrame:
        """Add the ``words`` columns, setting only the bit for the claim's drug, if it has one."""
        word_exprs = (
            f"if(drug_bit DIV 64 = {i}, shiftleft(1L, drug_bit % 64), 0L) AS {word}"
            for i, word in enumerate(self.words)
        )
        return self._join(claims, "left").selectExpr("*", *word_exprs).drop("drug_bit")

    def unmarked(self, claims: DataFrame) -> DataFrame:
        """Return the claims whose drug is not in the bitmap."""
        return self._join(claims, "left_anti").select(*claims.columns)

    def _join(self, claims: DataFrame, how: str) -> DataFrame:
        schema = "drug_bit int, drug_name string"
        bit_lookup = create_local_df(claims.sparkSession, enumerate(self.names), schema)
        return claims.join(broadcast(bit_lookup), "drug_name", how)


def aggregate_running_profiles(
    clean: DataFrame, new_drugs: DataFrame, bitmap_columns: Sequence[str] = ()
) -> DataFrame:
    """Build running profiles from clean claims and their new (prescriber, drug) pairs.

    This is a single aggregation, so it also runs as a stateful streaming query. Drugs encoded by
    ``DrugBitmap`` are counted from ``bitmap_columns`` and must not appear in ``new_drugs``.
    """
    claims = clean.selectExpr(
        "npi",
        "row_id",
        "year",
        *IDENTITY_COLUMNS,
        *bitmap_columns,
        "total_drug_cost",
        "total_claim_count AS frequency",
        "bene_count AS patient_count",
        "if(drug_type = 'brand', total_claim_count, 0) AS brand_claims",
    ).withColumn("cents", to_cents("total_drug_cost"))
    drug_counts = new_drugs.selectExpr(
        "npi", "int(drug_name IS NOT NULL) AS unique_drugs"
    )
    agg_exprs = []
    for name in IDENTITY_COLUMNS:
        row_id_expr = f"if({name} IS NULL, NULL, row_id)"
        agg_exprs += [
            f"min_by({name}, {row_id_expr}) AS {name}",
            f"min({row_id_expr}) AS {name}_row",
        ]
    sum_exprs = {name: f"sum(zeroifnull({name}))" for name in _SUM_COLUMNS}
    sum_exprs["unique_drugs"] += "".join(
        f" + bit_count(bit_or({column}))" for column in bitmap_columns
    )
    agg_exprs += [f"{expr} AS {name}" for name, expr in sum_exprs.items()]
    grouped = claims.unionByName(drug_counts, allowMissingColumns=True).groupBy("npi")
    return grouped.agg(*map(F.expr, agg_exprs), collect_set("year").alias("years"))


def merge(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` running profiles into ``old``, taking identity values by lowest row ID."""
    merge_exprs = ["npi"]
    for name in IDENTITY_COLUMNS:
        min_row_id = f"least(old.{name}_row, new.{name}_row)"
        merge_exprs += [
            f"if(old.{name}_row = {min_row_id}, old.{name}, new.{name}) AS {name}"
        ]
        merge_exprs += [f"{min_row_id} AS {name}_row"]
    merge_exprs += [
        f"zeroifnull(old.{name}) + zeroifnull(new.{name}) AS {name}"
        for name in _SUM_COLUMNS
    ]
    merge_exprs += [
        "coalesce(array_union(old.years, new.years), old.years, new.years) AS years"
    ]
    return (
        old.alias("old").join(new.alias("new"), "npi", "full").selectExpr(*merge_exprs)
    )


def with_profile_columns(running_profiles: DataFrame) -> DataFrame:
    """Derive the remaining columns that ``build_profiles`` would return for all claims so far."""
    return running_profiles.withColumns(
        {
            "recency_year": array_max("years"),
            "volume": to_dollars(col("cents")),
            "years_active": size("years").cast("bigint"),
            "brand_sov": brand_share(col("brand_claims"), col("frequency")),
        }
    )
