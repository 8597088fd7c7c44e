"""Data quality audits: duplicates, identity conflicts, unmapped values and cost outliers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    lower,
    min_by,
    struct,
    upper,
)

from rxlantern.functions.amounts import to_cents, to_dollars
from rxlantern.functions.text import strip
from rxlantern.operators.cleaning import (
    VALIDITY_RULES,
    RuleTables,
    filter_valid_claims,
    filter_named_drugs,
    normalize_drug,
)
from rxlantern.operators.ranking import compute_medians
from rxlantern.operators.skew import skew_aware_join
from rxlantern.runtime import prepare_lookup, materialize, pin
from rxlantern.sources.schemas import SOURCE_COLUMNS


def deduplicate_claims(raw: DataFrame) -> DataFrame:
    """Deduplicate valid rows, keeping the lowest ``row_id`` and the number of ``copies``."""
    grouped = filter_valid_claims(raw).groupBy(*SOURCE_COLUMNS)
    return grouped.agg(F.min("row_id").alias("row_id"), count("*").alias("copies"))


def find_duplicate_claims(raw: DataFrame) -> DataFrame:
    """Group valid rows that match on all source columns and report their excess claims and cost."""
    extra_copies = col("copies") - 1
    duplicates = deduplicate_claims(raw).filter(extra_copies > 0)
    return duplicates.select(
        col("row_id").alias("first_row_id"),
        "npi",
        "year",
        "copies",
        (col("total_claim_count") * extra_copies).alias("excess_claims"),
        to_dollars(to_cents("total_drug_cost") * extra_copies).alias("excess_cost"),
    )


def find_identity_conflicts(
    clean: DataFrame,
    attributes: Sequence[str] = ("last_name", "state", "territory", "specialty"),
) -> DataFrame:
    """Return one row per prescriber and attribute with conflicting values.

    ``profile_value`` is the first value, which the profile uses, and ``main_value`` is the one
    with the most claims. Claims are pre-aggregated per combination of values before unpivoting.
    """
    agg_exprs = [F.min("first_row").alias("first_row"), F.sum("claims").alias("claims")]
    per_value = (
        clean.withColumnsRenamed({"row_id": "first_row", "total_claim_count": "claims"})
        .groupBy("npi", *attributes)
        .agg(*agg_exprs)
        .unpivot(["npi", "first_row", "claims"], list(attributes), "attribute", "value")
        .filter("value IS NOT NULL")
        .groupBy("npi", "attribute", "value")
        .agg(*agg_exprs)
    )
    return (
        per_value.groupBy("npi", "attribute")
        .agg(
            count("*").alias("distinct_values"),
            min_by("value", "first_row").alias("profile_value"),
            min_by("value", struct(-col("claims"), "first_row")).alias("main_value"),
            (F.sum("claims") - min_by("claims", "first_row")).alias("claims_elsewhere"),
        )
        .filter("distinct_values > 1")
    )


def find_unmapped_values(raw: DataFrame, rules: RuleTables) -> DataFrame:
    """Find states, specialties and drugs in valid rows that no rule table maps; null becomes ''."""
    mapped_values = (
        rules.state_territories.selectExpr(
            "'state' AS field", "state AS unmapped_value"
        )
        .union(rules.specialty_synonyms.selectExpr("'specialty'", "spelling"))
        .union(rules.specialty_synonyms.selectExpr("'specialty'", "lower(specialty)"))
        .union(rules.drug_catalog.selectExpr("'drug'", "drug_name"))
    )
    observed_values = normalize_drug(
        filter_valid_claims(raw), rules.drug_catalog
    ).select(
        "npi",
        to_cents("total_drug_cost").alias("cents"),
        col("nppes_provider_state").alias("state"),
        lower(strip(col("specialty_description"))).alias("specialty"),
        col("drug_name").alias("drug"),
    )
    return (
        observed_values.fillna("")
        .unpivot(["npi", "cents"], None, "field", "unmapped_value")
        .join(prepare_lookup(mapped_values), ["field", "unmapped_value"], "left_anti")
        .groupBy("field", "unmapped_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("npi").alias("prescribers"),
            to_dollars(F.sum("cents")).alias("total_drug_cost"),
        )
    )


def propose_missing_npis(raw: DataFrame) -> DataFrame:
    """For otherwise valid rows with no NPI, count the NPIs seen with the same name and state.

    An NPI is proposed only if it is the sole match. The lookup has one row per join key, so common
    names cause no fan-out, and rows with a common or missing name are spread across many tasks.
    """
    last_name_col, _, state_col = join_keys = (
        "nppes_provider_last_org_name",
        "nppes_provider_first_name",
        "nppes_provider_state",
    )
    normalized_keys = {
        name: coalesce(upper(strip(col(name))), lit("")) for name in join_keys
    }
    npi_lookup = materialize(
        raw.withColumns(normalized_keys)
        .groupBy(*join_keys)
        .agg(
            count_distinct("npi").alias("numbers"),
            F.min("npi").alias("number"),
            bool_or(isnull("npi")).alias("asked_for"),
        )
        .filter(
            f"asked_for AND numbers > 0 AND {last_name_col} <> '' AND {state_col} <> ''"
        )
    )
    other_rules = [rule for rule in VALIDITY_RULES if rule != "null_npi"]
    null_npi_claims = (
        filter_valid_claims(raw, other_rules)
        .filter("npi IS NULL")
        .withColumns(normalized_keys)
    )
    return skew_aware_join(
        null_npi_claims, npi_lookup, join_keys, "row_id", "left"
    ).selectExpr(
        "row_id",
        "zeroifnull(numbers) AS candidates",
        "if(numbers = 1, number, NULL) AS proposed_npi",
        "total_drug_cost",
    )


def cost_per_claim() -> Column:
    return expr("total_drug_cost / total_claim_count")


def find_cost_outliers(clean: DataFrame, factor: float = 5) -> DataFrame:
    """Find rows whose cost per claim exceeds ``factor`` times the exact drug-year median."""
    group_keys = ["drug_name", "year"]
    claim_costs = materialize(filter_named_drugs(clean)).withColumn(
        "cost_per_claim", cost_per_claim()
    )
    medians = pin(compute_medians(claim_costs, "cost_per_claim", group_keys))
    return (
        skew_aware_join(claim_costs, medians, group_keys, "row_id")
        .filter(col("cost_per_claim") > factor * col("median"))
        .selectExpr(
            "row_id",
            "npi",
            *group_keys,
            "cost_per_claim",
            "median AS median_cost_per_claim",
            "total_drug_cost - total_claim_count * median AS excess_cost",
        )
    )
