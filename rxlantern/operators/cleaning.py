"""Validate and normalize raw claims. All operators support streaming and never shuffle claims."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    lower,
    when,
)

from rxlantern.functions.text import strip, title_case

# Validity rules in evaluation order, mapping each rejection reason to the predicate a row must
# pass. A null result fails. Spark orders NaN above every number, hence the isnan check.
VALIDITY_RULES = {
    "null_npi": "npi IS NOT NULL",
    "non_us": "nppes_provider_country = 'US'",
    "suppressed": "ge65_suppress_flag IS DISTINCT FROM '#'",
    "bad_claims": "total_claim_count > 0",
    "bad_cost": "total_drug_cost > 0 AND NOT isnan(total_drug_cost)",
}

CLEAN_COLUMNS = (
    "row_id",
    "npi",
    "last_name",
    "first_name",
    "state",
    "territory",
    "specialty",
    "drug_name",
    "drug_type",
    "year",
    "total_claim_count",
    "total_drug_cost",
    "bene_count",
)


class RuleTables(Protocol):
    """Lookup tables used for cleaning. The first column of each is a unique key."""

    specialty_synonyms: DataFrame
    drug_catalog: DataFrame
    state_territories: DataFrame


def filter_valid_claims(
    raw: DataFrame, rule_names: Sequence[str] = tuple(VALIDITY_RULES)
) -> DataFrame:
    """Keep rows that pass the named rules (default: all). Predicates are pushed down to the scan."""
    return raw.filter(" AND ".join(f"({VALIDITY_RULES[rule]})" for rule in rule_names))


def _rule_failures() -> list[Column]:
    """Return one column per rule: the rule name if the row fails it, otherwise null."""
    return [
        expr(f"if({predicate}, NULL, '{rule}')")
        for rule, predicate in VALIDITY_RULES.items()
    ]


def first_failed_rule() -> Column:
    """Return the name of the first rule that a raw row fails, or null for a valid row."""
    return coalesce(*_rule_failures())


def rejected_claims(raw: DataFrame) -> DataFrame:
    """Return rows ``filter_valid_claims`` drops, with the first ``reason`` and ``all_reasons``."""
    reasons = {
        "reason": first_failed_rule(),
        "all_reasons": concat_ws(",", *_rule_failures()),
    }
    return raw.withColumns(reasons).filter("reason IS NOT NULL")


def normalize_specialty(claims: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Add ``specialty``: the canonical name if mapped, else the title-cased input, else null."""
    spelling = col("spelling")
    fallback = when(spelling != "", title_case(spelling))
    return (
        claims.withColumn("spelling", lower(strip(col("specialty_description"))))
        .join(synonyms, "spelling", "left")
        .withColumn("specialty", coalesce("specialty", fallback))
        .drop("spelling")
    )


def impute_specialty(
    claims: DataFrame, catalog: DataFrame, default: str = "General Practice"
) -> DataFrame:
    """Fill a null ``specialty`` with the drug's default specialty, falling back to ``default``.

    The drug name is title-cased but not stripped, so a padded name gets ``default``.
    """
    default_specialties = catalog.selectExpr(
        "drug_name AS hinting_drug", "default_specialty"
    )
    join_key = when(isnull("specialty"), title_case(col("drug_name")))
    return (
        claims.withColumn("hinting_drug", join_key)
        .join(default_specialties, "hinting_drug", "left")
        .withColumn(
            "specialty", coalesce("specialty", "default_specialty", lit(default))
        )
        .drop("hinting_drug", "default_specialty")
    )


def standard_drug_name(name: Column) -> Column:
    """Strip and title-case a drug name."""
    return title_case(strip(name))


def normalize_drug(claims: DataFrame, catalog: DataFrame) -> DataFrame:
    """Replace ``drug_name`` with its ``standard_drug_name``.

    The catalog join is only an optimization and never changes the result. Most rows hold a catalog
    drug in title, upper or lower case, and a lookup is several times cheaper than Unicode casing.
    """
    case_variants = (
        "array_distinct(array(drug_name, upper(drug_name), lower(drug_name)))"
    )
    normalized_name = standard_drug_name(col("drug_name"))
    name_lookup = catalog.selectExpr(
        "drug_name AS standard_name", f"explode({case_variants}) AS drug_name"
    ).filter(normalized_name == col("standard_name"))
    return (
        claims.join(name_lookup, "drug_name", "left")
        .withColumn("drug_name", coalesce("standard_name", normalized_name))
        .drop("standard_name")
    )


def assign_territory(
    claims: DataFrame, territories: DataFrame, default: str = "Other"
) -> DataFrame:
    """Add the sales ``territory`` by exact match on state code, or ``default`` if unmatched."""
    territory_lookup = territories.withColumnRenamed("state", "nppes_provider_state")
    joined = claims.join(territory_lookup, "nppes_provider_state", "left")
    return joined.fillna(default, "territory")


def fill_first_name(claims: DataFrame, default: str = "UNKNOWN") -> DataFrame:
    """Add ``first_name``, replacing nulls with ``default``. Empty strings are preserved."""
    return claims.withColumn(
        "first_name", coalesce("nppes_provider_first_name", lit(default))
    )


def apply_rule_tables(
    claims: DataFrame, rules: RuleTables, columns: Sequence[str]
) -> DataFrame:
    """Look up ``specialty``, ``drug_name`` and ``territory``, each only if it is in ``columns``.

    Spark does not know that the rule table keys are unique, so it cannot prune an unused join.
    """
    if "specialty" in columns:
        claims = normalize_specialty(claims, rules.specialty_synonyms)
        claims = impute_specialty(claims, rules.drug_catalog)
    if "drug_name" in columns:
        claims = normalize_drug(claims, rules.drug_catalog)
    if "territory" in columns:
        claims = assign_territory(claims, rules.state_territories)
    return claims


def clean_claims(
    raw: DataFrame, rules: RuleTables, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return valid rows with normalized names and territories. Duplicates are not removed."""
    claims = apply_rule_tables(
        fill_first_name(filter_valid_claims(raw)), rules, columns
    )
    column_renames = {
        "nppes_provider_last_org_name": "last_name",
        "nppes_provider_state": "state",
    }
    return claims.withColumnsRenamed(column_renames).select(*columns)


def filter_named_drugs(clean: DataFrame) -> DataFrame:
    """Keep clean claims with a non-empty ``drug_name``."""
    return clean.filter("drug_name <> ''")


def with_drug_class(
    clean: DataFrame, catalog: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each drug's market, ``drug_class``. By default, drugs outside the catalog are dropped."""
    return clean.join(catalog.select("drug_name", "drug_class"), "drug_name", how)
