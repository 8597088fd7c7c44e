"""Apply a change data capture (CDC) feed of claim updates, inserts and deletes.

The ledger holds the raw claims plus the last change applied to each row. Deleted rows are kept as
tombstones so that stale, late-arriving changes can be detected. This makes the result independent
of the feed's ordering, duplicates and batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from rxlantern.functions.amounts import to_cents
from rxlantern.operators.cleaning import filter_valid_claims
from rxlantern.operators.ranking import top_k_per_group
from rxlantern.sources.schemas import SOURCE_COLUMNS, SOURCE_FIELDS

LEDGER_SCHEMA = (
    f"row_id bigint, {SOURCE_FIELDS}, "
    "origin string, changed_at timestamp_ntz, change_id bigint, withdrawn boolean"
)

_VALID_CHANGE = "change_type = 'delete' OR change_type = 'upsert' AND year IS NOT NULL"


def init_ledger(raw: DataFrame) -> DataFrame:
    """Build the initial ledger from raw claims, with no changes applied."""
    return raw.selectExpr(
        "row_id",
        *SOURCE_COLUMNS,
        "'kept' AS origin",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS change_id",
        "false AS withdrawn",
    )


def current_claims(ledger: DataFrame) -> DataFrame:
    """Return active rows with ``origin`` (kept, updated or inserted). NaN costs become null."""
    active = ledger.filter("NOT withdrawn").select("row_id", *SOURCE_COLUMNS, "origin")
    return active.withColumn("total_drug_cost", expr("nanvl(total_drug_cost, NULL)"))


def invalid_changes(corrections: DataFrame) -> DataFrame:
    """Return the distinct changes that cannot be applied, with the rejection ``reason``."""
    reason = expr("if(change_type = 'upsert', 'missing_year', 'unknown_change_type')")
    invalid = corrections.filter(f"({_VALID_CHANGE}) IS NOT TRUE")
    return invalid.distinct().withColumn("reason", reason)


def _changed_row_ids(corrections: DataFrame) -> DataFrame:
    """Return row IDs of valid changes. Spark sizes them from file stats and may broadcast them."""
    return corrections.filter(_VALID_CHANGE).select("row_id")


def get_latest_changes(corrections: DataFrame) -> DataFrame:
    """Return each claim's latest valid change, by ``changed_at`` and then ``change_id``."""
    newest_first = [desc("changed_at"), desc("change_id")]
    valid = corrections.filter(_VALID_CHANGE)
    return top_k_per_group(valid, ["row_id"], newest_first, 1, "age").drop("age")


def apply_corrections(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply a complete feed to the raw claims. No ledger is needed since no more changes follow."""
    columns = ["row_id", *SOURCE_COLUMNS]
    unchanged = raw.join(_changed_row_ids(corrections), "row_id", "left_anti")
    upserts = get_latest_changes(corrections).filter("change_type = 'upsert'")
    return unchanged.select(*columns).union(upserts.select(*columns))


def affected_prescribers(raw: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the NPIs that may lose or gain a row in ``apply_corrections``."""
    changed_claims = raw.join(_changed_row_ids(corrections), "row_id", "left_semi")
    return changed_claims.select("npi").union(corrections.select("npi")).distinct()


def compute_ledger_updates(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the new ledger row for each changed claim, with the previous row as ``replaced``.

    A change applies only if it is newer than the one already in the ledger. ``ledger`` is
    shuffled, and only needs to contain the rows that ``corrections`` references.
    """
    return (
        get_latest_changes(corrections)
        .join(ledger.selectExpr("row_id", "struct(*) AS replaced"), "row_id", "left")
        .filter(
            "replaced.changed_at IS NULL "
            "OR (changed_at, change_id) > (replaced.changed_at, replaced.change_id)"
        )
        .selectExpr(
            "row_id",
            *SOURCE_COLUMNS,
            "if(replaced.origin IN ('kept', 'updated'), 'updated', 'inserted') AS origin",
            "changed_at",
            "change_id",
            "change_type = 'delete' AS withdrawn",
            "replaced",
        )
    )


def annual_totals(claims: DataFrame, sign: str = "1") -> DataFrame:
    """Sum valid rows, claims and cents per prescriber and year, weighting each row by ``sign``."""
    return (
        filter_valid_claims(claims)
        .groupBy("npi", "year")
        .agg(
            F.sum(expr(sign)).alias("row_count"),
            F.sum(expr(sign) * col("total_claim_count")).alias("annual_claims"),
            F.sum(expr(sign) * to_cents("total_drug_cost")).alias("annual_cents"),
        )
    )


def updated_prescribers(updates: DataFrame) -> DataFrame:
    """Return the NPIs that lose or gain a row in the output of ``compute_ledger_updates``."""
    return updates.selectExpr("explode(array(npi, replaced.npi)) AS npi")


def compute_updated_totals(totals: DataFrame, updates: DataFrame) -> DataFrame:
    """Incrementally update the affected ``annual_totals``: retract old rows and add new ones.

    ``updates`` comes from ``compute_ledger_updates``. A total with no remaining rows is returned
    with a ``row_count`` of 0. ``totals`` only needs to cover the ``updated_prescribers``.
    """
    additions = updates.drop("replaced").selectExpr("*", "1 AS sign")
    retractions = updates.selectExpr("replaced.*", "-1 AS sign")
    deltas = annual_totals(
        additions.unionByName(retractions).filter("NOT withdrawn"), "sign"
    )
    sum_exprs = (
        f"shift.{name} + zeroifnull(total.{name}) AS {name}"
        for name in deltas.columns[2:]
    )
    joined = deltas.alias("shift").join(totals.alias("total"), ["npi", "year"], "left")
    return joined.selectExpr("npi", "year", *sum_exprs)
