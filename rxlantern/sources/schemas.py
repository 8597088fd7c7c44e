"""Declared schemas of the input tables and the main stored tables."""

from pyspark.sql.types import StructType

# Source columns and their types. Each record covers one prescriber, drug and year.
SOURCE_TYPES = {
    "npi": "bigint",
    "nppes_provider_last_org_name": "string",
    "nppes_provider_first_name": "string",
    "nppes_provider_state": "string",
    "nppes_provider_country": "string",
    "specialty_description": "string",
    "drug_name": "string",
    "drug_type": "string",
    "year": "int",
    "total_claim_count": "bigint",
    "total_30_day_fill_count": "bigint",
    "total_drug_cost": "double",
    "total_day_supply": "bigint",
    "bene_count": "bigint",
    "ge65_suppress_flag": "string",
}
SOURCE_COLUMNS = tuple(SOURCE_TYPES)
SOURCE_FIELDS = ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_TYPES.items())

RAW_CLAIMS = f"row_id bigint, {SOURCE_FIELDS}, reported_at timestamp_ntz"
CLAIM_CORRECTIONS = (
    "change_id bigint, row_id bigint, change_type string, changed_at timestamp_ntz, "
    + SOURCE_FIELDS
)
CLAIM_FILE_LINES = "line_id bigint, file_name string, line_text string"
VISITS = "visit_id bigint, npi bigint, rep_id bigint, visited_at timestamp_ntz, drug_name string"
OUTREACH_HOLDOUTS = "holdout_id bigint, npi bigint, year int"
DRUG_LAUNCHES = "drug_name string, launch_year int"

SPECIALTY_SYNONYMS = "spelling string, specialty string"
DRUG_CATALOG = "drug_name string, drug_class string, default_specialty string"
STATE_TERRITORIES = "state string, territory string"

_IDENTITY_FIELDS = "last_name string, first_name string, state string, territory string, specialty string"
CLEAN_CLAIMS = (
    f"row_id bigint, npi bigint, {_IDENTITY_FIELDS}, drug_name string, drug_type string, year int, "
    "total_claim_count bigint, total_drug_cost double, bene_count bigint"
)
ANNUAL_CLAIMS = "npi bigint, year int, annual_claims bigint"
PROFILES = (
    f"npi bigint, {_IDENTITY_FIELDS}, recency_year int, frequency bigint, volume double, "
    "unique_drugs bigint, patient_count bigint, years_active bigint, brand_claims bigint, "
    "brand_sov double"
)
SCORE_FIELDS = "r_score int, f_score int, v_score int, rfm_score double"
SCORED_PRESCRIBERS = (
    f"{PROFILES}, {SCORE_FIELDS}, r_norm double, f_norm double, v_norm double"
)
SEGMENTED_PRESCRIBERS = f"{SCORED_PRESCRIBERS}, cluster int, segment string"
FINAL_PRESCRIBERS = f"{SEGMENTED_PRESCRIBERS}, yoy_slope_pct double, trend string"
WINBACK_CANDIDATES = (
    f"{FINAL_PRESCRIBERS}, recovery_rate double, recoverable_volume double"
)


class SchemaError(ValueError):
    """An input table does not match its declared schema."""


def check_schema(actual_schema: StructType, expected_ddl: str, table_name: str) -> None:
    """Raise a ``SchemaError`` listing all missing or mistyped columns. Extra ones are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in StructType.fromDDL(expected_ddl):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(
            f"{table_name} does not match its schema: {'; '.join(errors)}"
        )
