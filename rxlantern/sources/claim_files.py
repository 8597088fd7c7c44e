"""Strict parsing of claims delivered as CSV text.

Spark's CSV reader repairs malformed quoting and accepts numbers such as ``1e3`` or ``+5``. Such
lines must be rejected and returned to the sender, so they are validated with anchored regexes
instead. The regexes use possessive quantifiers and run in time linear in the line length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)

from rxlantern.sources.schemas import SOURCE_COLUMNS, SOURCE_TYPES
from rxlantern.sources.sinks import materialize_table

BAD_STATUSES = ("bad_shape", "bad_value")

_QUOTED, _BARE = '(?:[^"]++|"")*+', '[^",]*+'
_FIELD_PATTERN = f'(?:"{_QUOTED}"|{_BARE})'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = f'"?+((?<="){_QUOTED}|{_BARE})"?+,'
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def _split_fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes; null if the quoting is malformed."""
    extracted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN)
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), extracted_fields
    )


def _get_field_text(index: int, dtype: str) -> Column:
    """Return the unescaped text of ``fields[index]``; null if it is empty or a NaN double."""
    field = get("fields", index)
    is_missing = field.isin("", "NaN") if dtype == "double" else field == ""
    return when(~is_missing, replace(field, lit('""'), lit('"')))


def _parse_number(text: Column, dtype: str) -> Column:
    """Parse a numeric field; null if it is empty, malformed or overflows its type."""
    if dtype == "double":
        return when(text.rlike(_DECIMAL_PATTERN), text.cast(dtype))
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(dtype)
    )


def parse_claim_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into a ``status`` and, where that is ``ok``, the typed source columns.

    The other statuses are ``blank``, ``header``, ``bad_shape`` (malformed quoting or wrong field
    count) and ``bad_value`` (malformed number or missing year). Invalid lines never fail the job.
    """
    numeric_types = {
        name: dtype for name, dtype in SOURCE_TYPES.items() if dtype != "string"
    }
    text_cols = {
        name: _get_field_text(index, dtype)
        for index, (name, dtype) in enumerate(SOURCE_TYPES.items())
    }
    value_cols = {
        f"{name}_value": _parse_number(col(name), dtype)
        for name, dtype in numeric_types.items()
    }
    malformed_expr = " OR ".join(
        f"{name} IS NOT NULL AND {name}_value IS NULL" for name in numeric_types
    )
    status_expr = f"""
        CASE WHEN line_text IS NULL OR line_text = '' THEN 'blank'
             WHEN startswith(line_text, 'npi,') THEN 'header'
             WHEN fields IS NULL OR size(fields) <> {len(SOURCE_COLUMNS)} THEN 'bad_shape'
             WHEN year IS NULL OR {malformed_expr} THEN 'bad_value'
             ELSE 'ok' END"""
    typed_exprs = (
        f"if(status = 'ok', {name}{'_value' if name in numeric_types else ''}, NULL) AS {name}"
        for name in SOURCE_COLUMNS
    )
    return (
        lines.withColumn("fields", _split_fields(col("line_text")))
        .withColumns(text_cols)
        .withColumns(value_cols)
        .withColumn("status", expr(status_expr))
        .selectExpr(*lines.columns, "status", *typed_exprs)
    )


def store_parsed(lines: DataFrame, folder: str) -> DataFrame:
    """Parse lines once, write them partitioned by status, and quarantine the malformed ones.

    ``claim_lines/status=ok`` holds the typed rows and ``unreadable_lines`` is the quarantine table.
    """
    is_malformed = col("status").isin(*BAD_STATUSES)
    parsed_df = parse_claim_lines(lines).withColumn(
        "line_text", when(is_malformed, col("line_text"))
    )
    stored_df = materialize_table(
        parsed_df, f"{folder}/claim_lines", partition_by=["status"]
    )
    materialize_table(
        stored_df.filter(is_malformed).drop(*SOURCE_COLUMNS),
        f"{folder}/unreadable_lines",
    )
    return stored_df.drop("line_text")
