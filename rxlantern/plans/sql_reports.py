"""SQL access to the prescriber and claims tables, and the five standard reports on them."""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import explode, expr, lit, row_number

from rxlantern.operators import reports
from rxlantern.operators.reports import Report
from rxlantern.runtime import run_in_parallel, pin
from rxlantern.sources import files
from rxlantern.sources.sinks import write_csv

PRESCRIBERS_TABLE = "hcp_master"
CLAIMS_TABLE = "prescriptions"


class _StandardReport(NamedTuple):
    build: Callable[[DataFrame], Report]
    table: str
    saved: bool
    digest: tuple[str, str, str, str]


# ``digest`` maps each report to the common columns: subject, detail, claims and measure.
_STANDARD_REPORTS = (
    _StandardReport(
        reports.top_prescribers,
        PRESCRIBERS_TABLE,
        saved=False,
        digest=("string(npi)", "specialty", "total_claims", "total_drug_cost"),
    ),
    _StandardReport(
        reports.top_states,
        PRESCRIBERS_TABLE,
        saved=True,
        digest=("state", "string(NULL)", "total_claims", "total_drug_cost"),
    ),
    _StandardReport(
        reports.brand_generic_share,
        CLAIMS_TABLE,
        saved=True,
        digest=("territory", "drug_type", "total_claims", "sov_pct"),
    ),
    _StandardReport(
        reports.specialty_by_territory,
        PRESCRIBERS_TABLE,
        saved=True,
        digest=("territory", "specialty", "total_claims", "avg_rfm"),
    ),
    _StandardReport(
        reports.top_dormant_prescribers,
        PRESCRIBERS_TABLE,
        saved=False,
        digest=("string(npi)", "specialty", "frequency", "volume"),
    ),
)


def publish(scored: DataFrame, clean: DataFrame) -> None:
    """Create or replace session-scoped temp views for both tables, without copying data."""
    scored.createOrReplaceTempView(PRESCRIBERS_TABLE)
    clean.createOrReplaceTempView(CLAIMS_TABLE)


def publish_views(
    spark: SparkSession, database: str, scored_path: str, clean_path: str
) -> None:
    """Create or replace permanent views in ``database`` over the persisted Parquet tables."""
    for table, path in ((PRESCRIBERS_TABLE, scored_path), (CLAIMS_TABLE, clean_path)):
        escaped_path = files.qualify_path(spark, path).replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT * FROM parquet.`{escaped_path}`"
        )


def run_standard_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Run the five reports against the published tables and write three as CSV to ``folder``.

    Returns a digest: the union of all rows in a common schema, numbered in each report's order.
    """
    tasks = (partial(_answer, spark, report, folder) for report in _STANDARD_REPORTS)
    return reduce(DataFrame.union, run_in_parallel(spark, *tasks))


def _answer(spark: SparkSession, standard: _StandardReport, folder: str) -> DataFrame:
    name = standard.build.__name__
    report = standard.build(spark.table(standard.table))
    report_df = pin(report.ordered())
    if standard.saved:
        write_csv(report_df, f"{folder}/{name}")
    row_no = row_number().over(Window.partitionBy("report").orderBy(*report.order))
    # Spark would constant-fold a plain literal and then warn about an unpartitioned window.
    labeled_df = report_df.withColumn("report", explode(lit([name])))
    digest = labeled_df.select("report", row_no, *map(expr, standard.digest))
    return digest.toDF("report", "row_no", "subject", "detail", "claims", "measure")
