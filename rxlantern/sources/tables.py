"""Readers for the input tables in a data directory."""

from collections import Counter
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr

from rxlantern.runtime import broadcast_if_small, run_in_parallel, pin
from rxlantern.sources import files, schemas

_CLEANING_TABLES = (
    "raw_claims",
    "specialty_synonyms",
    "drug_catalog",
    "state_territories",
)

# A single Parquet file in this size range is worth parallelizing, but usually has only one row group.
_UNSPLITTABLE_BYTES = range(2 << 20, 64 << 20)


def read_validated_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema, after validating the stored schema against it.

    Without this check, Spark would silently fill a missing column with nulls.
    """
    schemas.check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


class InputTables:
    """Lazily loads each table from ``<data_dir>/<table>.parquet``, a file or a directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    @cached_property
    def raw_claims(self) -> DataFrame:
        return read_validated_parquet(
            self.spark, self.path("raw_claims"), schemas.RAW_CLAIMS
        )

    @cached_property
    def claim_corrections(self) -> DataFrame:
        return read_validated_parquet(
            self.spark, self.path("claim_corrections"), schemas.CLAIM_CORRECTIONS
        )

    @cached_property
    def claim_file_lines(self) -> DataFrame:
        return read_validated_parquet(
            self.spark, self.path("claim_file_lines"), schemas.CLAIM_FILE_LINES
        )

    @cached_property
    def visits(self) -> DataFrame:
        return read_validated_parquet(self.spark, self.path("visits"), schemas.VISITS)

    @cached_property
    def outreach_holdouts(self) -> DataFrame:
        return read_validated_parquet(
            self.spark, self.path("outreach_holdouts"), schemas.OUTREACH_HOLDOUTS
        )

    @cached_property
    def drug_launches(self) -> DataFrame:
        return read_validated_parquet(
            self.spark, self.path("drug_launches"), schemas.DRUG_LAUNCHES
        )

    @cached_property
    def specialty_synonyms(self) -> DataFrame:
        return self._rule_table("specialty_synonyms", schemas.SPECIALTY_SYNONYMS)

    @cached_property
    def drug_catalog(self) -> DataFrame:
        return self._rule_table("drug_catalog", schemas.DRUG_CATALOG)

    @cached_property
    def state_territories(self) -> DataFrame:
        return self._rule_table("state_territories", schemas.STATE_TERRITORIES)

    def open_for_cleaning(self) -> "InputTables":
        """Eagerly open the raw claims and rule tables to fail fast on schema errors."""
        run_in_parallel(
            self.spark, *(partial(getattr, self, table) for table in _CLEANING_TABLES)
        )
        return self

    def raw_claims_on_all_cores(self) -> DataFrame:
        """Return raw claims for expensive per-row work, repartitioning only a single small file."""
        raw_df = self.raw_claims
        if (
            files.get_file_size(self.spark, self.path("raw_claims"))
            not in _UNSPLITTABLE_BYTES
        ):
            return raw_df
        return raw_df.repartition(self.spark.sparkContext.defaultParallelism, "row_id")

    def fingerprint(self, *tables: str) -> str:
        """Return a digest that changes whenever a file in any of the given tables changes."""
        return files.fingerprint(self.spark, [self.path(table) for table in tables])

    def cleaning_fingerprint(self) -> str:
        """Return the ``fingerprint`` of the raw claims and rule tables."""
        return self.fingerprint(*_CLEANING_TABLES)

    def _rule_table(self, table: str, schema: str) -> DataFrame:
        """Load and validate a rule table.

        Nulls or missing columns would null out claim fields, and duplicate join keys would
        duplicate claims.
        """
        path = self.path(table)
        rules_df = pin(self.spark.read.schema(schema).parquet(path))
        has_null, duplicate_key = _find_null_and_duplicate_keys(rules_df)
        if has_null:
            raise schemas.SchemaError(
                f"{path} must have the columns ({schema}), without nulls"
            )
        if duplicate_key is not None:
            raise schemas.SchemaError(f"{path} has several rows for {duplicate_key!r}")
        return broadcast_if_small(rules_df)


def _find_null_and_duplicate_keys(rules_df: DataFrame) -> tuple[bool, str | None]:
    """Return whether any rule contains a null, and one duplicate key (None if keys are unique).

    Local DataFrames are checked on the driver, which saves three Spark queries per job.
    """
    if rules_df.isLocal():
        rows = rules_df.collect()
        duplicate_keys = (
            key for key, count in Counter(row[0] for row in rows).items() if count > 1
        )
        return any(value is None for row in rows for value in row), next(
            duplicate_keys, None
        )
    any_null = expr(" OR ".join(f"{column} IS NULL" for column in rules_df.columns))
    key_stats_df = rules_df.groupBy(rules_df[0].alias("key")).agg(
        bool_or(any_null).alias("has_null"), F.count("*").alias("count")
    )
    return key_stats_df.selectExpr(
        "bool_or(has_null)", "min(key) FILTER (WHERE count > 1)"
    ).first()
