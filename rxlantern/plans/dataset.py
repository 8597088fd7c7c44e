"""Derived tables shared by most jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit, sort_array, try_subtract

from rxlantern.functions.scores import AS_OF_YEAR
from rxlantern.models.segments import assign_segments, assign_segments_per_year
from rxlantern.operators import cleaning, history, trends
from rxlantern.operators.profiles import (
    IDENTITY_COLUMNS,
    RFM_COLUMNS,
    claim_columns_for,
    profiles_from_raw,
)
from rxlantern.operators.scoring import score_profiles
from rxlantern.runtime import broadcast_if_small, pin
from rxlantern.sources.key_filter import KeyFilter
from rxlantern.sources.tables import InputTables

# Years with a year-end score snapshot: the as-of year and the three preceding years.
SNAPSHOT_YEARS = tuple(range(AS_OF_YEAR - 3, AS_OF_YEAR + 1))


class ClaimsDataset(InputTables):
    """Clean claims, profiles, scores and segments computed directly from a data directory.

    Scoring checkpoints the profiles, and Spark cannot prune columns through a checkpoint. Jobs
    therefore pass the ``extra_columns`` they need in addition to recency, frequency and volume, so
    that only those are read, cleaned and shuffled.
    """

    def clean(self, *columns: str) -> DataFrame:
        """Return the given columns of the clean claims, or all columns if none are specified."""
        return cleaning.clean_claims(
            self.raw_claims, self, columns or cleaning.CLEAN_COLUMNS
        )

    def annual_claims(self) -> DataFrame:
        return trends.annual_claims(self.clean("npi", "year", "total_claim_count"))

    def annual_spend(self) -> DataFrame:
        return trends.annual_spend(self.clean("npi", "year", "total_drug_cost"))

    def profiles(self, *extra_columns: str) -> DataFrame:
        return profiles_from_raw(self.raw_claims, self, [*extra_columns, *RFM_COLUMNS])

    def scored(self, *extra_columns: str) -> DataFrame:
        return score_profiles(self.profiles(*extra_columns))

    def segmented(self, *extra_columns: str) -> DataFrame:
        """Return scored prescribers assigned to segments using the standard centroids."""
        return assign_segments(self.scored(*extra_columns))

    def final(self, *extra_columns: str) -> DataFrame:
        """Return segmented prescribers with their trend, using a single aggregation of the claims."""
        return trends.classify_trends(self.segmented(*extra_columns, "yoy_slope_pct"))

    def described(
        self, prescribers: DataFrame, columns: Sequence[str] = IDENTITY_COLUMNS
    ) -> DataFrame:
        """Enrich a small set of prescribers with profile columns, aggregating only their claims."""
        prescribers = pin(prescribers)
        claims = KeyFilter(prescribers, "npi").apply(self.raw_claims)
        return broadcast_if_small(prescribers).join(
            profiles_from_raw(claims, self, columns), "npi"
        )

    def scored_as_of(self, years: Sequence[int], *extra_columns: str) -> DataFrame:
        clean_claims = self.clean(*claim_columns_for([*extra_columns, *RFM_COLUMNS]))
        return history.scores_as_of(clean_claims, years, extra_columns)

    def segmented_as_of(self, years: Sequence[int]) -> DataFrame:
        return assign_segments_per_year(self.scored_as_of(years), list(years))

    def segmented_going_into(self, df: DataFrame) -> DataFrame:
        """Return the prior-year snapshot of segmented prescribers for each ``year`` in ``df``."""
        prior_years = df.agg(
            sort_array(collect_set(try_subtract("year", lit(1))))
        ).first()[0]
        snapshots = self.segmented_as_of(prior_years)
        return snapshots.withColumn("year", col("as_of_year") + 1).drop("as_of_year")
