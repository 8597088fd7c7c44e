"""Reports and extracts for sales management."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from rxlantern.operators import reports, spend, summary, targeting, trends, winback
from rxlantern.operators.profiles import IDENTITY_COLUMNS
from rxlantern.plans.dataset import SNAPSHOT_YEARS, ClaimsDataset
from rxlantern.runtime import materialize, resolve_output_dir, pin
from rxlantern.sources import files
from rxlantern.sources.sinks import write_csv


def _export_csv(rows: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write ``rows`` as CSV and return the input, since CSV preserves neither types nor nulls."""
    write_csv(rows, f"{resolve_output_dir(rows.sparkSession, out_dir)}/{name}")
    return rows


def top_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten prescribers by drug spend."""
    data = ClaimsDataset(spark, data_dir)
    return reports.top_prescribers(data.scored(), describe=data.described).rows


def top_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the top ten states by drug spend, with prescriber count, claims and mean score."""
    report = reports.top_states(ClaimsDataset(spark, data_dir).scored("state"))
    return _export_csv(pin(report.ordered()), out_dir, "top_states")


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the brand and generic share of each territory's claims."""
    columns = ("npi", "territory", "drug_type", "total_claim_count")
    return reports.brand_generic_share(
        ClaimsDataset(spark, data_dir).clean(*columns)
    ).ordered()


def brand_generic_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the brand and generic share of voice per territory."""
    return _export_csv(
        pin(share_of_voice(spark, data_dir)), out_dir, "brand_generic_share"
    )


def specialty_by_territory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a breakdown of the three core specialties by territory."""
    scored = ClaimsDataset(spark, data_dir).scored("territory", "specialty")
    report = reports.specialty_by_territory(scored)
    return _export_csv(pin(report.ordered()), out_dir, "specialty_by_territory")


def top_dormant_prescribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten high-volume prescribers with the lowest recency score."""
    data = ClaimsDataset(spark, data_dir)
    return reports.top_dormant_prescribers(data.scored(), describe=data.described).rows


def trend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count growing, stable, declining and single-year prescribers."""
    annual_claims = ClaimsDataset(spark, data_dir).annual_claims()
    return reports.compute_trend_distribution(trends.fit_trend_slopes(annual_claims))


def multi_year_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual claims and year-over-year change for prescribers active in multiple years."""
    return trends.build_multi_year_series(
        ClaimsDataset(spark, data_dir).annual_claims()
    )


def full_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every prescriber with scores, segment and trend."""
    final = ClaimsDataset(spark, data_dir).final(*IDENTITY_COLUMNS, "brand_sov")
    return targeting.build_full_export(final)


def prescriber_full_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every prescriber with scores, segment and trend, for dashboards."""
    return _export_csv(full_export(spark, data_dir), out_dir, "prescriber_full_export")


def annual_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's annual claims with their segment, trend, specialty and territory."""
    data = ClaimsDataset(spark, data_dir)
    return targeting.build_annual_export(
        data.annual_claims(), data.final("specialty", "territory")
    )


def annual_trend_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each prescriber's annual claims, for dashboard line charts."""
    return _export_csv(
        materialize(annual_export(spark, data_dir)), out_dir, "annual_trend_export"
    )


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs: data loss, segment sizes, concentration and win-back value."""
    data = ClaimsDataset(spark, data_dir)
    final = data.final("specialty", "territory", "claim_rows")
    clean_count = final.agg(zeroifnull(F.sum("claim_rows"))).scalar()
    raw_count = data.raw_claims.agg(count("*")).scalar()
    return summary.compute_kpi_summary(
        final, winback.select_winback_targets(final), raw_count, clean_count
    )


def business_kpi_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the headline KPIs as a plain-text report."""
    kpis = pin(kpi_summary(spark, data_dir))
    path = f"{resolve_output_dir(spark, out_dir)}/business_summary.txt"
    files.write_text(spark, path, summary.format_kpi_summary(kpis.first()))
    return kpis


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals for every filter combination of territory, specialty, segment and trend."""
    final = ClaimsDataset(spark, data_dir).final(
        "territory", "specialty", "brand_claims"
    )
    return reports.compute_dashboard_totals(final)


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure spend concentration among prescribers, nationally and per territory."""
    return spend.spend_concentration(
        ClaimsDataset(spark, data_dir).profiles("territory")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each annual cohort of new prescribers."""
    return spend.cohort_retention(ClaimsDataset(spark, data_dir).annual_spend())


def territory_spend_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each territory's annual spend change into acquisition, growth, decline and churn."""
    columns = ("row_id", "npi", "territory", "year", "total_drug_cost")
    return spend.compute_spend_bridge(
        ClaimsDataset(spark, data_dir).clean(*columns), SNAPSHOT_YEARS[1:]
    )
