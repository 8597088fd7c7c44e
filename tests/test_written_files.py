"""Tests for the output files of reporting jobs, read without Spark. All claims are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rxlantern.plans import intake, outreach, reporting
from tests.building import make_claim, write_data_dir

CLAIMS = [
    make_claim(
        1,
        1,
        year=2021,
        claims=10,
        cost=20_000_000,
        specialty="cardiology",
        last='É, "A"',
    ),
    make_claim(2, 1, claims=30, cost=10_000_000, kind="generic"),
    make_claim(
        3,
        2,
        claims=2,
        cost=0.5,
        state=None,
        specialty="endocrinology",
        last=None,
        kind=None,
    ),
    make_claim(4, None, flag="#"),
]
EARLIER_CLAIMS = [
    make_claim(1, 7, state="HI", specialty="cardiology"),
    make_claim(2, 8, cost=0),
]

EXPECTED_CSV_LINES = {
    reporting.top_states: [
        "state,hcp_count,total_claims,total_drug_cost,avg_rfm",
        "CA,1,40,30000000.0,4.0",
        ",1,2,1.0,1.75",
    ],
    reporting.brand_generic_share: [
        "territory,drug_type,hcp_count,total_claims,sov_pct",
        "Other,,1,2,100.0",
        "West,generic,1,30,75.0",
        "West,brand,1,10,25.0",
    ],
    reporting.specialty_by_territory: [
        "territory,specialty,hcp_count,total_claims,avg_rfm",
        "Other,Endocrinology,1,2,1.75",
        "West,Cardiology,1,40,4.0",
    ],
    reporting.prescriber_full_export: [
        "npi,last_name,first_name,state,territory,specialty,recency_year,frequency,volume,"
        "brand_sov,r_score,f_score,v_score,rfm_score,segment,trend,yoy_slope_pct",
        '1,"É, ""A""",JO,CA,West,Cardiology,2022,40,30000000.0,0.25,4,4,4,4.0,'
        "High Priority,Growing,100.0",
        "2,,JO,,Other,Endocrinology,2022,2,0.5,0.0,4,1,1,1.75,Growth,Single Year,",
    ],
    reporting.annual_trend_export: [
        "npi,year,annual_claims,segment,trend,specialty,territory",
        "1,2021,10,High Priority,Growing,Cardiology,West",
        "1,2022,30,High Priority,Growing,Cardiology,West",
        "2,2022,2,Growth,Single Year,Endocrinology,Other",
    ],
}
UNORDERED_EXPORTS = (reporting.prescriber_full_export, reporting.annual_trend_export)


@pytest.fixture
def written_by(spark, tmp_path):
    """Return a helper that runs a job on earlier, then current claims and returns the shared output path."""

    def run_job(job) -> Path:
        for name, claims in (("earlier", EARLIER_CLAIMS), ("current", CLAIMS)):
            job(spark, write_data_dir(tmp_path / name, claims), f"{tmp_path}/out")
        return tmp_path / "out"

    return run_job


@pytest.mark.parametrize("job", EXPECTED_CSV_LINES)
def test_csv_exports_match_expected_lines(written_by, job):
    expected_header, *expected = EXPECTED_CSV_LINES[job]
    actual = []
    for file in sorted((written_by(job) / job.__name__).glob("*.csv")):
        header, *data_lines = file.read_text(encoding="utf-8").splitlines()
        assert header == expected_header
        actual += data_lines
    assert (sorted(actual) if job in UNORDERED_EXPORTS else actual) == expected


def test_business_summary_contains_expected_kpis(written_by):
    text = (
        written_by(reporting.business_kpi_summary) / "business_summary.txt"
    ).read_text("utf-8")
    lines = [" ".join(line.split()) for line in text.splitlines()]
    assert lines.count("Prescriber targeting summary") == 1
    assert {
        "Raw claim rows 4",
        "Removed by cleaning 25.0%",
        "Spend $30,000,000.00",
    } <= set(lines)
    assert "book the 1 High Priority prescribers" in text


def test_call_plan_is_partitioned_by_territory(written_by):
    partitions = (written_by(outreach.territory_call_plan) / "call_plan").glob(
        "territory=*"
    )
    actual = {
        path.name: pq.read_table(path).to_pandas().values.tolist()
        for path in partitions
    }
    assert actual == {
        "territory=West": [[1, "High Priority", "Growing", "visit", "accelerate", 1]],
        "territory=Other": [[2, "Growth", "Single Year", "visit", "standard", 1]],
    }


def test_quarantine_preserves_all_raw_columns(written_by):
    table = pq.read_table(
        written_by(intake.quarantine_rejected_claims) / "rejected_claims"
    )
    reasons = {"reason": "null_npi", "all_reasons": "null_npi,suppressed"}
    assert table.to_pylist() == [{**CLAIMS[-1], **reasons}]
