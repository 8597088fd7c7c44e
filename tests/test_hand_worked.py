"""Test jobs on small synthetic datasets against manually calculated expected rows.

With four prescribers, each quartile holds one. Their segments at the end of each year are:

    npi   2019            2020            2021            2022
    1     High Priority   High Priority   High Priority   High Priority
    2     High Priority   Growth          High Priority   High Priority   no claims in 2020
    3     Growth          Maintenance     Growth          Maintenance     ties with 4, then lapses
    4     Growth          Maintenance     Growth          Growth          returns in 2022
"""

from math import sqrt

import pytest

from rxlantern.cli import JOBS
from rxlantern.operators import field_force
from rxlantern.runtime import create_local_df
from tests.building import (
    MULTI_YEAR_CLAIMS,
    make_claim,
    write_data_dir,
    make_holdout,
    make_visit,
)
from tests.comparing import assert_same_rows

HIGH = "High Priority"
GROWTH = "Growth"
MAINTENANCE = "Maintenance"

EXPECTED_FOR_MULTI_YEAR_CLAIMS = {
    "segment_backtest": [
        (2019, HIGH, 2, 1, 300.0, 2.0),
        (2019, GROWTH, 2, 0, 0.0, 0.0),
        (2020, HIGH, 1, 1, 500.0, 4 * 500 / 550),
        (2020, GROWTH, 1, 1, 50.0, 4 * 50 / 550),
        (2020, MAINTENANCE, 2, 0, 0.0, 0.0),
        (2021, HIGH, 2, 1, 300.0, 2 * 300 / 305),
        (2021, GROWTH, 2, 1, 5.0, 2 * 5 / 305),
    ],
    "winback_backtest": [
        (2020, 1, 1, 1, 0, 0.0, 0.252, 5.04, 0.0),
        (2020, 1, 2, 1, 0, 0.0, 0.252, 5.04, 0.0),
        (2020, 1, 3, 1, 1, 1.0, 0.322, 96.6, 50.0),
        (2021, 2, 1, 1, 0, 0.0, 0.252, 5.04, 0.0),
        (2021, 2, 2, 1, 1, 1.0, 0.252, 5.04, 5.0),
    ],
    "lookalike_prescribers": [
        (1, 1, 3, MAINTENANCE, 0.923077),
        (1, 2, 4, GROWTH, 0.825625),
        (2, 1, 3, MAINTENANCE, 0.6),
        (2, 2, 4, GROWTH, 0.536656),
    ],
    "drug_market_share": [
        ("West", 2019, "Lipitor", "cholesterol", 1, 40, 50.0, 1, None),
        ("West", 2019, "Crestor", "cholesterol", 1, 40, 50.0, 1, None),
        ("West", 2020, "Lipitor", "cholesterol", 1, 30, 100.0, 1, 50.0),
        ("West", 2021, "Lipitor", "cholesterol", 2, 60, 100.0, 1, 100.0),
        ("West", 2022, "Lipitor", "cholesterol", 1, 20, 200 / 7, 2, 100.0),
        ("West", 2022, "Crestor", "cholesterol", 1, 50, 500 / 7, 1, 0.0),
        ("South", 2019, "Lipitor", "cholesterol", 2, 4, 100.0, 1, None),
        ("South", 2022, "Eliquis", "clotting", 1, 1, 100.0, 1, None),
    ],
    "drug_class_targets": [
        ("cholesterol", "West", 1, 1, 2022, 170, 1500.0, 4.0),
        ("cholesterol", "West", 2, 2, 2021, 70, 350.0, 3.0),
        ("cholesterol", "South", 1, 4, 2019, 2, 20.0, 1.75),
        ("cholesterol", "South", 2, 3, 2019, 2, 20.0, 1.0),
        ("clotting", "South", 1, 4, 2022, 1, 5.0, 1.75),
    ],
    "brand_opportunity": [
        (2, "cholesterol", "Cardiology", 70, 30, 12 / 17, 330 / 17),
        (4, "cholesterol", "Nurse Practitioner", 2, 0, 1.0, 2.0),
    ],
    "territory_spend_bridge": [
        ("West", 2020, 700.0, 0.0, 0.0, 0.0, 100.0, 300.0, 300.0),
        ("West", 2021, 300.0, 0.0, 50.0, 200.0, 0.0, 0.0, 550.0),
        ("West", 2022, 550.0, 0.0, 0.0, 0.0, 200.0, 50.0, 300.0),
        ("South", 2020, 40.0, 0.0, 0.0, 0.0, 0.0, 40.0, 0.0),
        ("South", 2021, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("South", 2022, 0.0, 0.0, 5.0, 0.0, 0.0, 0.0, 5.0),
    ],
    "cohort_retention": [
        (2019, 2019, 4, 4, 1.0, 740.0),
        (2019, 2020, 4, 1, 0.25, 300.0),
        (2019, 2021, 4, 2, 0.5, 550.0),
        (2019, 2022, 4, 2, 0.5, 305.0),
    ],
    "call_plan_attainment": [
        (2020, "West", HIGH, 2, 1, 24, 1, 1, 1 / 24),
        (2020, "South", GROWTH, 2, 0, 0, 0, 0, None),
        (2020, None, None, 0, 0, 0, 0, 0, None),
        (2022, "West", HIGH, 2, 1, 24, 13, 12, 0.5),
        (2022, "South", GROWTH, 2, 1, 6, 1, 0, 0.0),
        (2022, None, None, 0, 0, 0, 2, 0, None),
    ],
    "visit_response": [
        (2020, HIGH, 0, 1, 0, -10.0, None),
        (2020, HIGH, 1, 1, 1, -40.0, None),
        (2020, GROWTH, 0, 2, 0, -2.0, 0.0),
        (2022, HIGH, 0, 1, 0, -30.0, None),
        (2022, HIGH, 12, 1, 13, 40.0, None),
        (2022, GROWTH, 0, 1, 0, 1.0, None),
        (2022, GROWTH, 1, 1, 1, 0.0, None),
    ],
    "rep_scorecard": [
        (1, 2022, 15, 2, 13, 1, 1, 13 / 15),
        (None, 2022, 1, 1, 0, 0, 1, 0.0),
        (1, 2020, 1, 1, 1, 0, 0, 1.0),
    ],
}
VISITS = [make_visit(visit_id, 1, 2022) for visit_id in (*range(13), 0)]
VISITS += [
    make_visit(20, 3, 2022),
    make_visit(21, None, 2022),
    make_visit(22, 9, 2022, None),
    make_visit(23, 2, 2020),
]
HOLDOUTS = [
    make_holdout(1, 3, 2022),
    make_holdout(2, 3, 2022),
    make_holdout(3, 3, 2020),
    make_holdout(4, 4, 2020),
]

DIRTY_CLAIMS = [
    *(make_claim(row_id, 1, claims=2, cost=4) for row_id in (1, 2, 3)),
    make_claim(4, 1, claims=6, cost=24, state="PR", last="Doe"),
    make_claim(5, 2, cost=15, last="ROE", first=None),
    make_claim(6, 2, cost=15.01, last="ROE", first=""),
    make_claim(7, 3, cost=7, specialty=" Vet ", drug=" aspirin"),
    make_claim(8, 3, cost=9, specialty="VET", drug=None),
    make_claim(9, None, last=" doe"),
    make_claim(10, None, last="Roe", first=None),
    make_claim(11, None, last=""),
    make_claim(12, None, last="ROE", flag="#"),
]
EXPECTED_FOR_DIRTY_CLAIMS = {
    "repeated_claims_audit": [(1, 1, 2022, 3, 4, 8.0)],
    "prescriber_identity_conflicts": [
        (1, "last_name", 2, "DOE", "DOE", 6),
        (1, "state", 2, "CA", "CA", 6),
        (1, "territory", 2, "West", "West", 6),
    ],
    "unmapped_values_audit": [
        ("state", "PR", 1, 1, 24.0),
        ("specialty", "vet", 2, 1, 16.0),
        ("drug", "Aspirin", 1, 1, 7.0),
        ("drug", "", 1, 1, 9.0),
    ],
    "recover_missing_npi": [(9, 2, None, 1.0), (10, 1, 2, 1.0), (11, 0, None, 1.0)],
    "cost_per_claim_outliers": [(6, 2, "Lipitor", 2022, 15.01, 3.0, 12.01)],
}


@pytest.mark.parametrize("job", EXPECTED_FOR_MULTI_YEAR_CLAIMS)
def test_jobs_on_multi_year_claims(spark, tmp_path, job):
    data_dir = write_data_dir(
        tmp_path, MULTI_YEAR_CLAIMS, visits=VISITS, outreach_holdouts=HOLDOUTS
    )
    assert_same_rows(
        JOBS[job](spark, data_dir).collect(), EXPECTED_FOR_MULTI_YEAR_CLAIMS[job]
    )


@pytest.mark.parametrize("job", EXPECTED_FOR_DIRTY_CLAIMS)
def test_audit_jobs_on_dirty_claims(spark, tmp_path, job):
    result_df = JOBS[job](spark, write_data_dir(tmp_path, DIRTY_CLAIMS))
    assert_same_rows(result_df.collect(), EXPECTED_FOR_DIRTY_CLAIMS[job])


def test_uptake_includes_all_launch_years_and_new_prescribers(spark, tmp_path):
    claims_2023 = [
        make_claim(20 + npi, npi, year=2023, drug="Xarelto", claims=npi)
        for npi in (3, 5)
    ]
    launches = [{"drug_name": "Lipitor", "launch_year": 1997}]
    data_dir = write_data_dir(
        tmp_path, MULTI_YEAR_CLAIMS + claims_2023, drug_launches=launches
    )
    assert_same_rows(
        JOBS["new_drug_uptake"](spark, data_dir).collect(),
        [
            ("Lipitor", 2019, "New", 4, 3, 44, 0.75, 1997),
            ("Crestor", 2019, "New", 4, 1, 40, 0.25, None),
            ("Eliquis", 2022, HIGH, 2, 0, 0, 0.0, None),
            ("Eliquis", 2022, GROWTH, 2, 1, 1, 0.5, None),
            ("Xarelto", 2023, HIGH, 2, 0, 0, 0.0, None),
            ("Xarelto", 2023, GROWTH, 1, 0, 0, 0.0, None),
            ("Xarelto", 2023, MAINTENANCE, 1, 1, 3, 1.0, None),
            ("Xarelto", 2023, "New", 1, 1, 5, 1.0, None),
        ],
    )


def test_duplicate_claim_swaps_quartiles_of_two_prescribers(spark, tmp_path):
    duplicates = [{**row, "row_id": 99} for row in MULTI_YEAR_CLAIMS if row["npi"] == 3]
    assert_same_rows(
        JOBS["resend_score_impact"](
            spark, write_data_dir(tmp_path, MULTI_YEAR_CLAIMS + duplicates)
        ).collect(),
        [
            (3, "South", 4, 2, 40.0, 20.0, 1.75, 1.0),
            (4, "South", 3, 3, 25.0, 25.0, 1.75, 2.5),
        ],
    )


def test_visit_lift_keeps_visited_holdouts_in_control_group(spark):
    segments = [(npi, 2022, HIGH if npi < 7 else GROWTH) for npi in range(1, 8)]
    segments_df = create_local_df(
        spark, segments, "npi bigint, year int, segment string"
    )
    visits = [
        (1, 2022, 1),
        (2, 2022, 5),
        (3, 2022, 1),
        (4, 2022, 1),
        (6, 2021, 1),
        (7, 2022, 1),
    ]
    visits_df = create_local_df(spark, visits, "npi bigint, year int, visits bigint")
    holdouts_df = create_local_df(
        spark, [(4, 2022), (5, 2022), (5, 2022), (1, 2021)], "npi long, year int"
    )
    claims_by_npi = {
        1: (10, 12),
        2: (10, 14),
        3: (0, 9),
        4: (3, 0),
        5: (1, 2),
        6: (1, 99),
        7: (0, 0),
    }
    annual_rows = [
        (npi, 2021 + i, n)
        for npi, counts in claims_by_npi.items()
        for i, n in enumerate(counts)
        if n
    ]
    annual_df = create_local_df(
        spark, annual_rows, "npi bigint, year int, annual_claims bigint"
    )
    assert_same_rows(
        field_force.visit_lift(
            segments_df, visits_df, holdouts_df, annual_df
        ).collect(),
        [
            (2022, HIGH, 3, 2, 5.0, -1.0, 6.0, sqrt(13 / 3 + 8 / 2)),
            (2022, GROWTH, 1, 0, 0.0, None, None, None),
        ],
    )
