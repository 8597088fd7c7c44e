"""Test the annual rollover using synthetic claim file deliveries."""

from pathlib import Path

import pytest

from rxlantern.plans.rollover import annual_rollover
from rxlantern.plans.sql import statement, with_dependencies
from rxlantern.sources.provenance import InputChangedError
from tests.building import MULTI_YEAR_CLAIMS, write_data_dir, read_tables, write_table
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_rows,
    database,
)

SNAPSHOT_SQL = with_dependencies("""
    -- uses: year_end_scores
    SELECT npi, recency_year, frequency, volume, rfm_score, segment
    FROM year_end_scores WHERE as_of_year = 2023
    """)


def make_claim_lines(*rows) -> list[dict]:
    """Build a header, a malformed line and one line per (npi, state, year, amount).

    Line IDs are assigned in descending order.
    """
    lines = [
        f"{npi},A,B,{state},US,NP,X,x,{year},{n},1,{n},1,1,"
        for npi, state, year, n in rows
    ]
    indexed_lines = enumerate(["npi,last_name", "1,cut off", *lines])
    return [
        {"line_id": -i, "file_name": "a.csv", "line_text": text}
        for i, text in indexed_lines
    ]


DELIVERY = make_claim_lines(
    (3, "NY", 2023, 9000), (5, "CA", 2023, 50), (5, "NY", 2021, 50), (6, "CA", 2024, 1)
)


def test_rollover_updates_segments_and_is_idempotent(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data", MULTI_YEAR_CLAIMS, claim_file_lines=DELIVERY
    )
    out_dir = str(tmp_path)
    expected = [
        (1, "West", 2022, 170, 1500.0, 3.0, "High Priority", 1, "High Priority", 1),
        (2, "West", 2021, 70, 350.0, 1.65, "Maintenance", 1, "High Priority", 2),
        (3, "South", 2023, 9002, 9020.0, 4.0, "High Priority", 1, "Maintenance", 1),
        (4, "South", 2022, 3, 25.0, 1.5, "Growth", 1, "Growth", 1),
        (5, "Northeast", 2023, 100, 100.0, 2.1, "Growth", 1, "New", None),
    ]
    for _ in range(2):
        assert_same_rows(annual_rollover(spark, data_dir, out_dir).collect(), expected)
    assert [row["npi"] for row in read_csv_rows(f"{out_dir}/rollover/targets")] == list(
        "53412"
    )
    malformed_df = spark.read.parquet(
        f"{out_dir}/rollover/deliveries/claim_file_lines/unreadable_lines"
    )
    assert [row.line_text for row in malformed_df.collect()] == ["1,cut off"]
    assert (
        spark.read.parquet(f"{out_dir}/rollover/prescribers").select("v_score").count()
        == 5
    )

    write_table(
        Path(data_dir, "next.parquet"),
        "claim_file_lines",
        make_claim_lines((6, "TX", 2024, 2)),
    )
    rows_2024 = {
        row.npi: row
        for row in annual_rollover(spark, data_dir, out_dir, "next", 2024).collect()
    }
    assert (
        rows_2024[6].territory,
        rows_2024[6].frequency,
        rows_2024[6].previous_segment,
    ) == ("West", 3, "New")
    assert rows_2024[3].previous_segment == "High Priority"
    assert len(read_csv_rows(f"{out_dir}/rollover/targets")) == 6

    write_table(
        Path(data_dir, "next.parquet"),
        "claim_file_lines",
        make_claim_lines((6, "TX", 2024, 3)),
    )
    with pytest.raises(InputChangedError):
        annual_rollover(spark, data_dir, out_dir, "next", 2024)


def test_rollover_scores_match_full_recompute(spark, small, tmp_path):
    tables = read_tables(small)
    parsed_claims = (
        database(small).sql(statement("parse_claim_files")).filter("status = 'ok'")
    )
    max_row_id = max(row["row_id"] for row in tables["raw_claims"])
    new_claims = enumerate(
        parsed_claims.order("line_id").to_arrow_table().to_pylist(), max_row_id + 1
    )
    tables["raw_claims"] += [{**row, "row_id": row_id} for row_id, row in new_claims]
    result_df = annual_rollover(spark, small)
    scores_df = result_df.drop(
        "territory", "target_rank", "previous_segment", "previous_rank"
    )
    assert_matches_sql(scores_df, SNAPSHOT_SQL, write_data_dir(tmp_path, **tables))
    previous_scores = (
        database(small).sql(statement("scores_as_of_year")).filter("as_of_year = 2022")
    )
    existing_df = result_df.where("previous_segment != 'New'").select(
        "npi", "previous_segment"
    )
    assert_same_rows(
        existing_df.collect(), previous_scores.select("npi", "segment").fetchall()
    )
    sorted_pdf = result_df.toPandas().sort_values(
        ["rfm_score", "npi"], ascending=[False, True]
    )
    expected_ranks = sorted_pdf.groupby(["territory", "segment"]).cumcount() + 1
    assert (
        sorted_pdf.target_rank.fillna(6).tolist()
        == expected_ranks.clip(upper=6).tolist()
    )


def test_empty_input_returns_no_rows(spark, empty):
    assert annual_rollover(spark, empty).collect() == []
