"""Tests for streaming jobs with hand-crafted micro-batches and a crash between write and commit."""

from pathlib import Path

import pytest

from rxlantern import cli
from rxlantern.plans.sql import statement
from rxlantern.sources.tables import InputTables
from rxlantern.streaming import jobs
from rxlantern.streaming.replay import replay, split_by_hash
from tests.building import make_correction, make_claim, write_data_dir, write_table
from tests.comparing import assert_matches_sql, assert_same_rows

FIRST_CLAIMS = [
    make_claim(11, 1, year=2018, cost=10),
    make_claim(10, 1, year=2018, cost=10),
    make_claim(12, 1, year=2022, cost=40),
    make_claim(13, 2, year=2019),
    make_claim(14, 2, year=2021),
    make_claim(15, None, flag="#"),
]
LATE_CLAIMS = [
    make_claim(
        1, 1, year=2020, cost=5, last="EARLIER", state=None, drug="Eliquis", kind=None
    ),
    make_claim(20, 2, year=2020),
    make_claim(21, 1, year=2018, cost=10),
]
FIRST_CORRECTIONS = [
    make_correction(1, "delete", 9, 13),
    make_correction(2, "upsert", 9, make_claim(12, 3, cost=7)),
]
LATE_CORRECTIONS = [
    make_correction(3, "upsert", 1, make_claim(13, 2, year=2019)),
    make_correction(4, "upsert", 10, make_claim(12, 3, flag="#")),
    *FIRST_CORRECTIONS,
]


def process_available_files(job: jobs.StreamJob, input_dir: Path) -> None:
    query = job.start(
        jobs.read_parquet_stream(job.spark, str(input_dir), job.input_schema)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    claims = FIRST_CLAIMS + LATE_CLAIMS
    corrections = FIRST_CORRECTIONS + LATE_CORRECTIONS
    return InputTables(
        spark, write_data_dir(tmp_path / "data", claims, claim_corrections=corrections)
    )


def test_late_claims_update_and_retract_returning_prescribers(tables, tmp_path):
    job = jobs.ReturningPrescribersJob(tables, str(tmp_path))
    input_dir = tmp_path / "inbox"
    write_table(input_dir / "first.parquet", "raw_claims", FIRST_CLAIMS)
    process_available_files(job, input_dir)
    expected_initial = [(1, 2022, 2018, 3, 20.0, 40.0), (2, 2021, 2019, 1, 1.0, 1.0)]
    assert_same_rows(job.result().collect(), expected_initial)
    write_table(input_dir / "late.parquet", "raw_claims", LATE_CLAIMS)
    process_available_files(job, input_dir)
    expected_final = [(1, 2020, 2018, 1, 30.0, 5.0), (1, 2022, 2020, 1, 35.0, 40.0)]
    assert_same_rows(job.result().collect(), expected_final)


def make_drug_catalog(names: list[str]) -> list[dict]:
    return [
        {"drug_name": name, "drug_class": "Any", "default_specialty": "Any"}
        for name in names
    ]


def read_drug_name_state(job: jobs.PrescriberProfilesJob) -> list:
    reader = job.spark.read.format("statestore").option("operatorId", 1)
    return (
        reader.load(f"{job.folder}/checkpoint")
        .select("key.npi", "key.drug_name")
        .collect()
    )


def test_profiles_store_state_entries_only_for_drugs_outside_bitmask(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_DRUG_BITS", 129)
    catalog_drugs = [f"Drug {index:03d}" for index in range(130)]
    npi_drug_pairs = [(1, name) for name in (*catalog_drugs, "Unlisted", "", None)]
    npi_drug_pairs += [(2, "Drug 063"), (2, " DRUG 063\t"), (2, "drug 127"), (3, None)]
    claims = [
        make_claim(row_id, npi, drug=drug)
        for row_id, (npi, drug) in enumerate(npi_drug_pairs * 3)
    ]
    data_dir = write_data_dir(
        tmp_path / "data", claims, drug_catalog=make_drug_catalog(catalog_drugs)
    )
    job = jobs.PrescriberProfilesJob(InputTables(spark, data_dir), str(tmp_path))
    profiles_df = replay(job, split_by_hash(job.tables.raw_claims, "row_id"))
    assert_same_rows(
        profiles_df.select("npi", "unique_drugs").collect(), [(1, 132), (2, 2), (3, 0)]
    )
    assert_matches_sql(profiles_df, statement("prescriber_profiles"), data_dir)
    expected_state_keys = [
        (1, "Drug 129"),
        (1, "Unlisted"),
        (1, ""),
        (1, None),
        (3, None),
    ]
    assert_same_rows(read_drug_name_state(job), expected_state_keys)


@pytest.mark.parametrize("begun_without_bits", [False, True])
def test_drugs_are_counted_once_when_catalog_changes_on_restart(
    spark, tmp_path, begun_without_bits
):
    if begun_without_bits:
        (tmp_path / "live/profiles/checkpoint").mkdir(parents=True)
    for run_id, (catalog_drugs, claim_drugs) in enumerate(
        [("BC", "AB"), ("ACD", "ABCD")]
    ):
        data_dir = write_data_dir(
            tmp_path / f"data{run_id}",
            drug_catalog=make_drug_catalog(list(catalog_drugs)),
        )
        claims = [
            make_claim(10 * run_id + index, drug=drug)
            for index, drug in enumerate(claim_drugs)
        ]
        write_table(tmp_path / f"inbox/{run_id}.parquet", "raw_claims", claims)
        job = jobs.PrescriberProfilesJob(InputTables(spark, data_dir), str(tmp_path))
        process_available_files(job, tmp_path / "inbox")
        assert job.result().first().unique_drugs == len(claim_drugs)
    expected_state_drugs = "ABCD" if begun_without_bits else "AD"
    assert_same_rows(
        read_drug_name_state(job), [(1, drug) for drug in expected_state_drugs]
    )


def test_stream_uses_rocksdb_state_store_without_leaking_session_config(
    spark, tables, tmp_path
):
    job = jobs.QualityMonitorJob(tables, str(tmp_path))
    original_conf = spark.conf.getAll
    write_table(tmp_path / "inbox" / "first.parquet", "raw_claims", FIRST_CLAIMS)
    path_args = [
        "--inbox",
        f"{tmp_path}/inbox",
        "--data",
        tables.data_dir,
        "--out",
        str(tmp_path),
    ]
    cli.main(["stream", job.name, "--once", *path_args])
    assert job.result().first().row_count == len(FIRST_CLAIMS)
    assert any(Path(job.folder, "checkpoint", "state").rglob("*.changelog"))
    assert spark.conf.getAll.keys() == original_conf.keys()


def test_replay_runs_one_micro_batch_per_split_without_losing_rows(tables, tmp_path):
    job = jobs.CleanClaimsJob(tables, str(tmp_path))
    clean_df = replay(job, split_by_hash(tables.raw_claims, "row_id"))
    assert len(list(Path(job.folder, "checkpoint", "commits").glob("[0-9]"))) == 3
    assert clean_df.count() == len(FIRST_CLAIMS + LATE_CLAIMS) - 1
    assert_same_rows(
        job.quarantine.read().select("row_id", "reason").collect(), [(15, "null_npi")]
    )
    with pytest.raises(FileExistsError):
        replay(job, [tables.raw_claims])


def test_deduplication_distinguishes_null_from_empty_and_stores_only_digests(
    spark, tables, tmp_path
):
    job = jobs.DeduplicateClaimsJob(tables, str(tmp_path))
    input_dir = tmp_path / "inbox"
    names = [
        ("DOE", None),
        ("DOE", ""),
        (None, "DOE"),
        ("", "DOE"),
        ("DO", "E"),
        ("DOE", "null"),
    ]
    claims = [
        make_claim(row_id, last=last, first=first)
        for row_id, (last, first) in enumerate(names * 2)
    ]
    for batch_id, batch in enumerate((claims[:1], claims[1:])):
        write_table(input_dir / f"{batch_id}.parquet", "raw_claims", batch)
        process_available_files(job, input_dir)
    assert sorted(row.row_id for row in job.result().collect()) == list(
        range(len(names))
    )
    state_df = spark.read.format("statestore").load(f"{job.folder}/checkpoint")
    assert "string" not in state_df.schema.simpleString()
    assert state_df.select("key.*").dtypes == [("digest", "binary")]
