"""Test the staged pipeline run on 17 synthetic claims whose results can be checked by hand."""

from pathlib import Path
from shutil import copytree

import pyarrow.parquet as pq
import pytest

from rxlantern import cli
from rxlantern.plans import stages
from rxlantern.plans.run import STAGE_INPUTS, RunSettings, TargetingRun
from rxlantern.sources.schemas import SchemaError
from rxlantern.sources.sinks import materialize_table
from rxlantern.sources.stages import StageNotReadyError
from tests.building import make_claim, write_data_dir, read_tables, write_table
from tests.comparing import assert_same_rows, read_csv_rows

GENERIC = {"drug": "Amlodipine", "kind": "generic"}
CLAIMS = [
    make_claim(1, None, country="XX"),
    make_claim(2, country="XX"),
    make_claim(3, country=None),
    make_claim(4, flag="#"),
    make_claim(5, claims=0),
    make_claim(6, cost=0),
    make_claim(7, cost=-5),
    make_claim(
        8, 1, specialty=" CARDIOLOGIST ", year=2021, claims=95, cost=1000, flag=None
    ),
    make_claim(9, 1, state="TX", claims=105, cost=2000, **GENERIC),
    make_claim(
        10,
        2,
        state="NY",
        specialty=None,
        drug="JARDIANCE",
        year=2019,
        claims=50,
        cost=9000,
    ),
    make_claim(
        11,
        3,
        state="PR",
        specialty="",
        drug=" Eliquis ",
        year=2018,
        claims=50,
        cost=8000,
    ),
    make_claim(
        12,
        4,
        state="IA",
        specialty="ob/gyn",
        year=2020,
        claims=105,
        cost=100,
        **GENERIC,
    ),
    make_claim(
        13, 4, state="IA", specialty="ob/gyn", year=2021, claims=95, cost=100, **GENERIC
    ),
    make_claim(14, 5, state="HI", specialty="PA", year=2019, claims=1, cost=10),
    make_claim(
        15, 5, state="HI", specialty="PA", year=2019, claims=15, cost=40, **GENERIC
    ),
    make_claim(16, 5, state="HI", specialty="PA", claims=16, cost=50, **GENERIC),
    make_claim(
        17,
        6,
        state="NM",
        specialty="Int. Medicine",
        year=2020,
        claims=10,
        cost=500,
        **GENERIC,
    ),
]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory) -> TargetingRun:
    base_dir = tmp_path_factory.mktemp("run")
    run = TargetingRun(
        spark, write_data_dir(base_dir / "data", CLAIMS), str(base_dir / "out")
    )
    run.build()
    return run


@pytest.fixture
def copy(spark, finished, tmp_path) -> TargetingRun:
    """Return a copy of the finished run whose output a test can safely modify."""
    out_dir = copytree(finished.stages.root, tmp_path / "out")
    return TargetingRun(spark, finished.data_dir, str(out_dir))


def get_file_mtimes(directory: str) -> dict[str, int]:
    return {file.name: file.stat().st_mtime_ns for file in Path(directory).iterdir()}


def test_final_table(finished):
    columns = "npi territory specialty frequency volume brand_sov rfm_score yoy_slope_pct trend"
    assert_same_rows(
        finished.read("final").select(*columns.split()).collect(),
        [
            (1, "West", "Cardiology", 200, 3000.0, 0.475, 3.6, 10.0, "Growing"),
            (
                2,
                "Northeast",
                "Endocrinology",
                50,
                9000.0,
                1.0,
                2.55,
                None,
                "Single Year",
            ),
            (3, "Other", "General Practice", 50, 8000.0, 1.0, 2.9, None, "Single Year"),
            (4, "Midwest", "Ob/Gyn", 200, 200.0, 0.0, 2.55, -10.0, "Declining"),
            (
                5,
                "Pacific",
                "Physician Assistant",
                32,
                100.0,
                0.0312,
                1.75,
                0.0,
                "Stable",
            ),
            (
                6,
                "Southwest",
                "Internal Medicine",
                10,
                500.0,
                0.0,
                1.65,
                None,
                "Single Year",
            ),
        ],
    )


def test_winback_table(finished):
    winback_df = finished.read("winback").select(
        "npi", "recovery_rate", "recoverable_volume"
    )
    assert_same_rows(winback_df.collect(), [(2, 0.23, 2070.0), (3, 0.126, 1008.0)])


def test_stage_metrics(finished):
    funnel = finished.findings("clean")["funnel"]
    assert [step["dropped"] for step in funnel] == [1, 2, 1, 1, 2]
    assert [step["remaining"] for step in funnel] == [16, 14, 13, 12, 10]
    assert finished.findings("clean")["unknown_specialty_rows"] == 0
    assert list(finished.findings("scored").values()) == [1, 4, 3.6, 0, False]
    assert (
        sum(
            s["prescribers"]
            for s in finished.findings("segmented")["segments"].values()
        )
        == 6
    )
    assert finished.findings("final")["trends"]["Single Year"] == 3
    assert finished.findings("final")["slope_null_exactly_for_single_year"]
    assert finished.findings("winback")["recoverable_volume"] == 3078


def test_exports_are_sorted_and_have_consistent_segments(finished):
    segments = {str(row.npi): row.segment for row in finished.read("final").collect()}
    for stage in ("ranked", "full", "annual"):
        assert {
            r["npi"]: r["segment"] for r in read_csv_rows(finished.stages.path(stage))
        } == segments
    ranked = read_csv_rows(finished.stages.path("ranked"))
    assert [row["npi"] for row in ranked] == list("123456")
    formatted = [
        ranked[1][column] for column in ("yoy_slope_pct", "volume", "brand_sov")
    ]
    assert formatted == ["", "9000.0", "100.0%"]
    states = read_csv_rows(f"{finished.stages.path('reports')}/top_states")
    assert [row["state"] for row in states] == ["NY", "PR", "CA", "NM", "IA", "HI"]


def test_summary_text(finished):
    text = " ".join(
        " ".join(row.value for row in finished.read("summary").collect()).split()
    )
    assert "Raw claim rows 17 Clean claim rows 10 Removed by cleaning 41.2%" in text
    assert "Candidates 2 Recoverable spend $3,078" in text


def test_resume_after_failure_ignores_partial_output(copy, finished, monkeypatch):
    def fail_after_partial_write(path):
        materialize_table(finished.read("segmented").limit(2), path)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(copy, "_build_segmented", fail_after_partial_write)
        copy.build_stage("segmented")
    with pytest.raises(StageNotReadyError):
        copy.build_stage("final")
    mtimes_before = get_file_mtimes(copy.stages.path("scored"))
    assert copy.build("final", resume=True) == ["clean", "scored", "series"]
    assert get_file_mtimes(copy.stages.path("scored")) == mtimes_before
    assert sorted(copy.read("final").collect()) == sorted(
        finished.read("final").collect()
    )


def test_resume_rebuilds_only_stage_with_missing_file(copy):
    assert copy.build(resume=True) == list(STAGE_INPUTS)
    next(Path(copy.stages.path("full")).glob("*.csv")).unlink()
    assert set(STAGE_INPUTS) - set(copy.build(resume=True)) == {"full"}


def test_resume_with_changed_settings_reuses_only_clean_stage(copy):
    copy.settings = RunSettings(as_of=2021)
    assert copy.build("scored", resume=True) == ["clean"]
    assert copy.read("scored").filter("npi = 4").first().r_score == 4


@pytest.mark.parametrize("table", ["raw_claims", "state_territories"])
def test_changed_input_invalidates_stage_output(spark, tmp_path, table):
    run = TargetingRun(spark, write_data_dir(tmp_path, CLAIMS), f"{tmp_path}/out")
    run.build("clean")
    write_table(tmp_path / f"{table}.parquet", table, read_tables(tmp_path)[table][:-1])
    assert run.build("clean", resume=True) == []


def test_invalid_schema_fails_before_writing_output(spark, tmp_path):
    raw_path = Path(write_data_dir(tmp_path, CLAIMS)) / "raw_claims.parquet"
    pq.write_table(pq.read_table(raw_path).drop_columns("year"), raw_path)
    with pytest.raises(SchemaError):
        stages.targeting_full_run(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_cli_commands(copy, capsys):
    dir_args = ["--data", copy.data_dir, "--out", copy.stages.root]
    cli.main(["run", "--only", "segmented", "--centres", "standard", *dir_args])
    assert copy.read("segmented").filter("npi = 1").first().cluster == 0
    cli.main(
        [
            "sql",
            "SELECT sum(volume) FROM hcp_master JOIN prescriptions USING (npi)",
            *dir_args,
        ]
    )
    cli.main(["job", "cleaning_funnel", *dir_args])
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert (
        "24200.0" in stdout
        and "suppressed" in stdout
        and "territory_call_plan" in stdout
    )
    with pytest.raises(SystemExit, match="build it first"):
        cli.main(
            ["run", "--only", "final", *dir_args[:3], f"{copy.stages.root}/elsewhere"]
        )


def test_published_tables_are_visible_to_other_sessions(spark, copy):
    spark.sql("CREATE DATABASE sales")
    copy.settings = RunSettings(database="sales")
    for _ in range(2):
        copy.publish()
    other_session = spark.newSession()
    assert [
        other_session.table(f"sales.{t}").count()
        for t in ("hcp_master", "prescriptions")
    ] == [6, 10]


def test_cli_job_options(spark, finished, tmp_path):
    job_args = [
        "job",
        "forecast_annual_claims",
        "--data",
        finished.data_dir,
        "--out",
        str(tmp_path),
    ]
    cli.main([*job_args, "--set", "cutoff=2020"])
    result = pq.read_table(tmp_path / "results" / "forecast_annual_claims")
    assert "forecast_2021" in result.column_names and sorted(
        result["npi"].to_pylist()
    ) == [4, 6]
    with pytest.raises(SystemExit, match="no option colour"):
        cli.main([*job_args, "--set", "colour=red"])


def test_stages_are_written_in_order(finished):
    expected_order = ["clean", "scored", "segmented", "winback", "final", "ranked"]
    mtimes = get_file_mtimes(f"{finished.stages.root}/_stages")
    assert (
        sorted(expected_order, key=lambda stage: mtimes[f"{stage}.json"])
        == expected_order
    )
