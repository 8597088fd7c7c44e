"""Tests for schemas, sinks, versioned tables and the shared scratch directory."""

import csv
from io import StringIO
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error, spark_partition_id

from rxlantern import runtime
from rxlantern.plans import intake, steps
from rxlantern.runtime import create_local_df
from rxlantern.sources.claim_files import parse_claim_lines
from rxlantern.sources.extracts import import_extract
from rxlantern.sources.key_filter import KeyFilter
from rxlantern.sources.schemas import SOURCE_COLUMNS, SchemaError
from rxlantern.sources.sinks import read_csv, write_csv
from rxlantern.sources.tables import InputTables
from rxlantern.sources.versioned import AppendTable, KeyedTable
from tests.building import make_claim, write_data_dir
from tests.comparing import assert_same_rows

KEY_VALUE_SCHEMA = "key int, value string"


def test_schema_error_lists_all_invalid_columns(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [make_claim(1)])
    raw_table = pq.read_table(f"{data_dir}/raw_claims.parquet").drop_columns(
        ["npi", "year"]
    )
    pq.write_table(
        raw_table.append_column("npi", pa.array([1.0])),
        f"{data_dir}/raw_claims.parquet",
    )
    with pytest.raises(
        SchemaError, match="npi is double, expected bigint.*year .int. is missing"
    ):
        steps.read_raw_claims(spark, data_dir)


def test_lookup_table_with_missing_columns_is_rejected(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, [make_claim(1)])
    pq.write_table(pa.table({"state": ["CA"]}), f"{data_dir}/state_territories.parquet")
    with pytest.raises(SchemaError, match="state_territories"):
        steps.assign_territory(spark, data_dir)


def test_lookup_table_with_duplicate_key_is_rejected(spark, tmp_path):
    duplicates = [
        {"state": "CA", "territory": "West"},
        {"state": "CA", "territory": "Pacific"},
    ]
    with pytest.raises(SchemaError, match="CA"):
        steps.assign_territory(
            spark,
            write_data_dir(tmp_path, [make_claim(1)], state_territories=duplicates),
        )


def test_landing_writes_exact_copy_and_overwrites_on_rerun(spark, awkward, tmp_path):
    for _ in range(2):
        intake.land_raw_claims(spark, awkward, str(tmp_path))
    landed_df = spark.read.parquet(f"{tmp_path}/raw")
    raw_df = InputTables(spark, awkward).raw_claims
    assert landed_df.dtypes == raw_df.dtypes
    assert_same_rows(landed_df.collect(), raw_df.collect())


def test_csv_preserves_text_and_avoids_scientific_notation(spark, tmp_path):
    texts = [
        "a,b",
        'say "hi"',
        " padded\t",
        "l1\nl2",
        "l1\r\nl2",
        "cr\ronly",
        "back\\",
        "#é",
        '"',
    ]
    rows = [(text, 998_393_460.0) for text in texts] + [("", 0.0001), (None, None)]
    df = create_local_df(spark, rows, "text string, number double").coalesce(1)
    for _ in range(2):
        write_csv(df, str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    with file.open(encoding="utf-8", newline="") as lines:
        header, *written_rows = csv.reader(lines)
    assert header == ["text", "number"]
    assert written_rows == [[text, "998393460.0"] for text in texts] + [
        ["", "0.0001"],
        ["", ""],
    ]
    assert file.read_bytes().endswith(b"\n,0.0001\n,\n")
    round_trip_rows = read_csv(spark, str(tmp_path), df.schema).collect()
    assert [row.text for row in round_trip_rows] == [*texts, None, None]


def test_large_partition_is_split_into_csv_files_for_parallel_reads(spark, tmp_path):
    df = spark.range(600_000, numPartitions=1)
    write_csv(df, str(tmp_path))
    parts = [pd.read_csv(file) for file in sorted(tmp_path.glob("*.csv"))]
    assert [len(part) for part in parts] == [250_000, 250_000, 100_000]
    assert pd.concat(parts).id.tolist() == list(range(600_000))
    partition_counts_df = (
        read_csv(spark, str(tmp_path), df.schema).groupBy(spark_partition_id()).count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert len(counts) > 1
    assert sum(counts) == 600_000


def test_csv_respects_session_max_records_per_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "4")
    write_csv(session.range(10, numPartitions=1), str(tmp_path))
    assert [len(pd.read_csv(file)) for file in sorted(tmp_path.glob("*.csv"))] == [
        4,
        4,
        2,
    ]


def test_parsing_writes_valid_lines_and_quarantines_malformed_lines(
    spark, awkward, tmp_path
):
    parsed_df = intake.parse_claim_files(spark, awkward, str(tmp_path)).toPandas()
    valid_df = pd.read_parquet(tmp_path / "claim_lines/status=ok")
    malformed_df = pd.read_parquet(tmp_path / "unreadable_lines")
    assert set(valid_df.line_id) == set(parsed_df.line_id[parsed_df.status == "ok"])
    assert set(malformed_df.line_id) == set(
        parsed_df.line_id[parsed_df.status.str.startswith("bad")]
    )
    assert list(malformed_df.columns) == ["line_id", "file_name", "line_text", "status"]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.text('a", \n\\é', max_size=4)] * 3, st.booleans()), min_size=40
    )
)
def test_parser_round_trips_python_csv_writer_output(spark, records):
    lines = []
    for last_name, first_name, flag, quote_all in records:
        buffer = StringIO()
        writer = csv.writer(
            buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        )
        writer.writerow([1, last_name, first_name, *[""] * 5, 2022, *[""] * 5, flag])
        lines.append((buffer.getvalue().removesuffix("\r\n"),))
    parsed_df = parse_claim_lines(create_local_df(spark, lines, "line_text string"))
    actual = parsed_df.select(
        "status", *(SOURCE_COLUMNS[index] for index in (1, 2, 14))
    ).collect()
    assert actual == [
        ("ok", *(text or None for text in record[:3])) for record in records
    ]


def test_long_lines_are_parsed_without_truncation(spark):
    name = 'x,"' * 100_000
    quoted = '"' + name.replace('"', '""') + '"'
    lines = [(f"1,{quoted},,,,,,,2022,,,,,,",), (quoted[:-1],), ('"a",' * 100_000,)]
    parsed_df = parse_claim_lines(create_local_df(spark, lines, "line_text string"))
    valid_row, unclosed_quote_row, extra_fields_row = parsed_df.collect()
    assert valid_row.nppes_provider_last_org_name == name
    assert unclosed_quote_row.status == extra_fields_row.status == "bad_shape"


def test_import_extract_preserves_row_order(spark, tmp_path):
    rows = [
        make_claim(0, None),
        make_claim(0, 7, last="FIRST"),
        make_claim(0, 7, last="SECOND", state="TX"),
    ]
    extract_df = pd.DataFrame(rows).drop(columns=["row_id", "reported_at"])
    (tmp_path / "extract").mkdir()
    extract_df[2:].to_parquet(tmp_path / "extract/b.parquet", index=False)
    extract_df[:2].to_parquet(tmp_path / "extract/a.parquet", index=False)
    import_extract(spark, f"{tmp_path}/extract", f"{tmp_path}/data")
    (profile,) = steps.prescriber_profiles(spark, f"{tmp_path}/data").collect()
    assert profile[:6] == (7, "FIRST", "JO", "CA", "West", "Nurse Practitioner")


def test_keyed_table_upserts_match_dict_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_folders=3)
    expected = {}
    batches = [{1: "a", 2: "b"}, {1: None, 3: "c"}, {1: "d"}, {2: "e"}, {3: None}]
    for version, batch in enumerate(batches):
        previous = expected
        table.upsert(
            create_local_df(spark, batch.items(), KEY_VALUE_SCHEMA),
            version,
            delete_if="value IS NULL",
        )
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_rows(table.read().collect(), expected.items())
        assert_same_rows(table.read(before=version).collect(), previous.items())
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_small_batches_are_compacted_without_rewriting_large_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_folders=3)
    table.replace(
        spark.range(20_000).selectExpr("int(id) AS key", "md5(string(id)) AS value"), 0
    )
    for version, row in enumerate(
        [(1, None), (2, "a"), (2, "b"), (-1, "c"), (3, None)], start=1
    ):
        table.upsert(
            create_local_df(spark, [row], KEY_VALUE_SCHEMA),
            version,
            delete_if="value IS NULL",
        )
    key_filter = KeyFilter(
        create_local_df(spark, [(-1,), (1,), (2,), (3,), (None,)], "key int"), "key"
    )
    assert_same_rows(table.read(among=key_filter).collect(), [(-1, "c"), (2, "b")])
    assert table.read().count() == 19_999 and table.read(before=2).count() == 19_999
    assert len(list(tmp_path.glob("*-snapshot"))) == 1
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_append_table_compaction_limits_directories_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, 3)
    rows = [(key, "a") for key in range(7)]
    for version, row in enumerate(rows):
        table.append(
            create_local_df(spark, [row], KEY_VALUE_SCHEMA),
            version,
            note={"last": version},
        )
    assert_same_rows(table.read().collect(), rows)
    assert_same_rows(table.read(before=4).collect(), rows[:4])
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) < 3
    assert table.note() == {"last": 6}


@pytest.mark.parametrize(
    ("last_rule", "complaint"),
    [(("S7", "West"), "several rows for 'S7'"), (("CA", None), "nulls")],
)
def test_invalid_last_row_in_large_lookup_table_is_rejected(
    spark, tmp_path, last_rule, complaint
):
    rules = [
        *((f"S{n}", "West") for n in range(runtime.MAX_LOOKUP_ROWS + 5)),
        last_rule,
    ]
    territories = [
        {"state": state, "territory": territory} for state, territory in rules
    ]
    with pytest.raises(SchemaError, match=complaint):
        steps.assign_territory(
            spark, write_data_dir(tmp_path, state_territories=territories)
        )


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    first_df, second_df = (
        create_local_df(spark, [row], KEY_VALUE_SCHEMA) for row in [(1, "a"), (2, "b")]
    )
    assert table.append(first_df, 0) and not table.append(second_df, 0)
    with pytest.raises(PySparkException):
        table.append(
            second_df.withColumn("value", raise_error("lost").cast("string")), 1
        )
    second_df.write.mode("overwrite").parquet(f"{tmp_path}/0000000001-rows")
    assert_same_rows(table.read().collect(), [(1, "a")])
    assert table.append(second_df, 1)
    assert_same_rows(table.read().collect(), [(1, "a"), (2, "b")])


def test_output_dir_defaults_to_unique_path_under_scratch_root(spark):
    root = runtime.get_scratch_root(spark)
    assert Path(runtime.resolve_output_dir(spark, None)).parent == Path(root)
    assert runtime.resolve_output_dir(spark, None) != runtime.resolve_output_dir(
        spark, None
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
