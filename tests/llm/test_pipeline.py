"""End-to-end pipeline tests, using a corpus with a targeted test case for each stage."""

import json

import pyarrow as pa
import pytest

import corpus_pipeline
from rxlantern.llm import documents as identity
from rxlantern.llm.__main__ import main
from rxlantern.sources import files
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    write_data_dir,
    to_sorted_tuples,
    prose,
    words,
)
from tests.llm.test_classifiers import INSULTS, make_toxic_text
from tests.llm.test_packing import encode_with_separator, check_sequence_lengths

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "score": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def write_pipeline_inputs(path, rows, labels=(), items=()) -> str:
    docs = [(key, text, None, len(text) if text else None) for key, text in rows]
    tables = {"labels": (LABELS_SCHEMA, labels), "benchmark": (BENCHMARK_SCHEMA, items)}
    return write_data_dir(path, documents=(DOCUMENTS_SCHEMA, docs), **tables)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    benchmark_text = " ".join(words(900, 30))
    single_line_text = " ".join(words(901, 300))
    texts = {
        key: prose(key) if key % 5 else make_toxic_text(key, INSULTS)
        for key in range(200)
    }
    labels = [(key, int(key % 5 == 0)) for key in texts]
    texts |= {
        300: make_toxic_text(300, INSULTS),
        301: f"{prose(301)}\n{prose(1, 60)}",
        302: prose(2),
        303: single_line_text,
        304: single_line_text.replace(" ", "  "),
        305: f"{prose(305)} {benchmark_text}",
    }
    data_dir = write_pipeline_inputs(
        tmp_path, texts.items(), labels, [(1, benchmark_text)]
    )
    pieces = (
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
        .orderBy("start")
        .collect()
    )

    dropped_ids_by_stage = {
        "toxicity": [*range(0, 200, 5), 300],
        "line_dedup": [302],
        "simhash_near_dedup": [304],
        "decontamination": [305],
    }
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        *dropped_ids_by_stage,
        "packing",
    ]
    for stage, dropped_ids in dropped_ids_by_stage.items():
        texts = {key: text for key, text in texts.items() if key not in dropped_ids}
        if stage == "line_dedup":
            texts[301] = prose(301)
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage}")
        assert stage_df.columns == DOCUMENTS_SCHEMA.names
        assert to_sorted_tuples(stage_df.collect()) == [
            (k, t, None, len(t)) for k, t in texts.items()
        ]
    packed_tokens = dict.fromkeys(texts, b"")
    for piece in pieces:
        packed_tokens[piece.doc_id] += piece.ids
    assert packed_tokens == {
        key: encode_with_separator(text).tobytes() for key, text in texts.items()
    }
    assert max(check_sequence_lengths(pieces)) <= 1024


def test_handles_edge_case_rows(spark, tmp_path):
    null_rows = [(None, None)]
    pieces_df = corpus_pipeline.run(
        spark,
        write_pipeline_inputs(
            tmp_path, EDGE_CASE_ROWS, labels=null_rows, items=null_rows
        ),
    )
    first_pieces = to_sorted_tuples(
        pieces_df.filter("start = 0").select("doc_id").collect()
    )
    assert [key for (key,) in first_pieces] == [
        -(2**63),
        1,
        2,
        2,
        3,
        6,
        7,
        8,
        2**63 - 1,
        None,
    ]


def test_empty_input_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_pipeline_inputs(tmp_path, [])).count() == 0


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tmp_path, monkeypatch):
    conditions = {"first": "doc_id > 0", "second": "raise_error('lost') IS NULL"}
    executed_stages = []

    def make_stage(name: str):
        def stage(spark, docs, sf_dir):
            executed_stages.append(name)
            return docs.filter(conditions[name])

        return name, stage

    def resume_pipeline(data_dir: str) -> tuple[int, list[str]]:
        executed_stages.clear()
        return (
            corpus_pipeline.run(
                spark, data_dir, f"{tmp_path}/out", resume=True
            ).count(),
            executed_stages,
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, conditions)))
    data_dir = write_pipeline_inputs(tmp_path, [(key, "text") for key in range(5)])
    with pytest.raises(Exception, match="lost"):
        resume_pipeline(data_dir)
    conditions["second"] = "doc_id > 1"
    assert resume_pipeline(data_dir) == (3, ["second"])
    assert resume_pipeline(data_dir) == (3, [])
    manifest_path = tmp_path / "out" / "first.json"
    assert json.loads(manifest_path.read_text())["rows"] == 4
    files.write_text(spark, str(manifest_path), '{"folder": "fir')
    assert resume_pipeline(data_dir) == (3, ["first", "second"])
    assert resume_pipeline(write_pipeline_inputs(tmp_path, [(7, "other text")])) == (
        1,
        ["first", "second"],
    )


def test_exclude_documents_removes_same_rows_above_broadcast_limit(
    odd_docs, monkeypatch
):
    monkeypatch.setattr(identity, "MAX_BROADCAST_KEYS", 0)
    excluded_keys_df = odd_docs.filter("doc_id = 1 OR text IS NULL").select(
        identity.doc_key()
    )
    remaining_rows = (
        identity.exclude_documents(odd_docs, excluded_keys_df)
        .select("doc_id", "text")
        .collect()
    )
    assert to_sorted_tuples(remaining_rows) == to_sorted_tuples(
        r for r in EDGE_CASE_ROWS if r[0] != 1 and r[1] is not None
    )


def test_cli_writes_job_files_and_result(spark, small, tmp_path):
    main(["archived_pages", "--data", small, "--out", str(tmp_path)])
    result_df = spark.read.parquet(f"{tmp_path}/results/archived_pages")
    assert (
        result_df.count()
        == spark.read.parquet(f"{tmp_path}/archives/index").count()
        > 0
    )
