"""Tests for the toxicity and quality models: held-out accuracy, data leakage and edge cases."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rxlantern.llm import quality, queries, toxicity
from rxlantern.llm.labels import sample_labels
from rxlantern.llm.tables import read_labels
from rxlantern.runtime import create_local_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    prose,
    words,
)

# The insults, their misspellings and the junk text are synthetic test data.
INSULTS = ["blockwhump", "snargfitch", "dwizzlepox"]
MISSPELLED_INSULTS = ["blockwhumpp", "snargf1tch", "DWIZLEPOX"]


def make_toxic_text(seed: int, insults: list[str]) -> str:
    tokens = words(seed, 150)
    tokens[::40] = [insults[(seed + i) % len(insults)] for i in range(4)]
    return " ".join(tokens)


def make_junk_text(seed: int) -> str:
    tokens = words(seed, 120)
    return "$$ ".join(tokens).upper() if seed % 2 else " ".join(sorted(tokens[:6] * 20))


def make_noisy_text(seed: int) -> str:
    """Generate text in which ``seed % 10`` out of every ten words have a ``#`` appended."""
    return " ".join(
        w + "#" * (i % 10 < seed % 10) for i, w in enumerate(words(seed, 200))
    )


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def insult_model(spark) -> toxicity.ToxicityModel:
    rows = [
        (key, prose(key) if key % 5 else make_toxic_text(key, INSULTS))
        for key in range(100, 300)
    ]
    labels_df = labels(spark, [(key, int(key % 5 == 0)) for key, _ in rows])
    return toxicity.fit_toxicity(make_documents_df(spark, rows), labels_df)


@pytest.mark.parametrize(
    ("job", "column", "fold", "least_f1"),
    [
        (queries.toxicity_scores, "toxic", (5, 0), 0.92),
        (queries.quality_scores, "quality", (3, 1), 0.97),
    ],
)
def test_held_out_accuracy(spark, large, job, column, fold, least_f1):
    scored_pdf = job(spark, large).toPandas()
    assert len(scored_pdf) == pq.read_metadata(f"{large}/documents.parquet").num_rows
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.5)).all()
    )
    fold_ids = np.array(
        [zlib.crc32(str(key).encode()) % fold[0] for key in scored_pdf.doc_id]
    )
    assert (scored_pdf.held_out == (fold_ids == fold[1])).all()
    test_pdf = scored_pdf[scored_pdf.held_out].merge(
        read_labels(spark, large, column).toPandas()
    )
    for label in (0, 1):
        y_pred = test_pdf.predicted == label
        y_true = test_pdf.label == label
        assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) >= least_f1


@pytest.mark.parametrize("job", [queries.toxicity_scores, queries.quality_scores])
def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, small, tmp_path, job
):
    before_pdf = job(spark, small).orderBy("doc_id").toPandas()
    labels_pdf = pq.read_table(f"{small}/labels.parquet").to_pandas()
    is_held_out = labels_pdf.doc_id.isin(before_pdf.doc_id[before_pdf.held_out])
    labels_pdf.loc[is_held_out, ["toxic", "quality"]] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    pruned_docs = pq.read_table(
        f"{small}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(pruned_docs.sort_by("text"), tmp_path / "documents.parquet")
    after_pdf = job(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    assert after_pdf.score.tolist() == pytest.approx(before_pdf.score.tolist())


def test_sample_labels_deduplicates_drops_invalid_rows_and_limits_size(spark):
    dirty_rows = [(1, 0), (1, 1), (2, 0), (2, 0), (3, None), (None, 1), (4, 7)]
    assert to_sorted_tuples(sample_labels(labels(spark, dirty_rows), 10).collect()) == [
        (1, 1),
        (2, 0),
    ]
    assert (
        sample_labels(labels(spark, [(key, key % 2) for key in range(500)]), 20).count()
        == 20
    )


def test_toxicity_generalizes_to_unseen_misspellings_and_clean_text(insult_model):
    misspelled_texts = [
        make_toxic_text(key, [word]) for key, word in enumerate(MISSPELLED_INSULTS)
    ]
    assert insult_model.chances(pa.array(misspelled_texts)).min() > 0.5
    assert insult_model.chances(pa.array([prose(key) for key in range(50)])).max() < 0.5


def test_toxicity_scores_long_texts_fully_and_independently(insult_model):
    toxic_text = " ".join(INSULTS * 3000)
    texts = [f"{LONG_TEXT} {toxic_text}", "", LONG_TEXT, f"{toxic_text} {LONG_TEXT}"]
    batch_scores = insult_model.chances(pa.array(texts))
    assert (
        batch_scores[0] == pytest.approx(batch_scores[3])
        and batch_scores[0] > 0.5 > batch_scores[1:3].max()
    )
    assert batch_scores[2] == insult_model.chances(pa.array([LONG_TEXT]))[0]


def test_toxicity_model_save_load_round_trip(spark, insult_model, no_docs, tmp_path):
    texts = pa.array([make_toxic_text(1, MISSPELLED_INSULTS), prose(1), ""])
    path = f"{tmp_path}/model.json"
    for model in (insult_model, toxicity.fit_toxicity(no_docs, labels(spark, []))):
        model.save(spark, path)
        loaded_model = toxicity.ToxicityModel.load(spark, path)
        assert loaded_model.chances(texts).tolist() == model.chances(texts).tolist()


def test_toxicity_handles_edge_case_rows(spark, odd_docs, no_docs, insult_model):
    scored_rows = toxicity.score_toxicity(odd_docs, insult_model).collect()
    expected = to_sorted_tuples((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS)
    assert (
        to_sorted_tuples((row.doc_id, row.predicted) for row in scored_rows) == expected
    )
    assert len({row.score for row in scored_rows if row.doc_id in (3, 4, 5)}) == 1
    mixed_df = odd_docs.unionByName(
        make_documents_df(spark, [(None, make_toxic_text(1, INSULTS))]), True
    )
    filtered_df = toxicity.drop_toxic(mixed_df, insult_model)
    assert filtered_df.columns == odd_docs.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert toxicity.score_toxicity(no_docs, insult_model).count() == 0


@pytest.mark.parametrize("known", [[], [(1, 0), (3, 0), (8, 0), (77, 1), (None, 1)]])
def test_all_documents_pass_when_training_data_lacks_a_class(spark, odd_docs, known):
    model = toxicity.fit_toxicity(odd_docs, labels(spark, known))
    assert toxicity.drop_toxic(odd_docs, model).count() == len(EDGE_CASE_ROWS)
    scored_df = quality.score_quality(odd_docs, labels(spark, known))
    assert [row.predicted for row in scored_df.collect()] == [1] * len(EDGE_CASE_ROWS)


def test_bradley_terry_ranks_unseen_documents_by_noise_level(spark):
    features_df = quality.describe(
        make_documents_df(spark, [(key, make_noisy_text(key)) for key in range(110)])
    )
    pairs = [(key, key + 1) for key in range(100) if key % 10 < 9] + [
        (None, 1),
        (1, 999),
    ]
    preferences_df = create_local_df(spark, pairs, "winner long, loser long")
    model = quality.fit_bradley_terry(features_df, preferences_df)
    unseen_df = features_df.where("doc_id >= 100").orderBy(model.strength().desc())
    assert [row.doc_id for row in unseen_df.collect()] == list(range(100, 110))


def test_score_by_preferences_rejects_lowest_ranked_fraction(spark):
    docs_df = make_documents_df(
        spark, [(key, make_noisy_text(key)) for key in range(110)]
    )

    def get_rejected_ids(pairs: list[tuple]) -> list[int]:
        preferences_df = create_local_df(spark, pairs, "winner long, loser long")
        scored_df = quality.score_by_preferences(
            docs_df, preferences_df, reject_share=0.8
        )
        return sorted(row.doc_id for row in scored_df.collect() if not row.predicted)

    pairs = [(key, key + 1) for key in range(100) if key % 10 < 9]
    assert get_rejected_ids([*pairs, (9, 8), (5, 5)]) == [
        key for key in range(110) if key % 10 >= 2
    ]
    assert get_rejected_ids([(None, 1)]) == []


@pytest.mark.parametrize(
    ("share", "below"), [(0, 0), (0.2, 2), (0.5, 3), (0.8, 8), (1, 10)]
)
def test_strength_quantile_is_exact_and_does_not_split_ties(spark, share, below):
    strengths = [-3.0, -1.0, 0.0, 2.0, 2.0, 2.0, 2.0, 5.0, 5.5, 90.0]
    strengths_df = create_local_df(
        spark, [(value,) for value in strengths], "strength double"
    )
    threshold = quality.strength_quantile(strengths_df, share)
    assert sum(value < threshold for value in strengths) == below


def test_quality_handles_edge_case_rows(spark, odd_docs, no_docs):
    rows = [
        (key, prose(key, 20 + key) if key % 5 else make_junk_text(key))
        for key in range(100, 300)
    ]
    labels_df = labels(
        spark, [(key, int(key % 5 > 0)) for key, _ in rows[:150]] + [(1, 1), (2, 1)]
    )
    scored_df = quality.score_quality(
        odd_docs.unionByName(make_documents_df(spark, rows), True), labels_df
    )
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) + len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if row.doc_id in (3, 4, 5)}) == 1
    assert len({row.score for row in scored_rows if row.doc_id in (1, 9)}) == 1
    unseen_rows = [row for row in scored_rows if row.doc_id in range(250, 300)]
    assert all(row.predicted == (row.doc_id % 5 > 0) for row in unseen_rows)
    assert quality.score_quality(no_docs, labels_df).count() == 0


@pytest.mark.parametrize("bound", [{"max_documents": 50}, {"max_entries": 2000}])
def test_training_respects_size_limits_with_duplicate_doc_ids(
    spark, monkeypatch, bound
):
    monkeypatch.setattr(
        toxicity, "_train", lambda subwords, bags, targets, config: len(targets)
    )
    rows = [
        (key % 2, make_toxic_text(key, INSULTS) if key % 2 else prose(key))
        for key in range(400)
    ]
    labels_df = labels(spark, [(0, 0), (1, 1)])
    config = toxicity.TrainingConfig(**bound)
    assert (
        0
        < toxicity.fit_toxicity(make_documents_df(spark, rows), labels_df, config)
        < 80
    )
