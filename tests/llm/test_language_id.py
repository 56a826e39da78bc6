import zlib
from base64 import b64encode

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import language_id, queries
from tests.llm.corpus import (
    documents,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = "the weather is fine with them"
GERMAN = "das wetter ist schön für sie"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en"),
        (GERMAN, "de"),
        ("unlabelled", None),
        (None, "fr"),
        ("42", "fr"),
    ]
    return language_id.train_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def test_held_out_accuracy(spark, larger_dir):
    labels = dict(read_sample_rows(larger_dir, "documents", "doc_id", "lang"))
    rows = queries.predicted_languages(spark, larger_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (n, GERMAN, "xx" if zlib.crc32(b"%d" % n) % 4 == 2 else None)
        for n in range(1, 20)
    ]
    docs = table(spark, [*rows, (0, ENGLISH, "en")], f"doc_id long, {LABELLED_SCHEMA}")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert set(
        collect_sorted_rows(queries.predicted_languages(spark, tmp_path), "lang_pred")
    ) == {("en",)}


def test_edge_case_rows(spark, model):
    mostly_german = f"{ENGLISH} " * 10_000 + f"{GERMAN} " * 40_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 _ ½ 🙂"),
        *[(4, "THE WEATHER")] * 2,
        (None, mostly_german),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    predictions = language_id.identify_language(docs, model)
    assert collect_sorted_rows(
        predictions.select("doc_id", "lang_pred", F.round("score", 2))
    ) == [
        (None, "de", 1),
        (1, "und", 0),
        (2, "und", 0),
        (3, "und", 0),
        *[(4, "en", 1)] * 2,
    ]
    assert set(collect_sorted_rows(predictions, "guess")) == {("own guess",)}
    english = language_id.filter_by_language(docs, model, ["en"])
    assert collect_sorted_rows(english) == collect_sorted_rows(
        docs.filter("doc_id = 4")
    )


def test_unknown_script_scores_languages_equally(model):
    assert [list(output) for output in model.predict(["漢"])][1] == pytest.approx(
        [0.5], abs=0.02
    )


def test_filter_drops_unknown_languages_and_keeps_all_samples(spark, larger_dir):
    samples = queries.read_table(spark, larger_dir, "documents")
    model = language_id.train_language_model(samples.filter("doc_id % 2 = 0"))
    unknown_texts = [
        "Сегодня хорошая погода.",
        "今天天气很好。",
        b64encode(bytes(range(256))).decode(),
    ]
    docs = samples.select("doc_id", "text").union(
        documents(spark, [(-1, t) for t in unknown_texts])
    )
    assert collect_sorted_rows(
        language_id.filter_by_language(docs, model), "doc_id"
    ) == collect_sorted_rows(samples, "doc_id")


def test_ties_are_broken_by_language_name(spark):
    tied_model = language_id.train_language_model(
        table(spark, [("a", "y"), ("a", "x")], LABELLED_SCHEMA)
    )
    assert [list(output) for output in tied_model.predict(["a"])[:2]] == [["x"], [0.5]]


def test_score_is_independent_of_adjacent_texts_and_window_boundaries(model):
    expected = model.predict(["ist the"])[1][0]
    for padding in range(2**16 - 14, 2**16 + 1):
        assert model.predict(["e" * padding, "ist the", "r"])[1][1] == pytest.approx(
            expected
        )


def test_empty_training_set_and_empty_input(spark, model):
    empty_model = language_id.train_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = documents(spark, [(1, ENGLISH)])
    assert collect_sorted_rows(language_id.identify_language(docs, empty_model)) == [
        (1, ENGLISH, "und", 0, 0)
    ]
    assert language_id.filter_by_language(docs, empty_model, ["en"]).isEmpty()
    with_numeric_doc = docs.union(documents(spark, [(2, "42")]))
    assert collect_sorted_rows(
        language_id.filter_by_language(with_numeric_doc, empty_model)
    ) == [(1, ENGLISH)]
    assert language_id.identify_language(documents(spark, []), model).isEmpty()


def test_training_rejects_too_many_languages(spark):
    rows = [("a", str(n)) for n in range(language_id.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="more than"):
        language_id.train_language_model(table(spark, rows, LABELLED_SCHEMA))
