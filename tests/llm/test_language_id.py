"""Tests for language identification: held-out accuracy, n-gram backoff and edge cases."""

import math
import zlib

import pytest

from ebbwatch.llm.language_id import LanguageModel
from ebbwatch.llm.queries import document_languages, read_table
from ebbwatch.sources.store import TableStore
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

# Two synthetic languages. The first includes a loanword whose spelling resembles the second.
LABELLED_DOCUMENTS = [
    (1, "mama nana lala both zizzi", "aa"),
    (2, "zizi kiki tizzi both izzik", "ii"),
]


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    incomplete_rows = [(3, "mama mama", None), (4, None, "xx")]
    return LanguageModel.fit(
        with_conflicting_columns(
            create_documents_df(spark, LABELLED_DOCUMENTS + incomplete_rows)
        )
    )


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    labels = dict(
        collect_sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "lang"
        )
    )
    rows = document_languages(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_matches_words_before_backing_off_to_ngrams(spark, model):
    texts = ["ZIZZI!", "izziz", "lamana", "k", "both", "qqq"]
    rows = collect_sorted_rows(
        model.identify(create_documents_df(spark, enumerate(texts)))
    )
    assert [language for _, language, _ in rows] == ["aa", "ii", "aa", "ii", "aa", "aa"]
    assert [score for _, _, score in rows[-2:]] == [0.5, 0.5]
    assert model.gains[0]["mama"] == ((0, pytest.approx(math.log(0.2 / 1e-6))),)


def test_scores_full_text_without_truncation(spark, model):
    docs_df = create_documents_df(spark, [(1, "mama " * 20_000 + "kiki " * 21_000)])
    assert model.identify(docs_df).first().lang_pred == "ii"


def test_handles_edge_cases_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, (6, "12 + \u0301 😀")])
    )
    rows = collect_sorted_rows(model.identify(docs_df))
    assert [row[:1] for row in rows] == collect_sorted_rows(docs_df, "doc_id")
    assert [row for row in rows if row[1] == "und"] == [
        (n, "und", 0.0) for n in (1, 2, 3, 6)
    ]
    assert model.identify(create_documents_df(spark, [])).isEmpty()


def test_filters_by_min_score_and_language(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(["mama", "kiki", "both", "42", None]))
    )
    filtered_df = model.keep_identified(docs_df, min_score=0.6)
    assert filtered_df.columns == docs_df.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(0,), (1,)]
    assert get_physical_plan(filtered_df).count("each_text") == 1
    assert collect_sorted_rows(
        model.keep_identified(docs_df, wanted=["ii"]), "doc_id"
    ) == [(1,)]


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = create_documents_df(spark, [(1, "words"), (2, "42"), (3, None)])
    empty_model = LanguageModel.fit(docs_df)
    assert (
        collect_sorted_rows(empty_model.identify(docs_df), "lang_pred")
        == [("und",)] * 3
    )
    assert collect_sorted_rows(empty_model.keep_identified(docs_df), "doc_id") == [(1,)]


def test_sample_size_and_model_size_are_bounded(spark):
    docs_df = create_documents_df(spark, [(n, "a" * n, "aa") for n in range(1, 60)])
    assert len(LanguageModel.fit(docs_df, texts_per_language=10).gains[0]) == 10
    assert sum(map(len, LanguageModel.fit(docs_df, max_entries=7).gains)) == 7


def test_duplicates_do_not_skew_training_sample(spark, model):
    skewed_df = create_documents_df(
        spark,
        LABELLED_DOCUMENTS + [(n, *LABELLED_DOCUMENTS[1][1:]) for n in range(3, 5000)],
    )
    assert LanguageModel.fit(skewed_df, texts_per_language=5) == model


def test_model_save_load_round_trip(spark, model, tmp_path):
    store = TableStore(spark, str(tmp_path))
    model_with_empty_language = LanguageModel((*model.languages, "zz"), model.gains)
    for original in (model, model_with_empty_language, LanguageModel((), [{}])):
        original.save(store)
        assert LanguageModel.load(store) == original
