"""Tests for I-Match lexicon selection and the sensitivity of fingerprints to text changes."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from ebbwatch.llm.fingerprints import (
    SUBSET_COUNTS,
    Lexicon,
    format_signatures,
    signature_similarity,
)
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.store import TableStore
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

BAND = (1.0, 4.5)
CORPUS = [
    (n, f"The {generate_text(n, words=150, vocabulary=3000)} only{n}")
    for n in range(200)
]


@pytest.fixture(scope="module")
def lexicon(spark) -> Lexicon:
    return Lexicon.fit(create_documents_df(spark, CORPUS), BAND)


def similarity_to_first(
    spark, lexicon: Lexicon, texts: list[str | None]
) -> list[float]:
    fingerprints_df = lexicon.fingerprints(create_documents_df(spark, enumerate(texts)))
    first_signatures = lit(
        fingerprints_df.filter("doc_id = 0").first().signatures
    ).cast("array<long>")
    return [
        row[1]
        for row in collect_sorted_rows(
            fingerprints_df.select(
                "doc_id", signature_similarity("signatures", first_signatures)
            )
        )
    ][1:]


def test_lexicon_contains_exactly_the_terms_in_idf_range(spark, lexicon):
    doc_freqs = Counter(
        term for _, text in CORPUS for term in set(text.lower().split())
    )
    terms_in_range = [
        (term,)
        for term, n in doc_freqs.items()
        if BAND[0] <= math.log(200 / n) <= BAND[1]
    ]
    expected_df = create_literal_df(spark, terms_in_range, "term string").select(
        xxhash64("term")
    )
    assert collect_sorted_rows(lexicon.terms) == collect_sorted_rows(expected_df)
    assert 0 < lexicon.size == len(terms_in_range) < len(doc_freqs)


def test_similarity_decreases_as_overlap_decreases(spark, lexicon):
    words = CORPUS[0][1].split()
    other_words = CORPUS[1][1].split()
    variants = [
        words,
        [word.upper() for word in [*reversed(words), "the,", "typoo", *words[:9]]],
        words[:-3] + other_words[:3],
        words[:120] + other_words[:30],
        other_words,
    ]
    same_score, near_score, partial_score, unrelated_score = similarity_to_first(
        spark, lexicon, [*map(" ".join, variants)]
    )
    assert 1 == same_score > near_score > partial_score > unrelated_score == 0
    assert near_score > 0.5


def test_texts_without_lexicon_terms_match_only_duplicates(spark, lexicon):
    assert similarity_to_first(spark, lexicon, [None, "", "the", "?"]) == [1, 0, 0]


def test_duplicates_do_not_change_lexicon(spark, lexicon):
    duplicates = [(200 + n, CORPUS[0][1]) for n in range(100)]
    lexicon_with_duplicates = Lexicon.fit(
        create_documents_df(spark, CORPUS + duplicates), BAND
    )
    assert collect_sorted_rows(lexicon_with_duplicates.terms) == collect_sorted_rows(
        lexicon.terms
    )


@pytest.mark.parametrize("near_copies", [5, 50, 100])
def test_near_duplicates_match_when_cluster_is_a_third_of_corpus(spark, near_copies):
    words = f"The {generate_text(1000, words=150)}".split()
    other_words = ["The", *(word for word in CORPUS[1][1].split() if word not in words)]
    cluster = [
        [*words[:n], generate_text(n, words=1), *words[n + 1 :]]
        for n in range(near_copies)
    ]
    cluster += [words] * (100 - near_copies)
    lexicon = Lexicon.fit(
        create_documents_df(spark, [*CORPUS, *enumerate(map(" ".join, cluster), 200)])
    )

    variants = [
        words,
        words[1:],
        cluster[3],
        words[:75] + other_words[:75],
        other_words,
    ]
    same_score, near_score, half_score, unrelated_score = similarity_to_first(
        spark, lexicon, [*map(" ".join, variants)]
    )
    assert 1 == same_score > near_score > half_score > unrelated_score == 0
    assert near_score > 0.5


def test_texts_with_few_lexicon_terms_fall_back_to_other_terms(spark, lexicon):
    unseen_words = [f"unseen{n}" for n in range(200)]
    known_words = CORPUS[0][1].split()[1:]
    # Consecutive texts differ by one word, going from no lexicon terms to mostly lexicon terms.
    variants = [known_words[:n] + unseen_words[n:100] for n in range(80)]
    docs_df = create_documents_df(
        spark, enumerate(map(" ".join, [unseen_words[100:], *variants]))
    )
    fingerprints_df = lexicon.fingerprints(docs_df)
    pairs_df = fingerprints_df.join(
        fingerprints_df.selectExpr("doc_id - 1 AS doc_id", "signatures AS next"),
        "doc_id",
    )
    scores = collect_sorted_rows(
        pairs_df.select("doc_id", signature_similarity("signatures", "next"))
    )
    unrelated_score, *near_scores = [score for _, score in scores]
    assert unrelated_score == 0
    assert min(near_scores) > 0.4


def test_handles_edge_cases_and_empty_input(spark, lexicon):
    fingerprints_df = lexicon.fingerprints(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    )
    rows = collect_sorted_rows(
        fingerprints_df.select("doc_id", format_signatures("signatures"))
    )
    assert [doc_id for doc_id, _ in rows] == [None, -(2**63), 1, 2, 3, 4, 5]
    assert all(text.count(":") == sum(SUBSET_COUNTS.values()) for _, text in rows)
    assert "Python" not in get_physical_plan(fingerprints_df)
    empty_df = create_documents_df(spark, [])
    assert Lexicon.fit(empty_df).fingerprints(empty_df).isEmpty()


def test_lexicon_too_large_to_broadcast_gives_same_fingerprints(
    spark, lexicon, like_a_cluster
):
    docs_df = create_documents_df(spark, CORPUS[:20])
    shuffle_join_df = Lexicon(lexicon.terms, size=10**9).fingerprints(docs_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert sorted(shuffle_join_df.collect()) == sorted(
        lexicon.fingerprints(docs_df).collect()
    )


def test_lexicon_save_load_round_trip_preserves_fingerprints(spark, lexicon, tmp_path):
    store = TableStore(spark, str(tmp_path))
    docs_df = create_documents_df(spark, CORPUS[:5])
    lexicon.save(store)
    loaded = Lexicon.load(store)
    assert loaded.size == lexicon.size
    before, after = (
        sorted(lex.fingerprints(docs_df).collect()) for lex in (lexicon, loaded)
    )
    assert after == before
