"""Tests for token IDs and cached token counts, using the tokenizer libraries as a reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ebbwatch.llm.queries import document_token_counts, read_table
from ebbwatch.llm.token_counts import CountCache, count_tokens
from ebbwatch.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

# Synthetic inputs that normalizers and pre-tokenizers handle specially.
EDGE_CASE_STRINGS = [
    *" \n\x0b\x01\x85\xa0\N{COMBINING ACUTE ACCENT}'Σİ",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encode(vocabulary):
    return vocabulary.encoder()


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join)
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encode, library_ids, texts):
    encoded = encode([text.encode() for text in texts])
    assert [np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() for ids in encoded] == [
        *map(library_ids, texts)
    ]


def test_whitespace_sensitive_vocabularies_encode_full_text():
    text = "Two  spaces,\n\n and <|endoftext|>"
    byte_bpe_vocab, sentencepiece_vocab = map(
        Vocabulary.load, ["byte_bpe_50k.json", "piece_bpe_32k.model"]
    )
    tokenizer = Tokenizer.from_buffer(byte_bpe_vocab.content)
    expected = {
        byte_bpe_vocab: tokenizer.encode(text, add_special_tokens=False).ids,
        sentencepiece_vocab: SentencePieceProcessor(
            model_proto=sentencepiece_vocab.content
        ).encode(text),
    }
    for vocabulary, ids in expected.items():
        assert not vocabulary.ignores_spacing()
        assert (
            np.frombuffer(
                vocabulary.encoder()([text.encode()])[0], TOKEN_ID_DTYPE
            ).tolist()
            == ids
        )


def test_corpus_token_counts_match_reference_tokenizer(spark, corpus_dir, library_ids):
    texts = collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    counts = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in texts
    ]
    expected = [(*row, row[2] > 2048) for row in counts]
    assert collect_sorted_rows(document_token_counts(spark, corpus_dir)) == expected


def test_count_tokens_handles_edge_cases_and_empty_input(
    spark, tmp_path, vocabulary, library_ids
):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    cache = CountCache(spark, str(tmp_path))
    assert collect_sorted_rows(count_tokens(docs_df, vocabulary, cache)) == [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
    assert count_tokens(create_documents_df(spark, []), vocabulary, cache).isEmpty()


def test_only_distinct_cache_misses_are_encoded(spark, tmp_path, vocabulary):
    cache = CountCache(spark, str(tmp_path))
    docs_df = create_documents_df(
        spark, [(1, "one two"), (2, " one\n\ttwo "), (3, "three")]
    )
    assert collect_sorted_rows(count_tokens(docs_df, vocabulary, cache)) == [
        (1, 7, 2),
        (2, 10, 2),
        (3, 5, 1),
    ]
    assert cache.entries().count() == 2

    count_tokens(
        create_documents_df(spark, [(4, "three"), (5, "four")]), vocabulary, cache
    )
    assert cache.entries().count() == 3
    count_tokens(docs_df, Vocabulary.load("byte_bpe_50k.json"), cache)
    assert cache.entries().count() == 6


def test_cache_hits_come_only_from_committed_appends(spark, tmp_path, vocabulary):
    docs_df = create_documents_df(spark, [(1, "one two")])
    valid_cache = CountCache(spark, str(tmp_path / "honest"))
    count_tokens(docs_df, vocabulary, valid_cache)
    # Use a deliberately wrong count to distinguish cache hits from recomputed results.
    sentinel_df = valid_cache.entries().withColumn("n_tokens", lit(99).cast("long"))

    duplicated_cache = CountCache(spark, str(tmp_path / "twice"))
    duplicated_cache.append(sentinel_df.union(sentinel_df))
    assert collect_sorted_rows(count_tokens(docs_df, vocabulary, duplicated_cache)) == [
        (1, 7, 99)
    ]
    sentinel_df.write.parquet(str(tmp_path / "stopped" / "counts-unfinished"))
    uncommitted_cache = CountCache(spark, str(tmp_path / "stopped"))
    assert collect_sorted_rows(
        count_tokens(docs_df, vocabulary, uncommitted_cache)
    ) == [(1, 7, 2)]
