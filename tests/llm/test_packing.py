"""Tests for sequence packing: each token is packed once, without gaps, into few sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbwatch.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from ebbwatch.llm.packing_plan import plan_sequences
from ebbwatch.llm.queries import packed_documents, build_packing_manifest, read_table
from ebbwatch.llm.tokenizing import TOKEN_ID_DTYPE
from ebbwatch.runtime import create_literal_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def validate_and_count_sequences(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Check (sequence, offset, length) rows for gaps, overlaps and overflow; count sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(total <= capacity for total in sequence_lengths.values())
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def plan_placements(
    histogram: dict[int, int], capacity: int, large_threshold: int, num_groups: int
) -> list:
    placements = []
    for entry in plan_sequences(histogram, capacity, large_threshold, num_groups):
        for index in range(entry.end_rank - entry.first_rank):
            offset = entry.first_offset + index % entry.copies * entry.length
            placements.append(
                (entry.first_sequence + index // entry.copies, offset, entry.length)
            )
    return placements


def expected_pieces(documents: list[tuple], library_ids) -> Counter:
    chunks = Counter()
    for doc_id, text in documents:
        ids = np.array([*library_ids(text), 1], TOKEN_ID_DTYPE)
        for chunk_index, start in enumerate(range(0, len(ids), 4096)):
            chunk_ids = ids[start : start + 4096]
            chunks[
                doc_id,
                chunk_index,
                start,
                len(chunk_ids),
                zlib.crc32(chunk_ids.tobytes()),
            ] += 1
    return chunks


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(5, 30),
    st.integers(1, 20),
)
def test_plan_places_every_chunk(histogram, large_threshold, num_groups):
    placements = plan_placements(histogram, 60, large_threshold, num_groups)
    validate_and_count_sequences(placements, 60)
    assert Counter(length for _, _, length in placements) == histogram


def test_bin_configurations_outperform_best_fit_decreasing():
    # Classic worst case for best-fit decreasing, which uses 11/9 of the optimal sequence count.
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert (
        validate_and_count_sequences(plan_placements(histogram, 1000, 1000, 5), 1000)
        == 1100
    )
    assert (
        validate_and_count_sequences(plan_placements(histogram, 1000, 200, 5), 1000)
        == 900
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 4097)}
    plan = plan_sequences(histogram, 4096, 1365, 128)
    last_entry = plan[-1]
    num_sequences = (
        last_entry.first_sequence
        + (last_entry.end_rank - last_entry.first_rank) // last_entry.copies
    )
    assert len(plan) < 50_000
    assert sum(entry.end_rank - entry.first_rank for entry in plan) == sum(
        histogram.values()
    )
    assert (
        num_sequences
        < 1.001 * sum(length * n for length, n in histogram.items()) / 4096
    )


def test_corpus_packs_into_minimum_number_of_sequences(spark, corpus_dir, library_ids):
    packed = packed_documents(spark, corpus_dir).toArrow()
    documents = collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    assert Counter(collect_sorted_rows(packed, *PIECE_COLUMNS)) == expected_pieces(
        documents, library_ids
    )
    min_sequences = math.ceil(sum(packed["length"].to_pylist()) / 4096)
    assert (
        validate_and_count_sequences(
            collect_sorted_rows(packed, "sequence_id", "offset", "length"), 4096
        )
        == min_sequences
    )


def test_handles_edge_cases_and_empty_input(spark, library_ids):
    packed = build_packing_manifest(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    ).toArrow()
    expected = expected_pieces([row[:2] for row in EDGE_CASE_DOCUMENTS], library_ids)
    assert Counter(collect_sorted_rows(packed, *PIECE_COLUMNS)) == expected
    validate_and_count_sequences(
        collect_sorted_rows(packed, "sequence_id", "offset", "length"), 4096
    )
    assert build_packing_manifest(create_documents_df(spark, [])).isEmpty()


def test_documents_can_be_reconstructed_from_sequences(spark, vocabulary, library_ids):
    texts = {doc_id: generate_text(doc_id, words=doc_id) for doc_id in range(40)}
    chunks_df = tokenize_and_chunk(
        create_documents_df(spark, texts.items()), vocabulary, capacity=64
    )
    assert get_physical_plan(chunks_df).count("ArrowEvalPython") == 1
    chunks_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(pack_chunks(chunks_df, capacity=64)).collect():
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        for span in sequence.spans:
            chunks_by_doc[span.doc_id][span.piece] = ids[
                span.offset : span.offset + span.length
            ]
    for doc_id, text in texts.items():
        chunks = [ids for _, ids in sorted(chunks_by_doc[doc_id].items())]
        assert [token for ids in chunks for token in ids] == [*library_ids(text), 1]


def test_placements_are_independent_of_partitioning(spark, settings):
    rows = [(n, 0, 7 if n % 2 else n % 30 + 1, "mine", "old") for n in range(500)]
    schema = "doc_id long, piece int, length int, rank string, offset string"
    chunks_df = create_literal_df(spark, rows, schema)
    baseline = pack_chunks(chunks_df, capacity=30).toArrow()
    settings({"spark.sql.shuffle.partitions": "37"})
    assert collect_sorted_rows(
        pack_chunks(chunks_df.repartition(3), capacity=30)
    ) == collect_sorted_rows(baseline)
    assert set(baseline["rank"].to_pylist()) == {"mine"}
    validate_and_count_sequences(
        collect_sorted_rows(baseline, "sequence_id", "offset", "length"), 30
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    chunks_df = create_literal_df(
        spark, [(1, 0, 31), (2, 0, None)], "doc_id long, piece int, length int"
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_chunks(chunks_df, capacity=30)
