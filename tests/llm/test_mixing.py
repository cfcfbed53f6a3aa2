"""Tests for source mixing: targets against a reference calculation, and sampling accuracy."""

import math
from collections import Counter

import pytest

from ebbwatch.llm.mixing import Mixture, mix, named_weights, compute_sample_counts
from ebbwatch.llm.queries import TRAINING_MIXTURE, mixed_sources, read_table
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def compute_redistributed_targets(source_sizes: Counter) -> dict:
    """Allocate 150% of the total by weights 3, 1, 2, redistributing any excess over 2x a source."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = 1.5 * source_sizes.total() - sum(targets.values())
        shares = {
            source: remaining_budget * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in weights if shares[source] > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_matches_mix_targets(docs_df, result_df) -> None:
    expected_rows = Counter()
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, text, source in collect_sorted_rows(
        docs_df, "doc_id", "text", "source"
    ):
        size = len((text or "").encode().split())
        expected_rows[doc_id, size, source] += 1
        source_sizes[source] += size
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_redistributed_targets(source_sizes)
    actual_rows = result_df.collect()
    assert (
        Counter((row.doc_id, row.size, row.source) for row in actual_rows)
        == expected_rows
    )
    for row in actual_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        rate = row.target / row.source_size if row.source_size else 0
        assert math.floor(rate) <= row.copies <= math.ceil(rate) <= 2
        assert row.taken == row.copies * row.size
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in source_sizes
    )


def test_corpus_sample_is_within_tolerance_of_targets(spark, corpus_dir):
    assert_matches_mix_targets(
        read_table(spark, corpus_dir, "documents"), mixed_sources(spark, corpus_dir)
    )


def test_handles_edge_cases_and_preserves_columns(spark):
    # Synthetic source names that sort differently by code point than by UTF-16 code unit.
    sources = ["😀", "Ｚ", "Web", "web", None]
    rows = [
        (100 + n, generate_text(n, words=900), "en", sources[n % 5]) for n in range(100)
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS + rows)
    )
    counts_df = compute_sample_counts(docs_df, TRAINING_MIXTURE)
    mixed_df = mix(docs_df, TRAINING_MIXTURE)
    assert_matches_mix_targets(docs_df, counts_df)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (doc_id,)
        for doc_id, n in collect_sorted_rows(counts_df, "doc_id", "copies")
        for _ in range(n)
    ]
    assert collect_sorted_rows(mixed_df, "doc_id") == expected


def test_texts_are_shuffled_once(spark, corpus_dir, like_a_cluster):
    plan = get_physical_plan(
        mix(read_table(spark, corpus_dir, "documents"), TRAINING_MIXTURE)
    )
    assert plan.count("Exchange") == 2 and plan.index("Join") < plan.index("Exchange")


def test_handles_empty_input(spark):
    assert compute_sample_counts(
        create_documents_df(spark, []), TRAINING_MIXTURE
    ).isEmpty()


def test_sampling_equal_size_documents_is_exact_and_independent_of_partitioning(
    spark, settings
):
    sources = ["hot", "hot", None, "out"]
    docs_df = create_documents_df(
        spark, [(n, "a b c d", None, sources[n % 4]) for n in range(800)]
    )
    mixture = Mixture(named_weights({"hot": 1, None: 3}), volume=0.5)
    sampled_rows = collect_sorted_rows(mix(docs_df, mixture), "source", "doc_id")
    assert Counter(source for source, _ in sampled_rows) == {"hot": 100, None: 300}
    settings({"spark.sql.shuffle.partitions": "37"})
    assert (
        collect_sorted_rows(mix(docs_df.repartition(5), mixture), "source", "doc_id")
        == sampled_rows
    )
