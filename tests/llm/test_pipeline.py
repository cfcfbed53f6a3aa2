"""Integration tests for the corpus pipeline, where each stage reads the previous stage's output."""

from collections import Counter
from pathlib import Path

import corpus_pipeline
from ebbwatch.llm.queries import read_table
from ebbwatch.runtime import ensure_checkpoint_dir
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import brute_force_near_duplicates
from tests.support import collect_sorted_rows


def run_stages(spark, df, scratch) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        df = scratch.store(stage(spark, df, ""))
        results.append(df)
    return results


def test_stage_outputs_propagate_downstream(spark, corpus_dir, scratch):
    docs_df = read_table(spark, corpus_dir, "documents")
    filtered_df, deduplicated_df, mixed_df, packed_df = run_stages(
        spark, docs_df, scratch
    )
    assert (
        filtered_df.dtypes
        == deduplicated_df.dtypes
        == mixed_df.dtypes
        == docs_df.dtypes
    )
    assert filtered_df.count() >= 0.99 * docs_df.count()
    groups = brute_force_near_duplicates(
        collect_sorted_rows(filtered_df, "doc_id", "text")
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id, _, _, is_canonical in groups if is_canonical
    ]
    assert set(collect_sorted_rows(mixed_df)) < set(
        collect_sorted_rows(deduplicated_df)
    )
    assert set(Counter(collect_sorted_rows(mixed_df)).values()) == {1, 2}
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")

    scratch_dirs_before = set(Path(ensure_checkpoint_dir(spark)).glob("*-scratch-*"))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_rows(packed_df)
    assert (
        set(Path(ensure_checkpoint_dir(spark)).glob("*-scratch-*"))
        == scratch_dirs_before
    )


def test_handles_edge_cases(spark, scratch):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    filtered_df, deduplicated_df, mixed_df, packed_df = run_stages(
        spark, docs_df, scratch
    )
    assert (
        filtered_df.columns
        == deduplicated_df.columns
        == mixed_df.columns
        == docs_df.columns
    )
    assert [row[0] for row in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        -(2**63),
        4,
        5,
        5,
    ]
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        4,
        5,
    ]
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(mixed_df, "doc_id")


def test_handles_empty_input(spark, scratch):
    assert all(
        result_df.isEmpty()
        for result_df in run_stages(spark, create_documents_df(spark, []), scratch)
    )
