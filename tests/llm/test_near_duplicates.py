"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from ebbwatch.llm.components import connected_components
from ebbwatch.llm.minhash import MinHash
from ebbwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from ebbwatch.llm.queries import near_duplicates, read_table
from ebbwatch.llm.remaining_links import find_remaining_edges
from ebbwatch.runtime import create_literal_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_similar_pairs(shingle_sets: dict[int, set]) -> list[tuple[int, int]]:
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2)
        if a and 4 * min(len(a), len(b)) >= 3 * max(len(a), len(b))
        if 7 * len(a & b) >= 3 * (len(a) + len(b))
    ]


def brute_force_near_duplicates(documents: list[tuple]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in documents:
        words = text.encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    component_ids = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets)
    )
    return sorted(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def apply_random_edits(text: str, seed: int, edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_corpus_groups_match_brute_force(spark, corpus_dir):
    documents = collect_sorted_rows(
        read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        near_duplicates(spark, corpus_dir)
    ) == brute_force_near_duplicates(documents)


def test_handles_chains_dense_clusters_shared_passages_and_threshold_boundary(
    spark, like_a_cluster
):
    chain_words = generate_text(1, 500).split()
    shared_passage = generate_text(2, 80)
    boundary_words = generate_text(3, 44).split()
    texts = [
        *[" ".join(chain_words[start : start + 100]) for start in range(0, 400, 10)],
        *[
            apply_random_edits(generate_text(4, 120), seed, edits=1 + seed % 5)
            for seed in range(120)
        ],
        *[
            f"{shared_passage} {generate_text(seed // 2, 10 + seed % 30)}"
            for seed in range(100, 200)
        ],
        *[" ".join(boundary_words[:num_words]) for num_words in (44, 34, 26)],
        *["Few Words", "few\n words", "words few", "É", "é"],
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows)


def test_handles_edge_cases(spark, like_a_cluster):
    duplicates = [
        (8, generate_text(5).upper()),
        (9, generate_text(6)),
        (10, "one text"),
        (10, "and another"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS + duplicates)
    )
    assert collect_sorted_rows(find_near_duplicate_groups(docs_df)) == [
        (None, 56, None, True),
        (-(2**63), 39_996, -(2**63), True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 3, 4, True),
        (5, 56, 5, True),
        (8, 56, 5, False),
        (9, 56, 9, True),
        (10, 1, 10, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        deduplicated_df.columns == docs_df.columns
        and get_physical_plan(deduplicated_df).count("Exchange") == 2
    )
    assert [row[0] for row in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        9,
        10,
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_false_negative_rate_at_threshold_is_negligible():
    assert MinHash().miss_probability(0.75) < 5e-6


def test_exact_search_completes_components_across_small_blocks(spark, scratch):
    rng = random.Random(1)
    shingle_sets = {
        node: set(rng.sample(range(22), rng.randint(9, 14))) for node in range(150)
    }
    edges = find_similar_pairs(shingle_sets)
    partial_components = find_connected_components(shingle_sets, edges[::4])
    rows = [
        (node, sorted(shingles), partial_components[node])
        for node, shingles in shingle_sets.items()
    ]
    nodes_df = create_literal_df(
        spark, rows, "node long, shingles array<long>, component long"
    )
    remaining_edges = collect_sorted_rows(
        find_remaining_edges(nodes_df, MinHash(), scratch, block_size=200)
    )
    assert find_connected_components(
        shingle_sets, [*partial_components.items(), *remaining_edges]
    ) == find_connected_components(shingle_sets, edges)
    assert partial_components != find_connected_components(shingle_sets, edges)


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_of_long_chain_and_large_star(
    spark, scratch, links_per_task
):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(9999, leaf) for leaf in range(1000, 1300)],
        (7, 7),
    ]
    edges_df = create_literal_df(spark, edges, "one long, other long")
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = sorted(
        (node, component_id)
        for node, component_id in component_ids.items()
        if node != component_id
    )
    assert (
        collect_sorted_rows(connected_components(edges_df, scratch, links_per_task))
        == expected
    )
