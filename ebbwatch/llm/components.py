"""Distributed connected components, computed without collecting the graph to the driver.

Each iteration contracts the edges within each partition, then rewires every edge to the parent of
its smaller endpoint. These are the small-star and large-star steps of Kiveris et al. (2014), with
union-find added to the first, so the iteration count is logarithmic in the length of a chain.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    size,
)

from ebbwatch.llm.scratch import Scratch

COMPONENT_SCHEMA = "node long, component long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, scratch: Scratch, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-root ``node`` with the smallest node id connected to it, its ``component``.

    ``edges_df`` has two integer columns, in either order. A node missing from the result is its
    own component.
    """
    endpoints = [col(name).cast("long") for name in edges_df.columns]
    edges_df = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("component")
    )
    edges_df = scratch.store(edges_df.filter("node != component"))

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(edges_per_task, batches):
            yield _contract_edges(
                table["node"].to_numpy(), table["component"].to_numpy()
            )

    num_edges = edges_df.count()
    while num_edges:
        # Contract map-side as well, so each node has at most a few edges per task in the shuffle.
        combined_df = edges_df.mapInArrow(contract_partition, COMPONENT_SCHEMA)
        shuffled_df = combined_df.repartition(
            -(-2 * num_edges // edges_per_task), "node"
        )
        by_node = shuffled_df.mapInArrow(contract_partition, COMPONENT_SCHEMA).groupBy(
            "node"
        )
        parents_df = scratch.store(
            by_node.agg(collect_set("component").alias("parents"))
        )
        edges_df = parents_df.select("node", explode("parents").alias("component"))
        if _has_converged(parents_df):
            break
        grandparents_df = parents_df.selectExpr(
            "node AS component", "array_min(parents) AS grandparent"
        )
        num_edges = edges_df.count()
        joined_df = edges_df.join(grandparents_df, "component", "left")
        edges_df = joined_df.select(
            "node", coalesce("grandparent", "component").alias("component")
        )
    return edges_df


def with_component(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a ``component`` column for each row's ``node``, defaulting to the node itself."""
    joined_df = nodes_df.join(components_df, "node", "left")
    return joined_df.withColumn("component", coalesce("component", "node"))


def _contract_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Use union-find to reduce edges to one per non-root node, pointing to its smallest root."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "component": nodes[root[is_non_root]]}
    )


def _rebatch(min_rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_rows`` rows; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _has_converged(parents_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    min_parents_df = parents_df.select(array_min("parents").alias("node")).distinct()
    return (
        parents_df.filter(size("parents") > 1).isEmpty()
        and min_parents_df.join(parents_df, "node", "left_semi").isEmpty()
    )
