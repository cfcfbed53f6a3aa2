"""Exact search for edges between components that comparison with bucket leaders did not find.

Oversized buckets have two causes, which are handled separately.

* Different documents share a passage. Prefix filtering (Bayardo et al., 2007; Xiao et al., 2008)
  separates them: similar sets must share one of their rarest shingles, and a common passage is not
  rare.
* A large group of near-duplicates has a few outliers. Only the outliers are compared, with each
  other and with the group, block by block. Each task returns a spanning forest, never all pairs.

The cost is quadratic only for texts that all share rare shingles but are not near-duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from ebbwatch.llm.components import COMPONENT_SCHEMA, connected_components
from ebbwatch.llm.minhash import MinHash
from ebbwatch.llm.scratch import Scratch

SHINGLES_PER_BLOCK = 400_000


def find_remaining_edges(
    sets_df: DataFrame,
    minhash: MinHash,
    scratch: Scratch,
    block_size: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return enough edges to connect all components that are linked by a pair of similar sets.

    ``sets_df`` has one row per ``node``, with its ``shingles`` and its current ``component``.
    """
    sets_df = scratch.store(sets_df.withColumn("size", F.size("shingles").cast("long")))
    candidates_df = scratch.store(
        _find_candidate_nodes(_compute_prefixes(sets_df, minhash, scratch), scratch)
    )
    if candidates_df.isEmpty():
        return candidates_df.select("node", "component")

    regions_df = connected_components(
        candidates_df.select("component", "contact"), scratch
    )
    members_df = (
        candidates_df.drop("contact")
        .distinct()
        .join(regions_df.toDF("component", "region"), "component", "left")
        .withColumn("region", coalesce("region", "component"))
    )

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, minhash)

    tiled_df = (
        _with_tiles(scratch.store(members_df), block_size, scratch)
        .join(sets_df.select("node", "shingles"), "node")
        .select("region", "component", "shingles", "block", inline("tiles"))
    )
    return scratch.store(
        tiled_df.groupBy("region", "low", "high").applyInArrow(
            find_edges, COMPONENT_SCHEMA
        )
    )


def _compute_prefixes(
    sets_df: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest shared with a similar set.

    The overlap is then limited to that shingle and the more frequent ones. A shingle is ``strong``
    if this bound meets the threshold for a set of equal size. The rarest shared shingle must be
    ``strong`` in the smaller set of a matching pair.
    """
    postings_df = sets_df.select(
        "node", "component", "size", explode("shingles").alias("shingle")
    )
    counts_df = scratch.store(
        postings_df.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "shingle")
    max_overlap = col("at_most").cast("long")
    size = col("size")
    return scratch.store(
        postings_df.join(counts_df, "shingle")
        .withColumn("at_most", row_number().over(frequency_window))
        .filter(minhash.links(max_overlap, size, max_overlap))
        .withColumn("strong", minhash.links(max_overlap, size, size))
        .drop("count", "at_most")
    )


def _find_candidate_nodes(prefixes_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return nodes with a shingle that may link components; ``contact`` is their minimum ID."""
    shingle_stats_df = prefixes_df.groupBy("shingle").agg(
        F.min("component").alias("contact"),
        ((F.min("component") != F.max("component")) & bool_or("strong")).alias("open"),
    )
    shared_shingles_df = scratch.store(shingle_stats_df.filter("open").drop("open"))
    return (
        prefixes_df.join(shared_shingles_df, "shingle")
        .drop("shingle", "strong")
        .distinct()
    )


def _with_tiles(members_df: DataFrame, block_size: int, scratch: Scratch) -> DataFrame:
    """Assign each node a ``block`` in its region and the block pairs (``tiles``) it belongs to.

    Outliers fill the first blocks. The region's largest component fills the rest, which need not
    be compared with each other. Fewer outliers are cheaper to replicate, so the largest component
    is then split into smaller blocks.
    """
    weights_df = members_df.groupBy("region", "component").agg(
        F.sum("size").alias("weight")
    )
    outlier_weight = F.sum("weight") - F.max("weight")
    main_block_size = greatest(
        least(outlier_weight, lit(block_size)), lit(block_size / 32)
    )
    regions_df = weights_df.groupBy("region").agg(
        max_by("component", "weight").alias("largest"),
        ceil(outlier_weight / block_size).alias("strays"),
        ceil(F.max("weight") / main_block_size).alias("others"),
    )
    node_hash = xxhash64("node")
    outlier_blocks = col("strays")
    main_blocks = col("others")
    is_outlier = col("component") != col("largest")
    block = when(is_outlier, pmod(node_hash, outlier_blocks)).otherwise(
        outlier_blocks + pmod(node_hash, main_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_outlier, outlier_blocks + main_blocks).otherwise(outlier_blocks) - 1,
    )

    def make_tile(other: Column) -> Column:
        return struct(
            least(block, other).alias("low"), greatest(block, other).alias("high")
        )

    return members_df.join(scratch.store(regions_df), "region").select(
        *members_df.columns,
        block.alias("block"),
        transform(paired_blocks, make_tile).alias("tiles"),
    )


def _find_edges_in_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare each set in the low block with all sets in the high block, merging on each match."""
    shingles = tile["shingles"].combine_chunks()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    unique_shingles, codes = np.unique(
        shingles.flatten().to_numpy(), return_inverse=True
    )
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    component_ids, component_idx = np.unique(
        tile["component"].to_numpy(), return_inverse=True
    )

    block = tile["block"].to_numpy()
    targets = np.flatnonzero(block == tile["high"][0].as_py())
    target_codes = codes[np.repeat(block == tile["high"][0].as_py(), sizes)]
    target_offsets = np.cumsum(sizes[targets]) - sizes[targets]

    root = np.arange(len(component_ids))
    probe_mask = np.zeros(len(unique_shingles), np.int32)
    for probe in np.flatnonzero(block == tile["low"][0].as_py()):
        if (root[component_idx[targets]] == root[component_idx[probe]]).all():
            continue
        probe_mask[sets[probe]] = 1
        overlap = np.add.reduceat(
            probe_mask.take(target_codes), target_offsets, dtype=np.int32
        )
        probe_mask[sets[probe]] = 0
        matches = targets[
            minhash.links(overlap.astype(np.int64), sizes[probe], sizes[targets])
        ]
        merged_roots = root[component_idx[np.append(matches, probe)]]
        root[np.isin(root, merged_roots)] = merged_roots.min()
    is_relabelled = component_ids != component_ids[root]
    return pa.table(
        {
            "node": component_ids[is_relabelled],
            "component": component_ids[root[is_relabelled]],
        }
    )
