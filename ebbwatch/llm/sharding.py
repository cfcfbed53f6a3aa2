"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A shard is named after the hash prefix that its documents share. A bucket is split on the next bit
only if it exceeds the byte limit, so as a corpus grows, a document either stays in its shard or
moves to one whose name extends the old name. A directory, indexed by as many bits as the deepest
shard uses, maps each document to its shard.

A bucket ID is its hash prefix preceded by a 1 bit, so the root is 1 and halving gives the parent.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    concat_ws,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    nullif,
    octet_length,
    overlay,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from ebbwatch.llm.ranks import compute_bucket_offsets, with_bucket, with_rank
from ebbwatch.llm.scratch import Scratch, materialize
from ebbwatch.llm.texts import null_to_empty

MAX_SHARD_BYTES = 16 << 20

_HASH_BITS = 62
# Tree levels resolved per pass over the hashes; divides the 63 levels evenly.
_LEVELS_PER_PASS = 9


def assign_shards(docs_df: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add a ``shard`` column with the hash prefix of ``doc_id`` and ``text``, e.g. ``s0110``.

    A shard holds at most ``max_bytes`` of UTF-8 text, unless it is a single oversized text.
    ID and text are hashed together, so duplicate texts are distributed like any other documents.
    Rows with the same ID and text cannot be split by hash and overflow into extra shards such as
    ``s0110-1``. A null text counts as zero bytes, and a null ID is hashed like any other. Other
    columns pass through, but an existing ``shard`` is replaced. Empty input gives empty output.
    """
    leaf = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _HASH_BITS) + (
        1 << _HASH_BITS
    )
    hashed_df = docs_df.select(
        struct("*").alias("row"),
        leaf.alias("leaf"),
        octet_length(null_to_empty("text")).cast("long").alias("bytes"),
    )
    with Scratch(docs_df.sparkSession, "sharding") as scratch:
        sizes_df = scratch.store(hashed_df.drop("row"))
        buckets_df = scratch.store(_find_leaf_buckets(sizes_df, max_bytes, scratch))
        min_depth, max_depth, has_overflow = buckets_df.agg(
            F.min("depth"), F.max("depth"), bool_or("overflows")
        ).first()
        slot = _bucket_at_depth(col("leaf"), lit(max_depth or 0))
        directory_df = materialize(
            _build_bucket_directory(
                sizes_df.select(slot), buckets_df, min_depth or 0, max_depth or 0
            ),
            "shards",
        )

    bucketed_df = hashed_df.withColumn("slot", slot).join(directory_df, "slot")
    sharded_df = bucketed_df.withColumn("shard", overlay(F.bin("bucket"), lit("s"), 1))
    if has_overflow:
        within_limit_df = sharded_df.filter(~col("overflows")).select("row", "shard")
        sharded_df = within_limit_df.union(
            _assign_overflow_pages(sharded_df.filter("overflows"), max_bytes)
        )
    row = col("row").withField("shard", col("shard"))
    return sharded_df.select(row.alias("row")).select("row.*")


def write_shards(
    docs_df: DataFrame, output_dir: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard under a new ``output_dir`` and read the result back."""
    sharded_df = assign_shards(docs_df, max_bytes)
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(output_dir)
    return docs_df.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _find_leaf_buckets(
    sizes_df: DataFrame, max_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the buckets that need no split but whose parent did, with their ``depth``."""
    leaf_dfs = []
    for start_depth in count(0, _LEVELS_PER_PASS):
        end_depth = start_depth + _LEVELS_PER_PASS - 1
        buckets_df = scratch.store(
            _compute_bucket_sizes(sizes_df, start_depth, end_depth, max_bytes)
        )
        unsplit_df = buckets_df.filter(~col("splits"))
        children_df = unsplit_df.select(
            explode(expr("array(2 * bucket, 2 * bucket + 1)"))
        )
        leaf_dfs.append(
            unsplit_df.join(children_df.toDF("bucket"), "bucket", "left_anti")
        )

        oversized_df = buckets_df.filter(
            col("splits") & (col("depth") == end_depth)
        ).select("bucket")
        if oversized_df.isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        in_bucket = _bucket_at_depth(col("leaf"), lit(end_depth)) == col("bucket")
        sizes_df = scratch.store(sizes_df.join(oversized_df, in_bucket, "left_semi"))


def _compute_bucket_sizes(
    sizes_df: DataFrame, start_depth: int, end_depth: int, max_bytes: int
) -> DataFrame:
    """Return all buckets in the inclusive depth range with ``splits`` and ``overflows`` flags."""
    deepest_df = sizes_df.groupBy(_bucket_at_depth(col("leaf"), lit(end_depth))).agg(
        F.sum("bytes").alias("bytes"),
        F.min("leaf").alias("first"),
        F.max("leaf").alias("last"),
    )
    is_oversized = F.sum("bytes") > max_bytes
    has_single_hash = F.min("first") == F.max("last")
    return (
        deepest_df.withColumn(
            "depth", explode(sequence(lit(start_depth), lit(end_depth)))
        )
        .groupBy(_bucket_at_depth(col("first"), col("depth")).alias("bucket"), "depth")
        .agg(
            (is_oversized & ~has_single_hash).alias("splits"),
            (is_oversized & has_single_hash).alias("overflows"),
        )
    )


def _build_bucket_directory(
    slots_df: DataFrame, buckets_df: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Map each occupied ``slot`` to its bucket. Empty slots are omitted at any depth."""
    prefixes = array(
        *(shiftright("slot", bits) for bits in range(max_depth - min_depth + 1))
    )
    candidates_df = (
        slots_df.toDF("slot").distinct().withColumn("bucket", explode(prefixes))
    )
    return candidates_df.join(buckets_df, "bucket").select(
        "slot", "bucket", "overflows"
    )


def _assign_overflow_pages(duplicates_df: DataFrame, max_bytes: int) -> DataFrame:
    """Split each bucket's duplicate rows into size-bounded pages; the first keeps the shard name."""
    # Row IDs let many tasks rank one bucket. They are materialized to stay stable across retries.
    row_id = monotonically_increasing_id().alias("serial")
    numbered_df = materialize(
        duplicates_df.select("row", "shard", "bytes", row_id), "shard-overflow"
    )
    bucketed_df = with_bucket(numbered_df, ["shard"], xxhash64("serial"))
    page = floor(col("rank") / greatest(floor(max_bytes / col("bytes")), lit(1)))
    shard = concat_ws("-", "shard", nullif(page, lit(0))).alias("shard")
    return with_rank(bucketed_df, compute_bucket_offsets(bucketed_df)).select(
        "row", shard
    )


def _bucket_at_depth(leaf: Column, depth: Column) -> Column:
    return call_function("shiftright", leaf, _HASH_BITS - depth)
