"""Rank rows within arbitrarily large groups in a deterministic random order, using one shuffle.

Each row gets a 64-bit hash in the ``lot`` column. The leading bits of the hash range-partition each
group into buckets. Only the bucket counts are gathered in a single task; rows are ranked within
their bucket and then offset. The ranks do not depend on the number of buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, shiftright, struct

from ebbwatch.operators.ranking import total_before

_BUCKETS_PER_PARTITION = 4


def with_bucket(
    df: DataFrame, group_cols: Sequence[str], sort_hash: Column
) -> DataFrame:
    """Add ``sort_hash`` as ``lot``, and a ``bucket`` struct of ``group`` and hash prefix ``part``."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_prefix = shiftright(
        "lot", 64 - (_BUCKETS_PER_PARTITION * num_partitions).bit_length()
    )
    bucket = struct(struct(*group_cols).alias("group"), hash_prefix.alias("part"))
    return df.withColumn("lot", sort_hash).withColumn("bucket", bucket)


def compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Return the ``group``, row ``count`` and starting ``rank`` of each ``bucket``."""
    counts_df = (
        bucketed_df.groupBy("bucket").count().withColumn("group", col("bucket.group"))
    )
    return counts_df.withColumn(
        "rank", total_before("count", ["group"], ["bucket.part"])
    )


def with_rank(bucketed_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Add each row's ``rank`` within its group, plus any extra columns of ``offsets_df``."""
    rank_in_bucket = row_number().over(Window.partitionBy("bucket").orderBy("lot")) - 1
    # The key types must match exactly for the window to reuse the join's partitioning.
    bucket = col("bucket").cast(offsets_df.schema["bucket"].dataType)
    joined_df = bucketed_df.withColumn("bucket", bucket).join(
        offsets_df.drop("group", "count"), "bucket"
    )
    return joined_df.withColumn("rank", col("rank") + rank_in_bucket).drop(
        "bucket", "lot"
    )
