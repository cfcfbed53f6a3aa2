"""Exact running totals and ranks over groups that are too large for one task.

An ordered window shuffles an entire group to one task. These operators range-partition the rows
evenly instead, run the window within each partition, and combine only the partition totals per
group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct

from ebbwatch.runtime import materialize

RANGE_PARTITION_ID = "_slice"


def with_range_partition_id(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a range partition ID that is non-decreasing in ``order_cols`` within each group.

    Spark samples the rows to choose partition boundaries, so the IDs can differ between
    evaluations. Reference the result only once in a plan, or materialize it.
    """
    return df.repartitionByRange(*group_cols, *order_cols).withColumn(
        RANGE_PARTITION_ID, spark_partition_id()
    )


def total_before(
    value_col: Column | str,
    partition_cols: Sequence[Column | str],
    order_cols: Sequence[Column | str],
) -> Column:
    """Sum ``value_col`` over the preceding rows of a window partition; 0 for the first row."""
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value_col).over(preceding_window), lit(0))


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    value_col: Column,
) -> DataFrame:
    """Add ``total_before``, the exclusive running sum of ``value_col``, and ``group_total``.

    ``order_cols`` must uniquely identify each row within a group.
    """
    # Use a struct as the join key so that the join is null-safe on the group columns.
    join_key = struct(*group_cols, RANGE_PARTITION_ID).alias("_place")
    partitioned_df = materialize(with_range_partition_id(df, group_cols, order_cols))
    partition_totals = partitioned_df.groupBy(*group_cols, RANGE_PARTITION_ID).agg(
        F.sum(value_col).alias("_total")
    )
    offsets = partition_totals.select(
        join_key,
        total_before("_total", group_cols, [RANGE_PARTITION_ID]).alias("_offset"),
        F.sum("_total").over(Window.partitionBy(*group_cols)).alias("group_total"),
    )
    return (
        partitioned_df.select("*", join_key)
        .join(offsets, "_place")
        .withColumn(
            "total_before",
            col("_offset") + total_before(value_col, ["_place"], order_cols),
        )
        .drop("_place", "_offset", RANGE_PARTITION_ID)
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its group, and the ``group_size``."""
    ranked_df = with_running_total(df, group_cols, order_cols, lit(1))
    return ranked_df.withColumnsRenamed(
        {"total_before": "position", "group_total": "group_size"}
    )
