"""Approximations of expensive aggregates, using sketches that merge before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from ebbwatch.columns import (
    ACCOUNT,
    BUSINESS_DATE,
    MONTH,
    MONTH_START,
    MONTHLY_MEASURES,
)
from ebbwatch.functions.dates import month_start
from ebbwatch.operators.activity import TradingCalendar, drop_null_accounts
from ebbwatch.operators.reshape import unpivot_months
from ebbwatch.periods import Period
from ebbwatch.runtime import create_literal_df

# HyperLogLog sketches of up to 2^14 registers: 8 KB and a standard error of 0.8%. Low-cardinality
# sketches are stored as a short exact list.
_HLL_PRECISION = 14
# The rank error of an approximate percentile is at most 1 / 2,000 of the row count.
_PERCENTILE_ACCURACY = 2000


def hll_sketch(column: str) -> Column:
    """Aggregate non-null values into an HLL sketch, hashing first so that empty strings count."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_PRECISION
    )


def build_monthly_account_sketches(trades: DataFrame) -> DataFrame:
    """Return the trade count and an HLL sketch of active accounts for each month."""
    return (
        drop_null_accounts(trades)
        .groupBy(month_start())
        .agg(count("*").alias("trade_rows"), hll_sketch(ACCOUNT).alias("accounts"))
    )


def estimate_rolling_active_accounts(
    sketches: DataFrame, months: int = 12
) -> DataFrame:
    """Estimate active accounts per month and over the trailing months from monthly sketches."""
    is_current_month = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy(add_months(MONTH_START, col("age")).alias(MONTH_START))
        .agg(
            F.max(when(is_current_month, col("trade_rows"))).alias("trade_rows"),
            F.max(when(is_current_month, hll_sketch_estimate("accounts"))).alias(
                "active_accounts"
            ),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("population"),
        )
        .filter(col("trade_rows").isNotNull())
    )


def estimate_order_counts(orders: DataFrame) -> DataFrame:
    """Count order events and estimate distinct orders per account and month in one shuffle."""
    approx_order_count = hll_sketch_estimate(hll_sketch("c_order_no"))
    return (
        drop_null_accounts(orders)
        .groupBy(ACCOUNT, month_start())
        .agg(
            count("*").alias("order_events"), approx_order_count.alias("order_quantity")
        )
    )


def compute_nav_percentiles(
    daily: DataFrame,
    trades: DataFrame,
    period: Period,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate daily NAV percentiles per month, split by whether the account traded that month.

    This is the only join on unaggregated facts. Both sides come directly from a shuffle on account
    and month, which lets adaptive query execution (AQE) split a skewed account-month.
    """
    navs = (
        drop_null_accounts(daily)
        .filter(col("nav").isNotNull() & period.contains(BUSINESS_DATE))
        .select(ACCOUNT, month_start(), col("nav").cast("double"))
    )
    active_months = (
        TradingCalendar(trades, period).account_months().withColumn("hit", lit(True))
    )
    return (
        navs.join(active_months, [ACCOUNT, MONTH_START], "left")
        .groupBy(MONTH_START, col("hit").isNotNull().alias("traded"))
        .agg(
            count("*").alias("row_count"),
            _approx_percentile_map("nav", percentiles).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percent", "nav_estimate"))
        .select(MONTH_START, "traded", "percent", "row_count", "nav_estimate")
    )


def compute_feature_percentiles(
    features: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute non-null counts, null counts and approximate percentiles per monthly feature.

    The sketches are grouped by month rather than by column because Spark falls back to sort-based
    aggregation above 128 groups.
    """
    measure_stats = [
        struct(
            concat_ws("_", lit(name), col(MONTH)).alias("feature"),
            count(name).alias("value_count"),
            (count("*") - count(name)).alias("null_count"),
            _approx_percentile_map(name, percentiles).alias("estimates"),
        )
        for name in MONTHLY_MEASURES
    ]
    return (
        unpivot_months(features)
        .groupBy(MONTH)
        .agg(array(*measure_stats).alias("profiles"))
        .select(inline("profiles"))
        .select("*", explode("estimates").alias("percent", "estimate"))
        .select("feature", "percent", "value_count", "null_count", "estimate")
    )


def find_heavy_hitter_accounts(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find accounts with at least ``min_share`` of the rows, using O(1 / min_share) memory.

    The first pass finds a superset of these accounts (Karp, Shenker and Papadimitriou, 2003). The
    second counts rows per candidate, with all other accounts in a single group. The broadcast and
    the window therefore hold at most about 2 / min_share rows.
    """
    accounts = drop_null_accounts(df).select(ACCOUNT)
    (candidates,) = accounts.freqItems([ACCOUNT], support=min_share / 2).first()
    candidates_df = create_literal_df(
        df.sparkSession, zip(candidates), "candidate string"
    )
    counts = (
        accounts.join(
            broadcast(candidates_df), col(ACCOUNT) == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias(ACCOUNT))
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", F.sum("estimated_rows").over(Window.partitionBy()))
    )
    return drop_null_accounts(counts).filter(
        col("estimated_rows") / col("total_rows") >= min_share
    )


def _approx_percentile_map(column: str, percentiles: Sequence[int]) -> Column:
    """Aggregate into a map of percentile to estimate; estimates are null if there are no values."""
    fractions = ", ".join(f"{percentile / 100!r}D" for percentile in percentiles)
    estimates_sql = f"percentile_approx(double({column}), array({fractions}), {_PERCENTILE_ACCURACY})"
    entries = [
        f"{percentile}, {estimates_sql}[{index}]"
        for index, percentile in enumerate(percentiles)
    ]
    return expr(f"map({', '.join(entries)})")
