"""Low-cost approximate queries for distinct counts, percentiles and heavy hitters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import sketches
from ebbwatch.operators.features import FeatureSpec, build_feature_table
from ebbwatch.periods import Period, RunDates
from ebbwatch.plans.defaults import AS_OF, HISTORY_PERIOD
from ebbwatch.runtime import new_scratch_path
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.tables import ACCOUNT_DAILY, ORDER_HISTORY, TRADES
from ebbwatch.sources.warehouse import Source, open_warehouse


def approx_active_accounts(
    spark: SparkSession, source: Source, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Write monthly sketches and use them to estimate monthly and trailing-year active accounts."""
    trades = open_warehouse(spark, source).facts(TRADES, period)
    store = TableStore(spark, new_scratch_path(spark, "sketches"))
    sketches_df = store.save(
        "monthly_accounts", sketches.build_monthly_account_sketches(trades)
    )
    return sketches.estimate_rolling_active_accounts(sketches_df)


def approx_monthly_orders(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate distinct orders per account and month in the training window."""
    orders = open_warehouse(spark, source).facts(
        ORDER_HISTORY, RunDates(as_of).training
    )
    return sketches.estimate_order_counts(orders)


def approx_nav_quantiles(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Estimate daily net asset value percentiles by month for trading and non-trading accounts."""
    warehouse = open_warehouse(spark, source)
    period = RunDates(as_of).training
    return sketches.compute_nav_percentiles(
        warehouse.facts(ACCOUNT_DAILY, period), warehouse.facts(TRADES, period), period
    )


def approx_feature_quantiles(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Profile nulls and percentiles of the 132 monthly training columns to detect outliers."""
    training_df = build_feature_table(
        open_warehouse(spark, source), FeatureSpec.training(as_of)
    )
    return sketches.compute_feature_percentiles(training_df)


def approx_heavy_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find heavy hitters: accounts with at least 0.2% of all order events."""
    return sketches.find_heavy_hitter_accounts(
        open_warehouse(spark, source).facts(ORDER_HISTORY)
    )
