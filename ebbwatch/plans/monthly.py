"""Monthly aggregates per account.

Queries grouped by month number cover the thirteen-month training window.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, MONTH
from ebbwatch.functions.dates import calendar_month
from ebbwatch.operators import monthly
from ebbwatch.periods import RunDates
from ebbwatch.plans.defaults import AS_OF
from ebbwatch.sources.tables import (
    ACCOUNT_DAILY,
    ORDER_HISTORY,
    REALIZED_PNL,
    TRADES,
    FactTable,
)
from ebbwatch.sources.warehouse import Source, open_warehouse


def read_training_facts(
    spark: SparkSession, source: Source, table: FactTable, as_of: date
) -> DataFrame:
    """Read a fact table with its key columns, filtered to the training window."""
    return open_warehouse(spark, source).facts(table, RunDates(as_of).training)


def monthly_trading_ratio(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute the fraction of each month's trading sessions in which each account traded."""
    trades = read_training_facts(spark, source, TRADES, as_of)
    return monthly.compute_trading_ratio(trades, RunDates(as_of).training)


def monthly_balances(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate turnover, mean net asset value, mean debt, logins and cash movements."""
    daily_df = read_training_facts(spark, source, ACCOUNT_DAILY, as_of)
    balances = monthly.aggregate_balances(daily_df, calendar_month())
    return balances.select(ACCOUNT, MONTH, *monthly.BALANCE_MEASURES)


def monthly_cash_ratios(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute net deposits and their ratios to the exact and rounded mean net asset value."""
    daily_df = read_training_facts(spark, source, ACCOUNT_DAILY, as_of)
    balances = monthly.aggregate_balances(daily_df, calendar_month())
    return balances.select(ACCOUNT, MONTH, "net_cash", "cash_slow", "cash_flow")


def monthly_realized_pnl(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute the mean realized profit or loss per sale."""
    sales = read_training_facts(spark, source, REALIZED_PNL, as_of)
    return monthly.realized_pnl(sales, calendar_month())


def monthly_order_frequency(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compute monthly distinct order counts and the average per trading session."""
    return monthly.compute_order_frequency(
        read_training_facts(spark, source, ORDER_HISTORY, as_of)
    )


def monthly_loans(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count distinct loans and daily loan records across the three lending products."""
    loans = open_warehouse(spark, source).loans(RunDates(as_of).training)
    return monthly.count_loans(loans, calendar_month())


def union_loans(spark: SparkSession, source: Source, as_of: date = AS_OF) -> DataFrame:
    """Union the daily loan records of the three lending products without deduplicating."""
    loans = open_warehouse(spark, source).loans(RunDates(as_of).training)
    return loans.select(ACCOUNT, "loan_code", col(BUSINESS_DATE).alias("report_date"))


def account_month_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Combine aggregates from all fact tables by account and month over the full history."""
    warehouse = open_warehouse(spark, source)
    return monthly.build_account_month_panel(
        trades=warehouse.facts(TRADES),
        daily=warehouse.facts(ACCOUNT_DAILY),
        sales=warehouse.facts(REALIZED_PNL),
        orders=warehouse.facts(ORDER_HISTORY),
        loans=warehouse.loans(),
    )
