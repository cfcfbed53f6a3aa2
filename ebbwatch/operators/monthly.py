"""Aggregate fact tables to one row per account and month.

``month_col`` is the grouping expression: :func:`~ebbwatch.functions.dates.calendar_month` combines
the same month across years, while :func:`~ebbwatch.functions.dates.month_start` groups by year and
month. Sums and counts are partially aggregated before the shuffle, and distinct counts include the
counted value in their first shuffle key, so a skewed account is spread across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
)

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, MONTH, MONTH_START
from ebbwatch.functions.dates import (
    TRADING_SESSIONS_PER_MONTH,
    calendar_month,
    month_start,
    per_session_sql,
    sessions_in_month,
)
from ebbwatch.functions.money import MONEY_TOTAL_TYPE, mean_amount, rounded_ratio
from ebbwatch.operators.activity import count_distinct_days
from ebbwatch.operators.reshape import union_tables
from ebbwatch.periods import Period

BALANCE_MEASURES = (
    "total_trading_amount",
    "avg_nav",
    "avg_loan_total",
    "login_count",
    "cash_in",
    "cash_out",
)


def compute_trading_ratio(
    trades: DataFrame,
    window: Period,
    sessions: Sequence[int] = TRADING_SESSIONS_PER_MONTH,
) -> DataFrame:
    """Count distinct trading dates per calendar month and compute their ratio to its sessions.

    The ratio can exceed 1 if the window includes the same month in two different years.
    """
    years = range(window.start.year, window.end.year + 1)
    trade_date_count = sum(
        count_distinct_days(F.year(BUSINESS_DATE) == year) for year in years
    )
    counts = (
        trades.filter(window.contains(BUSINESS_DATE))
        .groupBy(ACCOUNT, calendar_month())
        .agg(trade_date_count.alias("trade_dates"))
    )
    return _with_session_rate(counts, "trading_days", "trade_dates", sessions)


def aggregate_balances(daily: DataFrame, month_col: Column) -> DataFrame:
    """Aggregate turnover, mean NAV and debt, logins, cash flows and net deposit-to-NAV ratios.

    ``cash_flow`` divides net deposits by the reported mean NAV, rounded to the cent, while
    ``cash_slow`` uses the unrounded mean. Measures that the caller does not select are pruned.
    """
    net_cash = (col("cash_in") - col("cash_out")).cast(MONEY_TOTAL_TYPE)
    totals = daily.groupBy(ACCOUNT, month_col).agg(
        F.sum("total_trading_amount").alias("total_trading_amount"),
        mean_amount("nav").alias("avg_nav"),
        mean_amount("loan_total").alias("avg_loan_total"),
        count_if(col("is_login") == 1).alias("login_count"),
        F.sum("total_cash_in").alias("cash_in"),
        F.sum("total_cash_out").alias("cash_out"),
        F.sum("nav").alias("nav_sum"),
        count("nav").alias("nav_count"),
    )
    derived_cols = {
        "net_cash": net_cash,
        "cash_slow": rounded_ratio(net_cash * col("nav_count"), col("nav_sum")),
        "cash_flow": rounded_ratio(net_cash, col("avg_nav")),
    }
    return totals.withColumns(derived_cols).drop("nav_sum", "nav_count")


def realized_pnl(sales: DataFrame, month_col: Column) -> DataFrame:
    """Compute the mean realized profit or loss per sale for each account and month."""
    avg_pnl = mean_amount("profit_loss_value").alias("avg_profit_loss_value")
    return sales.groupBy(ACCOUNT, month_col).agg(avg_pnl)


def count_orders(orders: DataFrame, month_col: Column) -> DataFrame:
    """Count distinct order numbers per account and month, across all sub-accounts."""
    return orders.groupBy(ACCOUNT, month_col).agg(
        count_distinct("c_order_no").alias("order_quantity")
    )


def compute_order_frequency(
    orders: DataFrame, sessions: Sequence[int] = TRADING_SESSIONS_PER_MONTH
) -> DataFrame:
    """Count distinct orders per calendar month and compute the rate per trading session."""
    counts = count_orders(orders, calendar_month())
    return _with_session_rate(counts, "order_frequency", "order_quantity", sessions)


def count_loans(loans: DataFrame, month_col: Column) -> DataFrame:
    """Count distinct loans and loan-days. A loan code shared by several products is one loan."""
    return loans.groupBy(ACCOUNT, month_col).agg(
        count_distinct("loan_code").alias("loan_quantity"),
        count("*").alias("loan_rows"),
    )


def build_account_month_panel(
    trades: DataFrame,
    daily: DataFrame,
    sales: DataFrame,
    orders: DataFrame,
    loans: DataFrame,
) -> DataFrame:
    """Build a panel with one row per account and year-month present in any fact table."""
    month_col = month_start()
    measures = union_tables(
        [
            trades.groupBy(ACCOUNT, month_col).agg(
                count_distinct_days().alias("trade_dates")
            ),
            count_orders(orders, month_col),
            count_loans(loans, month_col),
            aggregate_balances(daily, month_col),
            realized_pnl(sales, month_col),
        ]
    )
    count_cols = ("trade_dates", "order_quantity", "loan_quantity", "login_count")
    amount_cols = ("total_trading_amount", "avg_nav", "avg_profit_loss_value")
    return (
        measures.filter(col(ACCOUNT).isNotNull() & col(MONTH_START).isNotNull())
        .groupBy(ACCOUNT, MONTH_START)
        .agg(
            *[coalesce(F.max(name), lit(0)).alias(name) for name in count_cols],
            *[F.max(name).alias(name) for name in amount_cols],
        )
    )


def _with_session_rate(
    df: DataFrame, output_col: str, count_col: str, sessions: Sequence[int]
) -> DataFrame:
    """Add ``output_col``: ``count_col`` divided by the sessions in the row's calendar month."""
    sessions_df = df.withColumn("sessions", sessions_in_month(col(MONTH), sessions))
    return sessions_df.withColumn(
        output_col, expr(per_session_sql(count_col, "sessions"))
    ).drop("sessions")
