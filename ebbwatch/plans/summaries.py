"""Per-account summaries of the whole book. Facts are read from ``since``, with no upper bound."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import summary
from ebbwatch.periods import Period, RunDates
from ebbwatch.plans.defaults import AS_OF, SUMMARY_SINCE
from ebbwatch.sources.tables import ACCOUNT_DAILY, ACCOUNT_LIST, MARGIN_LOANS, TRADES
from ebbwatch.sources.warehouse import Source, open_warehouse


def summary_balances(
    spark: SparkSession,
    source: Source,
    since: date = SUMMARY_SINCE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Summarize peak NAV, turnover, debt, opening and first trade dates, and last month's login."""
    daily = open_warehouse(spark, source).facts_since(ACCOUNT_DAILY, since)
    return summary.balance_summary(daily, RunDates(as_of).label_month)


def summary_trades(
    spark: SparkSession,
    source: Source,
    since: date = SUMMARY_SINCE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return each account's last trade date and trade counts for the last three full months."""
    trades = open_warehouse(spark, source).facts_since(TRADES, since)
    return summary.trade_summary(
        trades, Period.months_before(as_of, summary.TRADE_MONTHS).months()
    )


def summary_margin(
    spark: SparkSession, source: Source, since: date = SUMMARY_SINCE
) -> DataFrame:
    """Return each margin borrower's latest date with a loan and maximum rate type."""
    loans = open_warehouse(spark, source).facts_since(MARGIN_LOANS, since)
    return summary.margin_summary(loans)


def book_summary(
    spark: SparkSession,
    source: Source,
    since: date = SUMMARY_SINCE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Join the balance, trade and margin summaries for every account with daily rows."""
    return summary.account_summary(open_warehouse(spark, source), since, as_of)


def listed_account_summary(
    spark: SparkSession,
    source: Source,
    since: date = SUMMARY_SINCE,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return the book summary for the accounts in the ``account_list`` table."""
    warehouse = open_warehouse(spark, source)
    listed_accounts = warehouse.read(ACCOUNT_LIST).filter("master_account != ''")
    return summary.account_summary(warehouse, since, as_of, listed_accounts)
