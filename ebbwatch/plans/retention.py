"""Retention reports: which accounts stop trading, when they stop, and the assets at risk."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.columns import LABEL, RECENCY
from ebbwatch.functions.dates import recency_days
from ebbwatch.ml.adaboost import scorecard
from ebbwatch.ml.clustering import cluster_trading_patterns
from ebbwatch.operators import lifecycle, retention, spells
from ebbwatch.operators.activity import (
    TradingCalendar,
    drop_null_accounts,
    inactivity_flag,
    build_inactivity_labels,
)
from ebbwatch.operators.profiles import get_latest_nav
from ebbwatch.periods import Period, RunDates
from ebbwatch.plans.defaults import AS_OF, HISTORY_PERIOD
from ebbwatch.sources.tables import (
    ACCOUNT_DAILY,
    CUSTOMER_DIM,
    ORDER_HISTORY,
    REALIZED_PNL,
    TRADES,
)
from ebbwatch.sources.warehouse import Source, Warehouse, open_warehouse


def build_last_month_labels(warehouse: Warehouse, as_of: date = AS_OF) -> DataFrame:
    """Build last month's inactivity labels for accounts that traded in the preceding year."""
    dates = RunDates(as_of)
    trades = drop_null_accounts(warehouse.facts(TRADES, dates.training))
    return build_inactivity_labels(trades, dates.holdout, dates.label_month)


def inactivity_by_segment(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Summarize last month's inactivity by gender, branch, channel, category and age band."""
    warehouse = open_warehouse(spark, source)
    return retention.by_segment(
        build_last_month_labels(warehouse, as_of), warehouse.read(CUSTOMER_DIM)
    )


def inactivity_by_loan_mix(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Summarize last month's inactivity by the lending products used in the preceding year."""
    warehouse = open_warehouse(spark, source)
    loans = warehouse.loans(RunDates(as_of).holdout)
    return retention.by_loan_mix(build_last_month_labels(warehouse, as_of), loans)


def inactivity_by_sub_account(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Count last month's inactive sub-accounts by suffix, and those with an active master."""
    dates = RunDates(as_of)
    trades = open_warehouse(spark, source).facts(TRADES, dates.training)
    return retention.by_sub_account(trades, dates.holdout, dates.label_month)


def inactive_assets_by_branch(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Sum the net asset value (NAV) of accounts that did not trade last month, by branch."""
    warehouse = open_warehouse(spark, source)
    latest_nav = get_latest_nav(
        warehouse.facts(ACCOUNT_DAILY), RunDates(as_of).label_month.end
    )
    labels = build_last_month_labels(warehouse, as_of)
    return retention.assets_by_branch(labels, warehouse.read(CUSTOMER_DIM), latest_nav)


def inactive_but_engaged(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Find accounts that did not trade last month but logged in, deposited or placed orders."""
    warehouse = open_warehouse(spark, source)
    label_month = RunDates(as_of).label_month
    return retention.find_engaged_inactive_accounts(
        build_last_month_labels(warehouse, as_of),
        warehouse.facts(ACCOUNT_DAILY, label_month),
        warehouse.facts(ORDER_HISTORY, label_month),
    )


def inactivity_after_losses(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Compare next-month inactivity rates after months with realized losses and with gains."""
    warehouse = open_warehouse(spark, source)
    dates = RunDates(as_of)
    trades = warehouse.facts(TRADES, dates.training)
    realized_pnl = warehouse.facts(REALIZED_PNL, dates.holdout)
    return lifecycle.summarize_lapses_by_pnl(trades, realized_pnl, dates.holdout)


def monthly_activity_transitions(
    spark: SparkSession, source: Source, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Count the accounts that started, continued, resumed or stopped trading in each month."""
    trades = open_warehouse(spark, source).facts(TRADES, period)
    return lifecycle.compute_activity_transitions(trades, period)


def opening_cohort_retention(
    spark: SparkSession, source: Source, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Compute the share of each opening-month cohort that trades in each subsequent month."""
    warehouse = open_warehouse(spark, source)
    daily = warehouse.read(ACCOUNT_DAILY)
    trades = warehouse.facts(TRADES, period)
    return lifecycle.compute_cohort_retention(daily, trades, period)


def time_to_first_lapse(
    spark: SparkSession, source: Source, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Compute the survival curve of consecutive trading months before the first inactive month."""
    return lifecycle.compute_first_streak_survival(
        open_warehouse(spark, source).facts(TRADES, period), period
    )


def lapse_event_study(
    spark: SparkSession, source: Source, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Summarize logins and net cash flow in the three months before and after a lapse."""
    warehouse = open_warehouse(spark, source)
    return lifecycle.summarize_behaviour_around_lapses(
        warehouse.facts(TRADES, period), warehouse.facts(ACCOUNT_DAILY, period), period
    )


def trading_spells(
    spark: SparkSession, source: Source, period: Period = HISTORY_PERIOD
) -> DataFrame:
    """Sessionize each account's trades into spells, flagging those followed by a 31+ day gap."""
    trades = drop_null_accounts(open_warehouse(spark, source).facts(TRADES, period))
    return spells.with_lapse_flag(
        spells.merge_spells(spells.build_single_day_spells(trades)), period.end
    )


def trading_pattern_clusters(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Five groups of accounts, from occasional to steady traders, by their last twelve months."""
    window = RunDates(as_of).scoring
    return cluster_trading_patterns(
        open_warehouse(spark, source).facts(TRADES, window), window
    )


def adaptive_boosting_scorecard(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Fit AdaBoost on recency and frequency features only and list its decision stumps."""
    dates = RunDates(as_of)
    window = dates.holdout
    trades = drop_null_accounts(
        open_warehouse(spark, source).facts(TRADES, dates.training)
    )
    calendar = TradingCalendar(trades, dates.training)
    features = {
        RECENCY: recency_days(calendar.last_trade(window), window.end),
        "trade_dates": calendar.trade_dates(window),
        "trade_months": calendar.active_months(window),
    }
    label = inactivity_flag(calendar.traded(dates.label_month))
    examples = calendar.rows.filter(calendar.traded(window)).withColumns(
        {**features, LABEL: label}
    )
    # No feature value exceeds the window length in days, so this covers every possible split.
    thresholds = range((window.end - window.start).days + 1)
    return scorecard(examples, dict.fromkeys(features, thresholds))
