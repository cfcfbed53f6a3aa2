"""Monthly account lifecycle analysis: activation, retention, lapses and reactivation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    product,
    sequence,
    when,
)

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, LABEL, MONTH_START
from ebbwatch.functions.dates import month_diff, month_start
from ebbwatch.operators import monthly
from ebbwatch.operators.activity import (
    TradingCalendar,
    drop_null_accounts,
    inactivity_rate,
)
from ebbwatch.operators.profiles import get_opening_dates
from ebbwatch.operators.reshape import union_tables
from ebbwatch.periods import Period
from ebbwatch.runtime import create_literal_df


def compute_activity_transitions(trades: DataFrame, period: Period) -> DataFrame:
    """Count active, new, retained, resumed and lapsed accounts for each month after the first."""
    is_active = col("active")
    was_active = get("flags", col("index") - 1)
    seen_earlier = col("first_index") < col("index")
    transitions_df = _explode_months(_build_activity_flags(trades, period)).select(
        "index",
        "active",
        (is_active & ~seen_earlier).alias("first_seen"),
        (is_active & was_active).alias("retained"),
        (is_active & ~was_active & seen_earlier).alias("resumed"),
        (~is_active & was_active).alias("lapsed"),
    )
    # Add a placeholder row per month so every month is reported even when there are no trades.
    month_spine_df = create_literal_df(
        trades.sparkSession, zip(range(len(period.months()))), "index int"
    )
    return (
        union_tables([transitions_df, month_spine_df])
        .filter(col("index") > 0)
        .groupBy("index")
        .agg(
            _month_start_from_index(period),
            *[count_if(name).alias(name) for name in transitions_df.columns[1:]]
        )
        .drop("index")
    )


def compute_cohort_retention(
    daily_df: DataFrame, trades: DataFrame, period: Period
) -> DataFrame:
    """Compute monthly trading retention for accounts opened in ``period``, by opening month."""
    cohorts_df = (
        get_opening_dates(drop_null_accounts(daily_df))
        .filter(period.contains("open_date"))
        .select(ACCOUNT, month_start("open_date").alias("cohort_month"))
    )
    inactive_flags = array_repeat(lit(False), len(period.months()))
    cohort_activity_df = cohorts_df.join(
        _build_activity_flags(trades, period), ACCOUNT, "left"
    ).select(
        "cohort_month",
        month_diff(lit(period.start), "cohort_month").alias("opening_index"),
        coalesce("flags", inactive_flags).alias("flags"),
    )
    months_since_open = col("index") - col("opening_index")
    return (
        _explode_months(cohort_activity_df)
        .filter(months_since_open >= 0)
        .groupBy("cohort_month", months_since_open.alias("months_since_open"))
        .agg(
            count("*").alias("cohort_accounts"),
            count_if("active").alias("active_accounts"),
            (count_if("active") / count("*")).alias("active_share"),
        )
    )


def compute_first_streak_survival(trades: DataFrame, period: Period) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for accounts' first streaks of active months.

    Streaks that reach the period's last month are right-censored: the following month is not
    observed, so no account is at risk of lapsing in the last month.
    """
    month_count = len(period.months())
    flags_from_first_trade = F.slice("flags", col("first_index") + 1, month_count)
    streak_length = (
        array_position(array_append(flags_from_first_trade, False), False) - 1
    )
    observed_months = month_count - 1 - col("first_index")
    streak_month = col("run_months")
    is_streak_end = (streak_month == col("length")).cast("int")
    life_table_df = (
        _build_activity_flags(trades, period)
        .groupBy(
            streak_length.cast("int").alias("length"), observed_months.alias("observed")
        )
        .agg(count("*").alias("runs"))
        .withColumn("run_months", explode(sequence(lit(1), "length")))
        .filter(streak_month <= col("observed"))
        .groupBy(streak_month)
        .agg(
            F.sum("runs").alias("at_risk"),
            F.sum(col("runs") * is_streak_end).alias("lapsed"),
        )
    )
    # The unpartitioned window is safe: there is at most one row per month of the period.
    conditional_survival = 1 - col("lapsed") / col("at_risk")
    return life_table_df.withColumn(
        "survival", product(conditional_survival).over(Window.orderBy(streak_month))
    )


def summarize_lapses_by_pnl(
    trades: DataFrame, pnl_df: DataFrame, period: Period
) -> DataFrame:
    """Count active accounts that lapse the following month, by month and sign of realized P&L.

    ``trades`` must extend one month beyond the period.
    """
    month_count = len(period.months())
    flags_df = _build_activity_flags(
        trades, Period.of_months(period.start, month_count + 1)
    )
    inactive_next_month = (~get("flags", col("index") + 1)).cast("int")
    active_df = (
        _explode_months(flags_df)
        .filter(col("active") & (col("index") < month_count))
        .select(
            ACCOUNT, _month_start_from_index(period), inactive_next_month.alias(LABEL)
        )
    )
    monthly_pnl_df = (
        pnl_df.filter(period.contains(BUSINESS_DATE))
        .groupBy(ACCOUNT, month_start())
        .agg(F.sum("profit_loss_value").alias("result"))
    )
    pnl = col("result")
    outcome = when(pnl < 0, "loss").when(pnl > 0, "gain").when(pnl == 0, "flat")
    return (
        active_df.join(monthly_pnl_df, [ACCOUNT, MONTH_START], "left")
        .groupBy(MONTH_START, outcome.otherwise("none").alias("outcome"))
        .agg(
            count("*").alias("accounts"),
            F.sum(LABEL).alias("inactive_next_month"),
            inactivity_rate(),
        )
    )


def summarize_behaviour_around_lapses(
    trades: DataFrame, daily_df: DataFrame, period: Period, max_offset: int = 3
) -> DataFrame:
    """Compare logins and cash flows of lapsed and retained accounts by month offset from an event.

    An event is an account-month that follows an active month; it is ``lapsed`` if it has no
    trades. Only events with ``max_offset`` months of the period on both sides are included, so
    every offset covers the same events. Months with no daily rows count as zero logins and cash.
    """
    month_index = col("index")
    last_index = len(period.months()) - 1
    events_df = (
        _explode_months(_build_activity_flags(trades, period))
        .filter(
            get("flags", month_index - 1)
            & month_index.between(max_offset, last_index - max_offset)
        )
        .withColumn(
            "months_from_event", explode(sequence(lit(-max_offset), lit(max_offset)))
        )
        .withColumn("index", month_index + col("months_from_event"))
        .select(
            ACCOUNT,
            _month_start_from_index(period),
            (~col("active")).alias("lapsed"),
            "months_from_event",
        )
    )
    balances_df = monthly.aggregate_balances(
        daily_df.filter(period.contains(BUSINESS_DATE)), month_start()
    )
    event_count = count("*")
    cash_in, cash_out = (coalesce(name, lit(0)) for name in ("cash_in", "cash_out"))
    return (
        events_df.join(balances_df, [ACCOUNT, MONTH_START], "left")
        .groupBy("lapsed", "months_from_event")
        .agg(
            event_count.alias("events"),
            avg(coalesce("login_count", lit(0))).alias("mean_logins"),
            (count_if(cash_in > cash_out) / event_count).alias("net_deposit_share"),
            (count_if(cash_in < cash_out) / event_count).alias("net_withdrawal_share"),
        )
    )


def _build_activity_flags(trades: DataFrame, period: Period) -> DataFrame:
    """Return each trading account's monthly ``flags`` and the index of its first active month."""
    calendar = TradingCalendar(drop_null_accounts(trades), period)
    flags_df = calendar.rows.select(ACCOUNT, calendar.monthly_flags().alias("flags"))
    return flags_df.withColumn(
        "first_index", (array_position("flags", True) - 1).cast("int")
    )


def _explode_months(flags_df: DataFrame) -> DataFrame:
    return flags_df.select("*", posexplode("flags").alias("index", "active"))


def _month_start_from_index(period: Period) -> Column:
    return add_months(lit(period.start.replace(day=1)), col("index")).alias(MONTH_START)
