"""Account trading activity: recency, inactivity labels and a daily trading calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from ebbwatch.columns import (
    ACCOUNT,
    BUSINESS_DATE,
    LABEL,
    LAST_TRADE,
    MONTH_START,
    RECENCY,
)
from ebbwatch.functions.dates import recency_days
from ebbwatch.periods import Period


def drop_null_accounts(df: DataFrame) -> DataFrame:
    """Drop rows with a null account."""
    return df.filter(col(ACCOUNT).isNotNull())


def get_active_accounts(trades: DataFrame) -> DataFrame:
    """Return the distinct accounts in ``trades``."""
    return trades.select(ACCOUNT).distinct()


def get_last_trade_dates(trades: DataFrame) -> DataFrame:
    """Return the latest trade date for each account."""
    return trades.groupBy(ACCOUNT).agg(F.max(BUSINESS_DATE).alias(LAST_TRADE))


def inactivity_flag(has_traded: Column) -> Column:
    """Return 0 if the account traded and 1 otherwise. A null account is always inactive."""
    return when(has_traded & col(ACCOUNT).isNotNull(), 0).otherwise(1)


def build_inactivity_labels(
    trades: DataFrame, window: Period, label_period: Period
) -> DataFrame:
    """Return last trade date, recency and label for each account that traded in ``window``.

    An account is inactive if it has no trades in ``label_period``. ``trades`` must cover both
    periods. A single aggregation handles both, which avoids joining the population to the
    active accounts.
    """
    last_trade = F.max(when(window.contains(BUSINESS_DATE), col(BUSINESS_DATE)))
    labelled_df = trades.groupBy(ACCOUNT).agg(
        last_trade.alias(LAST_TRADE),
        recency_days(last_trade, window.end).alias(RECENCY),
        inactivity_flag(bool_or(label_period.contains(BUSINESS_DATE))).alias(LABEL),
    )
    return labelled_df.filter(col(LAST_TRADE).isNotNull())


def inactivity_counts() -> list[Column]:
    """Return aggregate expressions for the total and inactive counts of labelled accounts."""
    return [count("*").alias("accounts"), F.sum(LABEL).alias("inactive_accounts")]


def inactivity_rate() -> Column:
    """Return an aggregate expression for the fraction of labelled accounts that are inactive."""
    return (F.sum(LABEL) / count("*")).alias("inactive_rate")


def day_bit() -> Column:
    """Encode the business date's day of month as a bitmask, with day 1 as the lowest bit."""
    return expr(f"shiftleft(1, dayofmonth({BUSINESS_DATE}) - 1)")


def count_distinct_days(condition: Column | None = None) -> Column:
    """Count distinct dates without a second shuffle. Each group must fall within one month."""
    day_mask = day_bit() if condition is None else when(condition, day_bit())
    return coalesce(bit_count(bit_or(day_mask)), lit(0)).cast("long")


class TradingCalendar:
    """The days on which each account traded during a period, as one row per account.

    Each month is an integer bitmask with one bit per day. Masks are combined map-side, so even an
    account with billions of trades shuffles one small row per task, and distinct counts stay
    exact. The methods return column expressions over :attr:`rows` for any whole months within
    the period.
    """

    def __init__(self, trades: DataFrame, period: Period) -> None:
        self.period = period
        masks = [
            expr(
                f"bit_or(if({BUSINESS_DATE} BETWEEN DATE '{month.start}' AND DATE '{month.end}',"
                f" shiftleft(1, datediff({BUSINESS_DATE}, DATE '{month.start}')), 0))"
                f" AS {_mask_column_name(month)}"
            )
            for month in period.months()
        ]
        self.rows = (
            trades.filter(period.contains(BUSINESS_DATE)).groupBy(ACCOUNT).agg(*masks)
        )

    def trade_dates(self, period: Period) -> Column:
        """Count the distinct trade dates in ``period``."""
        return expr(self.trade_dates_sql(*period.months()))

    def trade_dates_sql(self, *months: Period) -> str:
        """Return SQL that counts the distinct trade dates in ``months``, for wide projections."""
        return " + ".join(f"bit_count({_mask_column_name(month)})" for month in months)

    def traded(self, period: Period) -> Column:
        """Return whether the account traded in ``period``."""
        return expr(
            " OR ".join(f"{_mask_column_name(month)} != 0" for month in period.months())
        )

    def active_months(self, period: Period) -> Column:
        """Count the months in ``period`` with at least one trade."""
        return expr(
            " + ".join(
                f"int({_mask_column_name(month)} != 0)" for month in period.months()
            )
        )

    def monthly_flags(self) -> Column:
        """Return a boolean array of whether the account traded in each month, oldest first."""
        return array(*[self.traded(month) for month in self.period.months()])

    def last_trade(self, period: Period) -> Column:
        """Return the latest trade date, given by the highest set bit of the last active month."""
        when_clauses = [
            f"WHEN {_mask_column_name(month)} != 0"
            f" THEN date_add(DATE '{month.start}', length(bin({_mask_column_name(month)})) - 1)"
            for month in reversed(period.months())
        ]
        return expr(f"CASE {' '.join(when_clauses)} END")

    def account_months(self) -> DataFrame:
        """Return one row per account and month with at least one trade."""
        month_starts = [
            when(self.traded(month), month.start) for month in self.period.months()
        ]
        months_df = self.rows.select(
            ACCOUNT, explode(array(*month_starts)).alias(MONTH_START)
        )
        return months_df.filter(col(MONTH_START).isNotNull())


def _mask_column_name(month: Period) -> str:
    return f"days_{month.start:%Y%m}"


def build_label_history(
    trades: DataFrame,
    label_months: Period,
    window_months: int = 12,
    recent_months: int = 3,
) -> DataFrame:
    """Label accounts for each of several months, with recency and frequency before that month.

    All months are derived from one calendar, so the trades are scanned and shuffled only once.
    """
    first_window = Period.months_before(label_months.start, window_months)
    calendar = TradingCalendar(
        drop_null_accounts(trades), first_window.spanning(label_months)
    )

    def build_example(label_month: Period) -> Column:
        window = Period.months_before(label_month.start, window_months)
        recent_date_count = calendar.trade_dates(
            Period.months_before(label_month.start, recent_months)
        )
        return struct(
            lit(label_month.start).alias("label_month"),
            recency_days(calendar.last_trade(window), window.end).alias(RECENCY),
            calendar.active_months(window).alias("active_months"),
            recent_date_count.cast("long").alias("recent_dates"),
            (calendar.trade_dates(window) - recent_date_count)
            .cast("long")
            .alias("earlier_dates"),
            inactivity_flag(calendar.traded(label_month)).alias(LABEL),
        )

    examples = array(*[build_example(month) for month in label_months.months()])
    return calendar.rows.select(ACCOUNT, inline(examples)).filter(
        col("active_months") > 0
    )
