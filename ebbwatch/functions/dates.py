"""Calendar arithmetic on date columns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_sub,
    datediff,
    get,
    lit,
    lpad,
    trunc,
    year,
)

from ebbwatch.columns import BUSINESS_DATE, MONTH, MONTH_START

# Trading sessions per month, January to December.
TRADING_SESSIONS_PER_MONTH = (17, 20, 21, 19, 22, 20, 23, 22, 19, 23, 21, 22)
# Session counts for the scoring table's share of sessions traded; March has fewer sessions.
SCORING_TRADE_SESSIONS = (17, 20, 19, 19, 22, 20, 23, 22, 19, 23, 21, 22)


def calendar_month(date_col: Column | str = BUSINESS_DATE) -> Column:
    """Return the month number (1-12). Grouping by it combines the same month across years."""
    return F.month(date_col).alias(MONTH)


def month_start(date_col: Column | str = BUSINESS_DATE) -> Column:
    """Truncate a date to the first of the month. Grouping by it keeps years separate."""
    return trunc(date_col, "month").alias(MONTH_START)


def year_month(date_col: Column | str = BUSINESS_DATE) -> Column:
    """Format a date as ``yyyyMM``, such as ``202503``."""
    return lpad((year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates; negative if ``end`` is in an earlier month."""
    return (year(end) - year(start)) * 12 + F.month(end) - F.month(start)


def recency_days(date_col: Column | str, end: date) -> Column:
    """Return the number of days from ``date_col`` to the window end date."""
    return datediff(lit(end), date_col)


def tenure_years(open_date: Column | str, end: date) -> Column:
    """Return tenure at ``end`` as whole months / 12, to six decimals; 0 for a null open date."""
    return coalesce(F.round(month_diff(open_date, lit(end)) / 12, 6), lit(0.0))


def sessions_in_month(
    month: Column, sessions: Sequence[int] = TRADING_SESSIONS_PER_MONTH
) -> Column:
    """Look up the number of trading sessions for a month number."""
    return get(lit(list(sessions)), month - 1)


def per_session_sql(count: str, sessions: str | int) -> str:
    """Build a SQL string for ``count / sessions`` to two decimals, for use in wide projections."""
    return f"round(({count}) / {sessions}, 2)"


def run_windows(as_of: Column | str) -> dict[str, Column]:
    """Compute the five :class:`ebbwatch.periods.RunDates` window dates from an as-of column."""
    month = trunc(as_of, "month")
    return {
        "train_start": add_months(month, -13),
        "train_end": date_sub(month, 1),
        "train_label_month": add_months(month, -1),
        "predict_start": add_months(month, -12),
        "predict_end": date_sub(month, 1),
    }
