"""DuckDB SQL equivalents of :mod:`ebbwatch.plans.features`, using the default dates."""

from ebbwatch.plans.monthly_sql import (
    balances_sql,
    loans_sql,
    order_frequency_sql,
    realized_pnl_sql,
    trading_ratio_sql,
)

PROFILE_DEFAULTS_SQL = """
    coalesce(age, 0) AS age, coalesce(gender, 'unknown') AS gender,
    coalesce(branch_code, 'unknown') AS branch_code, coalesce(channel, 'unknown') AS channel,
    CASE customer_category WHEN 'KDS' THEN 1 WHEN 'SSG' THEN 0 ELSE 9 END AS customer_category
"""


def labels_sql(start: str, end: str, label_period: tuple[str, str] | None) -> str:
    """Build SQL for the recency and inactivity label of accounts that traded in a date range."""
    label_expr = "NULL"
    if label_period:
        label_expr = f"""NOT EXISTS (
            FROM trades WHERE left(account_code, 6) = master_account
            AND trading_date BETWEEN DATE '{label_period[0]}' AND DATE '{label_period[1]}')"""
    return f"""
    SELECT *, (DATE '{end}' - last_trading_date)::INT AS last_trading_time,
           ({label_expr})::INT AS is_inactive
    FROM (SELECT left(account_code, 6) AS master_account, max(trading_date) AS last_trading_date
          FROM trades WHERE trading_date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1)"""


def _tenure_sql(end: str) -> str:
    return f"""
    SELECT master_account, min(open_date) AS open_date,
           coalesce(round(date_diff('month', min(open_date), DATE '{end}') / 12, 6), 0) AS open_time
    FROM account_daily GROUP BY 1"""


def _base_table_sql(start: str, end: str, label_period: tuple[str, str] | None) -> str:
    return f"""
    SELECT master_account, last_trading_date, last_trading_time, open_time, is_inactive,
           {PROFILE_DEFAULTS_SQL}
    FROM ({labels_sql(start, end, label_period)})
    LEFT JOIN ({_tenure_sql(end)}) USING (master_account)
    LEFT JOIN (SELECT DISTINCT * FROM customer_dim) USING (master_account)"""


def _features_sql(
    start: str,
    end: str,
    label_period: tuple[str, str] | None,
    newest_first: bool = False,
    march_trade_sessions: int = 21,
) -> str:
    date_filter = f"BETWEEN DATE '{start}' AND DATE '{end}'"
    month_expr = (
        f"(month(DATE '{end}') + 12 - suffix) % 12 + 1" if newest_first else "suffix"
    )
    return f"""
    SELECT base.* EXCLUDE (suffix, month), suffix::INT AS month, trading_days,
           total_trading_amount, avg_nav, login_count, cash_flow, cash_in, cash_out,
           avg_loan_total, avg_profit_loss_value, order_frequency, loan_quantity
    FROM (SELECT *, {month_expr} AS month
          FROM ({_base_table_sql(start, end, label_period)}), range(1, 13) suffixes(suffix)) base
    LEFT JOIN ({trading_ratio_sql(date_filter, march_trade_sessions)}) USING (master_account, month)
    LEFT JOIN ({balances_sql(date_filter)}) USING (master_account, month)
    LEFT JOIN ({realized_pnl_sql(date_filter)}) USING (master_account, month)
    LEFT JOIN ({order_frequency_sql(date_filter)}) USING (master_account, month)
    LEFT JOIN ({loans_sql(date_filter)}) USING (master_account, month)"""


_LABEL_PERIOD = ("2025-03-01", "2025-03-31")
_TRAINING_PERIOD = ("2024-03-01", "2025-03-31")
_HOLDOUT_PERIOD = ("2024-03-01", "2025-02-28")
_SCORING_PERIOD = ("2024-04-01", "2025-03-31")

INACTIVITY_LABEL_SQL = labels_sql(*_TRAINING_PERIOD, _LABEL_PERIOD)
ACCOUNT_TENURE_SQL = _tenure_sql("2025-03-31")

TRAINING_BASE_SQL = _base_table_sql(*_TRAINING_PERIOD, _LABEL_PERIOD)
SCORING_BASE_SQL = _base_table_sql(*_SCORING_PERIOD, _SCORING_PERIOD)
HOLDOUT_BASE_SQL = _base_table_sql(*_HOLDOUT_PERIOD, _LABEL_PERIOD)

TRAINING_FEATURES_SQL = _features_sql(*_TRAINING_PERIOD, _LABEL_PERIOD)
SCORING_FEATURES_SQL = _features_sql(
    *_SCORING_PERIOD, _SCORING_PERIOD, march_trade_sessions=19
)

HOLDOUT_FEATURES_SQL = f"""
SELECT 'train' AS role, * FROM ({_features_sql(*_HOLDOUT_PERIOD, _LABEL_PERIOD, newest_first=True)})
UNION ALL SELECT 'score', * FROM ({_features_sql(*_SCORING_PERIOD, None, newest_first=True)})
"""

FEATURE_SNAPSHOTS_SQL = f"""
SELECT DATE '2025-02-01' AS as_of_month, *
FROM ({_features_sql("2024-01-01", "2025-01-31", ("2025-01-01", "2025-01-31"))})
UNION ALL SELECT DATE '2025-03-01', *
FROM ({_features_sql("2024-02-01", "2025-02-28", ("2025-02-01", "2025-02-28"))})
UNION ALL SELECT DATE '2025-04-01', * FROM ({TRAINING_FEATURES_SQL})
"""

CUSTOMER_PROFILES_SQL = f"""
SELECT master_account, {PROFILE_DEFAULTS_SQL},
       count(*) OVER (PARTITION BY master_account) AS profiles
FROM (SELECT DISTINCT * FROM customer_dim)
"""

LABEL_HISTORY_SQL = """
WITH days AS (
    SELECT DISTINCT left(account_code, 6) AS master_account, trading_date,
           start::DATE AS label_month,
           date_diff('month', trading_date, label_month) AS months_before
    FROM trades, generate_series(DATE '2024-09-01', DATE '2025-04-01', INTERVAL 1 MONTH) s(start)
    WHERE account_code IS NOT NULL AND months_before BETWEEN 0 AND 12)
SELECT master_account, label_month,
       (label_month - 1 - max(trading_date) FILTER (months_before > 0))::INT AS last_trading_time,
       (count(DISTINCT months_before) FILTER (months_before > 0))::INT AS active_months,
       count(*) FILTER (months_before BETWEEN 1 AND 3) AS recent_dates,
       count(*) FILTER (months_before > 3) AS earlier_dates,
       (min(months_before) > 0)::INT AS is_inactive
FROM days GROUP BY 1, 2 HAVING active_months > 0
"""
