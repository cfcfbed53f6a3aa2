"""DuckDB SQL equivalents of :mod:`ebbwatch.plans.steps`, using the default dates."""

from collections.abc import Sequence

from ebbwatch.columns import MONTHLY_MEASURES, PROFILE_COLUMNS
from ebbwatch.operators.monthly import BALANCE_MEASURES
from ebbwatch.plans.features_sql import (
    ACCOUNT_TENURE_SQL,
    INACTIVITY_LABEL_SQL,
    PROFILE_DEFAULTS_SQL,
    TRAINING_BASE_SQL,
    TRAINING_FEATURES_SQL,
)
from ebbwatch.plans.monthly_sql import (
    MONTHLY_BALANCES_SQL,
    MONTHLY_ORDER_FREQUENCY_SQL,
    TRAINING_WINDOW,
    mean_sql,
)
from ebbwatch.plans.preparation_sql import (
    CLEAN_FEATURES_SQL,
    CLEAN_SCORING_SQL,
    ENCODED_FEATURES_SQL,
)
from ebbwatch.plans.summaries_sql import BALANCE_SUMMARY_SQL, BOOK_SUMMARY_SQL


def _pivot_columns_sql(measures: Sequence[str]) -> str:
    return ", ".join(
        f"any_value({name}) FILTER (month = {month}) AS {name}_{month}"
        for name in measures
        for month in range(1, 13)
    )


def _pivot_by_month_sql(source_sql: str, measures: Sequence[str]) -> str:
    return f"SELECT master_account, {_pivot_columns_sql(measures)} FROM ({source_sql}) GROUP BY 1"


def _transform_balances_sql(
    template: str, source_sql: str = MONTHLY_BALANCES_SQL
) -> str:
    select_exprs = [f"{template.format(name)} AS {name}" for name in BALANCE_MEASURES]
    return (
        f"SELECT master_account, month, {', '.join(select_exprs)} FROM ({source_sql})"
    )


def _count_by_attribute_sql(attribute: str, derived_expr: str) -> str:
    return f"SELECT {attribute}, count(*) AS customer_rows, {derived_expr} FROM customer_dim GROUP BY 1"


DAILY_ROWS_SQL = "SELECT * FROM account_daily"
TRAINING_TRADES_SQL = f"SELECT * FROM trades WHERE trading_date {TRAINING_WINDOW}"
MARGIN_LOANS_SINCE_SQL = (
    "SELECT * FROM margin_loans WHERE report_date >= DATE '2023-10-01'"
)
SUMMARY_PREVIEW_SQL = f"{BOOK_SUMMARY_SQL} ORDER BY master_account NULLS FIRST LIMIT 5"

SUB_ACCOUNTS_SQL = """
SELECT DISTINCT account_code, left(account_code, 6) AS master_account FROM trades
"""
TRADES_BY_CALENDAR_MONTH_SQL = """
SELECT month(trading_date)::INT AS month, count(*) AS trade_rows FROM trades GROUP BY 1
"""
ORDERS_BY_YEAR_MONTH_SQL = """
SELECT strftime(c_order_date, '%Y%m') AS year_month, count(*) AS order_events
FROM order_history GROUP BY 1
"""
LAST_SESSIONS_SQL = """
SELECT last_day(trading_date) AS month_end, max(trading_date) AS last_session FROM trades GROUP BY 1
"""
SESSION_CALENDAR_CHECK_SQL = """
SELECT date_trunc('month', trading_date)::DATE AS month_start,
       count(DISTINCT trading_date) AS observed,
       [17, 20, 21, 19, 22, 20, 23, 22, 19, 23, 21, 22][month(month_start)] AS assumed
FROM trades GROUP BY 1
"""
WINDOWS_BY_LOAD_DATE_SQL = """
SELECT load_date, (start - INTERVAL 13 MONTH)::DATE AS train_start, start - 1 AS train_end,
       (start - INTERVAL 1 MONTH)::DATE AS train_label_month,
       (start - INTERVAL 12 MONTH)::DATE AS predict_start, start - 1 AS predict_end
FROM (SELECT DISTINCT load_date, date_trunc('month', load_date)::DATE AS start FROM trades)
"""

LAST_TRADES_SQL = (
    f"SELECT master_account, last_trading_date FROM ({INACTIVITY_LABEL_SQL})"
)
LABEL_MONTH_TRADERS_SQL = """
SELECT DISTINCT left(account_code, 6) AS master_account FROM trades
WHERE last_day(trading_date) = DATE '2025-03-31'
"""
LISTED_TRADERS_SQL = f"{LAST_TRADES_SQL} WHERE master_account IN (FROM account_list)"
ACCOUNTS_BY_RECENCY_SQL = f"""
SELECT last_trading_time, count(*) AS accounts FROM ({INACTIVITY_LABEL_SQL}) GROUP BY 1
"""
ACCOUNTS_BY_TENURE_SQL = f"""
SELECT open_time, count(*) AS accounts FROM ({ACCOUNT_TENURE_SQL}) GROUP BY 1
"""
TRADERS_WITH_TENURE_SQL = f"""
SELECT * EXCLUDE (open_date)
FROM ({LAST_TRADES_SQL}) LEFT JOIN ({ACCOUNT_TENURE_SQL}) USING (master_account)
"""
TRADERS_WITH_PROFILES_SQL = f"""
SELECT * EXCLUDE (last_trading_time, open_time, is_inactive) FROM ({TRAINING_BASE_SQL})
"""
OPEN_RETAIL_ACCOUNTS_SQL = f"""
SELECT * FROM ({TRAINING_BASE_SQL}) WHERE open_time >= 0 AND customer_category = 1
"""
ACCOUNTS_OF_KNOWN_AGE_SQL = (
    f"SELECT * FROM ({TRAINING_BASE_SQL}) WHERE age > 15 AND age < 100"
)

MONTHLY_LOGINS_SQL = (
    f"SELECT master_account, month, login_count FROM ({MONTHLY_BALANCES_SQL})"
)
LAST_MONTH_LOGINS_SQL = f"SELECT master_account, is_login FROM ({BALANCE_SUMMARY_SQL})"
MONTHLY_ORDERS_SQL = (
    f"SELECT * EXCLUDE (order_frequency) FROM ({MONTHLY_ORDER_FREQUENCY_SQL})"
)
MEAN_RESULT_PER_SALE_SQL = f"""
SELECT left(account_code, 6) AS master_account, {mean_sql("profit_loss_value")} AS mean_result
FROM realized_pnl GROUP BY 1
"""
WIDE_BALANCES_SQL = _pivot_by_month_sql(MONTHLY_BALANCES_SQL, BALANCE_MEASURES)
WIDE_ORDER_FREQUENCY_SQL = _pivot_by_month_sql(
    MONTHLY_ORDER_FREQUENCY_SQL, ["order_frequency"]
)
WIDE_TRAINING_FEATURES_SQL = f"""
SELECT * FROM ({TRAINING_BASE_SQL})
LEFT JOIN ({_pivot_by_month_sql(TRAINING_FEATURES_SQL, MONTHLY_MEASURES)}) USING (master_account)
"""

DISTINCT_PROFILES_SQL = "SELECT DISTINCT * FROM customer_dim"
CUSTOMERS_WITH_DEFAULTS_SQL = (
    f"SELECT master_account, {PROFILE_DEFAULTS_SQL} FROM customer_dim"
)
IMPUTED_CUSTOMERS_SQL = """
SELECT master_account, coalesce(age, -999) AS age,
       coalesce(nullif(COLUMNS(* EXCLUDE (master_account, age)), 'unknown'), '-999')
FROM customer_dim
"""
CODED_CATEGORIES_SQL = _count_by_attribute_sql(
    "customer_category",
    "CASE customer_category WHEN 'KDS' THEN 1 WHEN 'SSG' THEN 0 ELSE 9 END AS code",
)
CODED_GENDERS_SQL = _count_by_attribute_sql(
    "gender", "CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 ELSE -999 END AS code"
)
CLEANED_CHANNELS_SQL = _count_by_attribute_sql(
    "channel", "coalesce(nullif(channel, 'unknown'), '-999') AS cleaned"
)
BANDED_AGES_SQL = _count_by_attribute_sql(
    "age",
    "if(age BETWEEN 15 AND 79, (age >= 30)::INT + (age >= 50)::INT + (age >= 60)::INT, NULL)"
    " AS age_group",
)

BALANCES_AS_DOUBLES_SQL = f"""
SELECT * REPLACE (login_count::BIGINT AS login_count) FROM ({_transform_balances_sql("{0}::DOUBLE")})
"""
IMPUTED_BALANCES_SQL = _transform_balances_sql("coalesce({0}::DOUBLE, 0)")
STANDARDIZED_BALANCES_SQL = _transform_balances_sql(
    "({0} - avg({0}) OVER ()) / coalesce(nullif(stddev_pop({0}) OVER (), 0), 1)",
    IMPUTED_BALANCES_SQL,
)
LAST_TRADE_PARTS_SQL = f"""
SELECT master_account, year(last_trading_date)::INT AS last_trading_year,
       month(last_trading_date)::INT AS last_trading_month,
       day(last_trading_date)::INT AS last_trading_day
FROM ({LAST_TRADES_SQL})
"""
MODEL_INPUTS_SQL = f"""
SELECT role, master_account, is_inactive, last_trading_time, open_time,
       {", ".join(PROFILE_COLUMNS)}, {_pivot_columns_sql(MONTHLY_MEASURES)},
       last_trading_year, last_trading_month, last_trading_day, age_group
FROM (SELECT *, row_number() OVER (
                    PARTITION BY role, master_account, {", ".join(PROFILE_COLUMNS)}, month) AS copy
      FROM (SELECT 'training' AS role, * FROM ({CLEAN_FEATURES_SQL})
            UNION ALL SELECT 'scoring', * REPLACE (NULL AS is_inactive) FROM ({CLEAN_SCORING_SQL})))
GROUP BY role, master_account, is_inactive, last_trading_time, open_time, copy, age_group,
         {", ".join(PROFILE_COLUMNS)}, last_trading_year, last_trading_month, last_trading_day
"""
ENCODED_ATTRIBUTES_SQL = f"""
SELECT master_account, branch_code, channel FROM ({ENCODED_FEATURES_SQL}) WHERE month = 1
"""
