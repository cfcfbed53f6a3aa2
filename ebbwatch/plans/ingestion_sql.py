"""DuckDB SQL equivalents of :mod:`ebbwatch.plans.ingestion`, using the default dates."""

from ebbwatch.plans.monthly_sql import TRAINING_WINDOW

# Maps each fact table to its account key expression and business date column.
FACT_KEYS = {
    "trades": ("left(account_code, 6)", "trading_date"),
    "account_daily": ("master_account", "report_date"),
    "realized_pnl": ("left(account_code, 6)", "trading_date"),
    "order_history": ("left(c_account_code, 6)", "c_order_date"),
    "margin_loans": ("master_account", "report_date"),
    "linked_loans": ("master_account", "report_date"),
    "advance_loans": ("master_account", "report_date"),
}

LANDING_INVENTORY_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table,
           CASE WHEN coalesce({account_key}, '') = '' THEN 'no_account'
                WHEN {date_col} IS NULL THEN 'no_date'
                WHEN {date_col} > load_date THEN 'future_date'
                ELSE strftime({date_col}, '%Y%m') END AS folder,
           count(*) AS row_count, count(DISTINCT {account_key}) AS accounts
    FROM {table} GROUP BY 2""" for table, (account_key, date_col) in FACT_KEYS.items())

DAILY_BOOK_ACTIVITY_SQL = f"""
SELECT report_date, report_date >= DATE '2024-04-01' AS in_scoring,
       report_date >= DATE '2025-03-01' AS in_label_month,
       count(DISTINCT master_account) AS accounts, count(*) FILTER (is_login = 1) AS logins,
       sum(total_trading_amount)::DECIMAL(28, 2) AS total_trading_amount
FROM account_daily WHERE report_date {TRAINING_WINDOW} GROUP BY 1
"""

CURRENT_DAILY_ROWS_SQL = """
SELECT * FROM account_daily WHERE master_account IS NOT NULL AND report_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY master_account, report_date
    ORDER BY load_date DESC, open_date DESC NULLS LAST, first_trading_date DESC NULLS LAST,
             nav DESC NULLS LAST, margin_total DESC NULLS LAST, loan_total DESC NULLS LAST,
             total_trading_amount DESC NULLS LAST, total_cash_in DESC NULLS LAST,
             total_cash_out DESC NULLS LAST, is_login DESC NULLS LAST) = 1
"""

CUSTOMER_PERIODS_SQL = """
WITH days AS (
    SELECT DISTINCT ON (master_account, valid_from)
           *, (age, gender, branch_code, channel, customer_category) AS profile
    FROM customer_history WHERE master_account IS NOT NULL AND valid_from IS NOT NULL
    ORDER BY load_date DESC, age DESC NULLS LAST, gender DESC NULLS LAST,
             branch_code DESC NULLS LAST, channel DESC NULLS LAST,
             customer_category DESC NULLS LAST),
starts AS (
    FROM days QUALIFY profile IS DISTINCT FROM
        lag(profile) OVER (PARTITION BY master_account ORDER BY valid_from))
SELECT master_account, valid_from,
       lead(valid_from) OVER (PARTITION BY master_account ORDER BY valid_from) - 1 AS valid_to,
       age, gender, branch_code, channel, customer_category
FROM starts
"""

MONTHLY_ACTIVITY_SQL = """
WITH events AS (
    SELECT account_code AS code, trading_date AS day, trading_date, NULL AS c_order_no, load_date
    FROM trades
    UNION ALL SELECT c_account_code, c_order_date, NULL, c_order_no, load_date FROM order_history)
SELECT left(code, 6) AS master_account, date_trunc('month', day)::DATE AS month_start,
       count(trading_date) AS trade_rows, count(DISTINCT trading_date) AS trade_dates,
       count(DISTINCT c_order_no) AS order_quantity,
       bool_or(load_date > DATE '2025-04-01') AS refreshed
FROM events WHERE code IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""
