"""DuckDB SQL equivalents of :mod:`ebbwatch.plans.monthly`, using the default dates.

DuckDB divides decimals as doubles, so means and ratios are rounded using integer arithmetic.
"""

TRAINING_WINDOW = "BETWEEN DATE '2024-03-01' AND DATE '2025-03-31'"


def _hundredths_sql(numerator: str, divisor: str) -> str:
    n = f"(({numerator}) * 100)::HUGEINT"
    d = f"nullif((({divisor}) * 100)::HUGEINT, 0)"
    return f"(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d}))))"


def _ratio_sql(numerator: str, divisor: str) -> str:
    return f"({_hundredths_sql(numerator, divisor)}::DOUBLE / 100)"


def mean_sql(column: str) -> str:
    """Build an aggregate expression for the mean of ``column``, rounded to two decimal places."""
    cents = _hundredths_sql(f"sum({column})", f"count({column})")
    return f"({cents}::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)"


def _sessions_in_month_sql(march_sessions: int) -> str:
    return f"[17, 20, {march_sessions}, 19, 22, 20, 23, 22, 19, 23, 21, 22][month]"


BALANCE_MEASURES_SQL = f"""
    sum(total_trading_amount)::DECIMAL(28, 2) AS total_trading_amount,
    {mean_sql("nav")} AS avg_nav, {mean_sql("loan_total")} AS avg_loan_total,
    count(*) FILTER (is_login = 1) AS login_count,
    sum(total_cash_in)::DECIMAL(28, 2) AS cash_in, sum(total_cash_out)::DECIMAL(28, 2) AS cash_out
"""

ALL_LOANS_SQL = """
SELECT master_account, loan_code, report_date, 'margin' AS product FROM margin_loans
UNION ALL SELECT master_account, loan_code, report_date, 'linked' FROM linked_loans
UNION ALL SELECT master_account, loan_code, report_date, 'advance' FROM advance_loans
"""


def trading_ratio_sql(date_filter: str, march_sessions: int = 21) -> str:
    """Build SQL for days traded and their ratio to sessions, by account and month number."""
    return f"""
    SELECT left(account_code, 6) AS master_account, month(trading_date)::INT AS month,
           count(DISTINCT trading_date) AS trade_dates,
           {_ratio_sql("trade_dates", _sessions_in_month_sql(march_sessions))} AS trading_days
    FROM trades WHERE trading_date {date_filter} GROUP BY 1, 2"""


def balances_sql(date_filter: str) -> str:
    """Build SQL for balances and cash ratios by account and month number."""
    return f"""
    SELECT master_account, month(report_date)::INT AS month, {BALANCE_MEASURES_SQL},
           (cash_in - cash_out)::DECIMAL(28, 2) AS net_cash,
           {_ratio_sql("net_cash * count(nav)", "sum(nav)")} AS cash_slow,
           {_ratio_sql("net_cash", "avg_nav::DECIMAL(28, 2)")} AS cash_flow
    FROM account_daily WHERE report_date {date_filter} GROUP BY 1, 2"""


def realized_pnl_sql(date_filter: str) -> str:
    """Build SQL for the mean realized profit or loss by account and month number."""
    return f"""
    SELECT left(account_code, 6) AS master_account, month(trading_date)::INT AS month,
           {mean_sql("profit_loss_value")} AS avg_profit_loss_value
    FROM realized_pnl WHERE trading_date {date_filter} GROUP BY 1, 2"""


def order_frequency_sql(date_filter: str) -> str:
    """Build SQL for total and per-session distinct orders by account and month number."""
    return f"""
    SELECT left(c_account_code, 6) AS master_account, month(c_order_date)::INT AS month,
           count(DISTINCT c_order_no) AS order_quantity,
           {_ratio_sql("order_quantity", _sessions_in_month_sql(21))} AS order_frequency
    FROM order_history WHERE c_order_date {date_filter} GROUP BY 1, 2"""


def loans_sql(date_filter: str) -> str:
    """Build SQL to count distinct loans and daily loan records by account and month number."""
    return f"""
    SELECT master_account, month(report_date)::INT AS month,
           count(DISTINCT loan_code) AS loan_quantity, count(*) AS loan_rows
    FROM ({ALL_LOANS_SQL}) WHERE report_date {date_filter} GROUP BY 1, 2"""


MONTHLY_TRADING_RATIO_SQL = trading_ratio_sql(TRAINING_WINDOW)
MONTHLY_REALIZED_PNL_SQL = realized_pnl_sql(TRAINING_WINDOW)
MONTHLY_ORDER_FREQUENCY_SQL = order_frequency_sql(TRAINING_WINDOW)
MONTHLY_LOANS_SQL = loans_sql(TRAINING_WINDOW)

MONTHLY_BALANCES_SQL = f"""
SELECT * EXCLUDE (net_cash, cash_slow, cash_flow) FROM ({balances_sql(TRAINING_WINDOW)})
"""

MONTHLY_CASH_RATIOS_SQL = f"""
SELECT master_account, month, net_cash, cash_slow, cash_flow FROM ({balances_sql(TRAINING_WINDOW)})
"""

UNION_LOANS_SQL = f"""
SELECT * EXCLUDE (product) FROM ({ALL_LOANS_SQL}) WHERE report_date {TRAINING_WINDOW}
"""

ACCOUNT_MONTH_PANEL_SQL = f"""
WITH traded AS (
    SELECT left(account_code, 6) AS master_account, date_trunc('month', trading_date) AS start,
           count(DISTINCT trading_date) AS dates FROM trades GROUP BY 1, 2),
ordered AS (
    SELECT left(c_account_code, 6) AS master_account, date_trunc('month', c_order_date) AS start,
           count(DISTINCT c_order_no) AS numbers FROM order_history GROUP BY 1, 2),
borrowed AS (
    SELECT master_account, date_trunc('month', report_date) AS start,
           count(DISTINCT loan_code) AS codes FROM ({ALL_LOANS_SQL}) GROUP BY 1, 2),
held AS (
    SELECT master_account, date_trunc('month', report_date) AS start, {BALANCE_MEASURES_SQL}
    FROM account_daily GROUP BY 1, 2),
sold AS (
    SELECT left(account_code, 6) AS master_account, date_trunc('month', trading_date) AS start,
           {mean_sql("profit_loss_value")} AS avg_profit_loss_value FROM realized_pnl GROUP BY 1, 2)
SELECT master_account, start::DATE AS month_start, coalesce(dates, 0) AS trade_dates,
       coalesce(numbers, 0) AS order_quantity, coalesce(codes, 0) AS loan_quantity,
       coalesce(login_count, 0) AS login_count, total_trading_amount, avg_nav, avg_profit_loss_value
FROM traded FULL JOIN ordered USING (master_account, start)
FULL JOIN borrowed USING (master_account, start) FULL JOIN held USING (master_account, start)
FULL JOIN sold USING (master_account, start)
WHERE master_account IS NOT NULL AND start IS NOT NULL
"""
