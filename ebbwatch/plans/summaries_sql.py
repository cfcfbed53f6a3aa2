"""DuckDB SQL equivalents of :mod:`ebbwatch.plans.summaries`, using the default dates."""

BALANCE_SUMMARY_SQL = """
SELECT master_account, max(nav) AS max_nav, max(margin_total) AS max_margin,
       sum(turnover)::DECIMAL(28, 2) AS total_trading_amount,
       ((sign(sum(turnover)) * ((abs(sum(turnover) * 2000000)::HUGEINT + count(turnover))
           // (2 * count(turnover))))::DECIMAL(30, 0) * 0.000001)::DECIMAL(22, 6)
           AS avg_total_trading_amount,
       avg(loan_total) AS avg_loan,
       (count(*) FILTER (is_login = 1 AND strftime(report_date, '%Y%m') = '202503') > 0)::INT
           AS is_login,
       min(open_date) AS open_date, min(first_trading_date) AS first_trading_date
FROM (SELECT * RENAME (total_trading_amount AS turnover) FROM account_daily)
WHERE report_date >= DATE '2023-10-01' GROUP BY 1
"""

TRADE_SUMMARY_SQL = """
SELECT left(account_code, 6) AS master_account, max(trading_date) AS last_trading_date,
       count(*) FILTER (last_day(trading_date) = DATE '2025-01-31') AS trading_days_jan,
       count(*) FILTER (last_day(trading_date) = DATE '2025-02-28') AS trading_days_feb,
       count(*) FILTER (last_day(trading_date) = DATE '2025-03-31') AS trading_days_mar
FROM trades WHERE trading_date >= DATE '2023-10-01' GROUP BY 1
"""

MARGIN_SUMMARY_SQL = """
SELECT master_account, max(report_date) AS last_margin_date, max(rate_type) AS rate_type
FROM margin_loans WHERE report_date >= DATE '2023-10-01' GROUP BY 1
"""

BOOK_SUMMARY_SQL = f"""
SELECT * FROM ({BALANCE_SUMMARY_SQL})
LEFT JOIN ({TRADE_SUMMARY_SQL}) USING (master_account)
LEFT JOIN ({MARGIN_SUMMARY_SQL}) USING (master_account)
"""

LISTED_ACCOUNT_SUMMARY_SQL = f"""
{BOOK_SUMMARY_SQL} WHERE master_account <> '' AND master_account IN (FROM account_list)
"""
