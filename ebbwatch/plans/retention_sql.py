"""DuckDB SQL equivalents of :mod:`ebbwatch.plans.retention`, using the default dates."""

from ebbwatch.plans.features_sql import labels_sql
from ebbwatch.plans.monthly_sql import ALL_LOANS_SQL

LAST_MONTH_LABELS_SQL = f"""
SELECT * FROM ({labels_sql("2024-03-01", "2025-02-28", ("2025-03-01", "2025-03-31"))})
WHERE master_account IS NOT NULL
"""

BRANCHES_SQL = "SELECT master_account, min(branch_code) AS branch_code FROM customer_dim GROUP BY 1"

LATEST_NAV_SQL = """
SELECT master_account, first(nav ORDER BY report_date DESC, load_date DESC, nav DESC) AS nav
FROM account_daily WHERE nav IS NOT NULL AND report_date <= DATE '2025-03-31' GROUP BY 1
"""

_ACCOUNT_COUNTS_SQL = (
    "count(*) AS accounts, sum(is_inactive)::BIGINT AS inactive_accounts"
)
_MARCH_WINDOW = "BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"
_ACTIVE_MONTHS_SQL = """
SELECT DISTINCT left(account_code, 6) AS master_account,
       date_trunc('month', trading_date)::DATE AS month_start
FROM trades
WHERE account_code IS NOT NULL AND trading_date BETWEEN DATE '2023-09-01' AND DATE '2025-04-30'
"""

INACTIVITY_BY_SEGMENT_SQL = f"""
WITH profiled AS (
    SELECT master_account, is_inactive, gender, branch_code, channel, customer_category,
           CASE WHEN age BETWEEN 15 AND 29 THEN '15-29' WHEN age BETWEEN 30 AND 49 THEN '30-49'
                WHEN age BETWEEN 50 AND 59 THEN '50-59' WHEN age BETWEEN 60 AND 79 THEN '60-79'
           END AS age_group, 'all' AS "all"
    FROM ({LAST_MONTH_LABELS_SQL}) LEFT JOIN customer_dim USING (master_account)),
members AS (
    SELECT DISTINCT master_account, is_inactive, attribute, coalesce(text, 'unknown') AS segment
    FROM profiled UNPIVOT INCLUDE NULLS (
        text FOR attribute IN (gender, branch_code, channel, customer_category, age_group, "all")))
SELECT attribute, segment, {_ACCOUNT_COUNTS_SQL}, avg(is_inactive) AS inactive_rate FROM members GROUP BY 1, 2
"""

INACTIVITY_BY_LOAN_MIX_SQL = f"""
WITH mixes AS (
    SELECT master_account, is_inactive, count(*) FILTER (product = 'margin') > 0 AS has_margin,
           count(*) FILTER (product = 'linked') > 0 AS has_linked,
           count(*) FILTER (product = 'advance') > 0 AS has_advance,
           count(DISTINCT loan_code) AS codes
    FROM ({LAST_MONTH_LABELS_SQL}) LEFT JOIN (
        FROM ({ALL_LOANS_SQL}) WHERE report_date BETWEEN DATE '2024-03-01' AND DATE '2025-02-28'
    ) USING (master_account) GROUP BY 1, 2)
SELECT has_margin, has_linked, has_advance, {_ACCOUNT_COUNTS_SQL}, avg(is_inactive) AS inactive_rate,
       sum(codes)::BIGINT AS loans
FROM mixes GROUP BY 1, 2, 3
"""

ASSETS_BY_BRANCH_SQL = f"""
SELECT coalesce(branch_code, 'unknown') AS branch_code, {_ACCOUNT_COUNTS_SQL},
       coalesce(sum(nav), 0)::DECIMAL(28, 2) AS total_nav,
       coalesce(sum(nav) FILTER (is_inactive = 1), 0)::DECIMAL(28, 2) AS inactive_nav
FROM ({LAST_MONTH_LABELS_SQL}) LEFT JOIN ({BRANCHES_SQL}) USING (master_account)
LEFT JOIN ({LATEST_NAV_SQL}) USING (master_account) GROUP BY 1
"""

INACTIVE_BUT_ENGAGED_SQL = f"""
SELECT * FROM (
    SELECT master_account, last_trading_date,
           (SELECT count(DISTINCT report_date) FROM account_daily d
            WHERE d.master_account = l.master_account AND report_date {_MARCH_WINDOW}
              AND is_login = 1) AS login_days,
           (SELECT count(DISTINCT report_date) FROM account_daily d
            WHERE d.master_account = l.master_account AND report_date {_MARCH_WINDOW}
              AND total_cash_in > 0) AS deposit_days,
           (SELECT count(DISTINCT c_order_no) FROM order_history
            WHERE left(c_account_code, 6) = l.master_account AND c_order_date {_MARCH_WINDOW})
               AS order_quantity
    FROM ({LAST_MONTH_LABELS_SQL}) l WHERE is_inactive = 1)
WHERE login_days + deposit_days + order_quantity > 0
"""

INACTIVITY_AFTER_LOSSES_SQL = f"""
WITH active AS ({_ACTIVE_MONTHS_SQL}),
results AS (
    SELECT left(account_code, 6) AS master_account,
           date_trunc('month', trading_date)::DATE AS month_start, sum(profit_loss_value) AS result
    FROM realized_pnl GROUP BY 1, 2),
judged AS (
    SELECT month_start, coalesce(['loss', 'flat', 'gain'][sign(result) + 2], 'none') AS outcome,
           NOT EXISTS (FROM active later WHERE later.master_account = this.master_account
                       AND later.month_start = this.month_start + INTERVAL 1 MONTH) AS stopped
    FROM active this LEFT JOIN results USING (master_account, month_start)
    WHERE month_start BETWEEN DATE '2024-03-01' AND DATE '2025-02-01')
SELECT month_start, outcome, count(*) AS accounts, count(*) FILTER (stopped) AS inactive_next_month,
       inactive_next_month / accounts AS inactive_rate
FROM judged GROUP BY 1, 2
"""

ACTIVITY_TRANSITIONS_SQL = f"""
WITH steps AS (
    SELECT month_start AS traded, date_diff('month', lag(month_start) OVER w, month_start) AS back,
           date_diff('month', month_start, lead(month_start) OVER w) AS ahead
    FROM ({_ACTIVE_MONTHS_SQL}) WINDOW w AS (PARTITION BY master_account ORDER BY month_start))
SELECT start::DATE AS month_start, count(*) FILTER (traded = start) AS active,
       count(*) FILTER (traded = start AND back IS NULL) AS first_seen,
       count(*) FILTER (traded = start AND back = 1) AS retained,
       count(*) FILTER (traded = start AND back > 1) AS resumed,
       count(*) FILTER (traded < start AND ahead IS DISTINCT FROM 1) AS lapsed
FROM generate_series(DATE '2023-10-01', DATE '2025-04-01', INTERVAL 1 MONTH) months(start)
LEFT JOIN steps ON traded BETWEEN start - INTERVAL 1 MONTH AND start GROUP BY 1
"""

COHORT_RETENTION_SQL = f"""
WITH cohorts AS (
    SELECT master_account, date_trunc('month', min(open_date))::DATE AS cohort_month
    FROM account_daily WHERE master_account IS NOT NULL GROUP BY 1
    HAVING cohort_month BETWEEN DATE '2023-09-01' AND DATE '2025-04-01'),
ages AS (
    SELECT *, unnest(generate_series(cohort_month, DATE '2025-04-01', INTERVAL 1 MONTH))::DATE
        AS month_start FROM cohorts)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since_open,
       count(*) AS cohort_accounts, count(active.master_account) AS active_accounts,
       active_accounts / cohort_accounts AS active_share
FROM ages LEFT JOIN ({_ACTIVE_MONTHS_SQL}) active USING (master_account, month_start) GROUP BY 1, 2
"""

FIRST_RUN_SURVIVAL_SQL = f"""
WITH numbered AS (
    SELECT month_start, row_number() OVER w AS run_months,
           date_diff('month', min(month_start) OVER w, month_start) + 1 AS age,
           date_diff('month', month_start, lead(month_start) OVER w) AS ahead
    FROM ({_ACTIVE_MONTHS_SQL}) WINDOW w AS (PARTITION BY master_account ORDER BY month_start)),
risks AS (
    SELECT run_months::INT AS run_months, count(*) AS at_risk,
           count(*) FILTER (ahead IS DISTINCT FROM 1) AS lapsed
    FROM numbered WHERE run_months = age AND month_start < DATE '2025-04-01' GROUP BY 1)
SELECT *, product(1 - lapsed / at_risk) OVER (ORDER BY run_months) AS survival FROM risks
"""

TRADING_SPELLS_SQL = """
WITH days AS (
    SELECT left(account_code, 6) AS master_account, trading_date, count(*) AS n FROM trades
    WHERE account_code IS NOT NULL AND trading_date BETWEEN DATE '2023-09-01' AND DATE '2025-04-30'
    GROUP BY 1, 2),
gaps AS (
    SELECT *, trading_date - lag(trading_date) OVER (PARTITION BY master_account
                                                     ORDER BY trading_date) AS gap FROM days),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY master_account
                                               ORDER BY trading_date) AS spell FROM gaps)
SELECT master_account, min(trading_date) AS spell_start, max(trading_date) AS spell_end,
       sum(n)::BIGINT AS trade_rows, DATE '2025-04-30' - spell_end > 30 AS has_lapsed
FROM numbered GROUP BY master_account, spell
"""

INACTIVITY_BY_SUB_ACCOUNT_SQL = f"""
WITH march AS (SELECT account_code AS code FROM trades WHERE trading_date {_MARCH_WINDOW}),
judged AS (
    SELECT DISTINCT account_code, NOT EXISTS (FROM march WHERE code = account_code) AS silent,
           EXISTS (FROM march WHERE left(code, 6) = left(account_code, 6)) AS master_traded
    FROM trades WHERE account_code IS NOT NULL
      AND trading_date BETWEEN DATE '2024-03-01' AND DATE '2025-02-28')
SELECT substr(account_code, 7) AS suffix, count(*) AS sub_accounts,
       count(*) FILTER (silent) AS inactive, count(*) FILTER (silent AND master_traded) AS hidden
FROM judged GROUP BY 1
"""

LAPSE_EVENT_STUDY_SQL = f"""
WITH active AS ({_ACTIVE_MONTHS_SQL}),
moments AS (
    SELECT master_account, step::INT AS months_from_event,
           (month_start + to_months(step::INT + 1))::DATE AS observed,
           NOT EXISTS (FROM active later WHERE later.master_account = this.master_account
                       AND later.month_start = this.month_start + INTERVAL 1 MONTH) AS lapsed
    FROM active this, range(-3, 4) steps(step)
    WHERE month_start BETWEEN DATE '2023-11-01' AND DATE '2024-12-01'),
months AS (
    SELECT master_account, date_trunc('month', report_date)::DATE AS observed,
           count(*) FILTER (is_login = 1) AS logins,
           coalesce(sum(total_cash_in), 0) - coalesce(sum(total_cash_out), 0) AS net
    FROM account_daily GROUP BY 1, 2)
SELECT lapsed, months_from_event, count(*) AS events, avg(coalesce(logins, 0)) AS mean_logins,
       count(*) FILTER (net > 0) / events AS net_deposit_share,
       count(*) FILTER (net < 0) / events AS net_withdrawal_share
FROM moments LEFT JOIN months USING (master_account, observed) GROUP BY 1, 2
"""
