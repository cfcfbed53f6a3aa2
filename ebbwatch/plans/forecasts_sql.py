"""DuckDB SQL equivalents of :mod:`ebbwatch.plans.forecasts`, using default dates and threshold."""

from ebbwatch.plans.retention_sql import BRANCHES_SQL, LATEST_NAV_SQL

CURRENT_FORECAST_SCORES_SQL = """
SELECT DISTINCT ON (master_account, forecast_month)
       master_account, forecast_month, probability, load_date
FROM forecast_scores
WHERE master_account IS NOT NULL AND day(forecast_month) = 1 AND probability BETWEEN 0 AND 1
ORDER BY load_date DESC, probability DESC
"""

FORECAST_OUTCOMES_SQL = f"""
SELECT *, NOT EXISTS (FROM trades WHERE left(account_code, 6) = master_account
                      AND last_day(trading_date) = last_day(forecast_month)) AS inactive
FROM ({CURRENT_FORECAST_SCORES_SQL}) WHERE forecast_month < DATE '2025-04-01'
"""

FORECAST_REVIEW_SQL = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY forecast_month ORDER BY probability)
              + (count(*) OVER (PARTITION BY forecast_month, probability) - 1) / 2 AS mid_rank
    FROM ({FORECAST_OUTCOMES_SQL}))
SELECT forecast_month, count(*) AS accounts, count(*) FILTER (inactive) AS inactive_accounts,
       count(*) FILTER (probability >= 0.45) AS flagged_accounts,
       count(*) FILTER (probability >= 0.45 AND inactive) AS caught_accounts,
       caught_accounts / nullif(flagged_accounts, 0) AS precision_score,
       caught_accounts / nullif(inactive_accounts, 0) AS recall_score,
       avg(probability) AS mean_probability, avg((probability - inactive::INT) ** 2) AS brier,
       (sum(mid_rank) FILTER (inactive) - inactive_accounts * (inactive_accounts + 1) / 2)
           / nullif(inactive_accounts * (accounts - inactive_accounts), 0) AS auc
FROM ranked GROUP BY 1
"""

FLAG_CHANGES_SQL = f"""
WITH scores AS (
    SELECT *, date_diff('month', forecast_month, DATE '2025-04-01') AS months_ago
    FROM ({CURRENT_FORECAST_SCORES_SQL}) WHERE months_ago >= 0),
accounts AS (
    SELECT master_account, max(probability) FILTER (months_ago = 1) AS previous_probability,
           max(probability) FILTER (months_ago = 0) AS probability,
           (count(*) FILTER (flagged_since = months_ago + 1))::INT AS flagged_months
    FROM (SELECT *, count(*) FILTER (probability >= 0.45)
                        OVER (PARTITION BY master_account ORDER BY months_ago) AS flagged_since
          FROM scores)
    GROUP BY 1)
SELECT master_account,
       CASE WHEN flagged_months > 1 THEN 'still_flagged'
            WHEN flagged_months = 1 THEN 'newly_flagged'
            WHEN probability IS NULL THEN 'not_scored' ELSE 'cleared' END AS status,
       previous_probability, probability, flagged_months
FROM accounts WHERE greatest(previous_probability, probability) >= 0.45
"""

EXPLAINED_CALLS_SQL = f"""
WITH reasons AS (
    SELECT DISTINCT ON (master_account, forecast_month, probability, load_date) *
    FROM (SELECT * EXCLUDE (contributions), unnest(contributions, recursive := true)
          FROM forecast_scores)
    WHERE feature IS NOT NULL AND isfinite(contribution) AND contribution > 0
    ORDER BY contribution DESC, feature)
SELECT coalesce(branch_code, 'unknown') AS branch_code,
       row_number() OVER (PARTITION BY coalesce(branch_code, 'unknown')
                          ORDER BY nav DESC NULLS LAST, master_account)::INT AS call_rank,
       master_account, probability, nav, feature AS main_reason, contribution
FROM ({CURRENT_FORECAST_SCORES_SQL})
LEFT JOIN reasons USING (master_account, forecast_month, probability, load_date)
LEFT JOIN ({BRANCHES_SQL}) USING (master_account)
LEFT JOIN ({LATEST_NAV_SQL}) USING (master_account)
WHERE forecast_month = DATE '2025-04-01' AND probability >= 0.45
"""
