"""DuckDB SQL equivalents of :mod:`ebbwatch.plans.audits`, using the default dates."""

from ebbwatch.columns import MONTHLY_MEASURES
from ebbwatch.plans.features_sql import (
    HOLDOUT_FEATURES_SQL,
    SCORING_BASE_SQL,
    TRAINING_BASE_SQL,
    TRAINING_FEATURES_SQL,
)
from ebbwatch.plans.ingestion_sql import FACT_KEYS
from ebbwatch.plans.monthly_sql import TRAINING_WINDOW
from ebbwatch.plans.preparation_sql import IS_ELIGIBLE_SQL

SOURCE_QUALITY_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, count(*) AS row_count,
           count(*) FILTER ({account_key} IS NULL) AS null_accounts,
           count(*) FILTER ({account_key} IS NOT NULL AND {account_key} NOT IN (
               SELECT master_account FROM customer_dim WHERE master_account IS NOT NULL))
               AS unknown_accounts,
           count(*) FILTER ({date_col} IS NULL) AS null_dates,
           count(*) FILTER ({date_col} > load_date) AS future_dates,
           count(*) FILTER (load_date > {date_col} + 1) AS late_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (load_date) FROM {table}))
               AS repeated_rows
    FROM {table}""" for table, (account_key, date_col) in FACT_KEYS.items())

EXTRACT_REPORT_SQL = f"""
WITH extracts AS (
    SELECT 'training' AS extract_name, DATE '2024-03-01' AS window_start, *
    FROM ({TRAINING_BASE_SQL})
    UNION ALL SELECT 'scoring', DATE '2024-04-01', * FROM ({SCORING_BASE_SQL}))
SELECT extract_name, window_start, DATE '2025-03-31' AS window_end, count(*) AS row_count,
       count(DISTINCT master_account) AS accounts,
       count(*) - count(master_account) AS null_key_rows,
       sum(is_inactive)::BIGINT AS inactive_rows,
       count(*) FILTER ({IS_ELIGIBLE_SQL}) AS eligible_rows
FROM extracts GROUP BY 1, 2
"""

ELIGIBILITY_REJECTS_SQL = f"""
WITH judged AS (
    SELECT master_account,
           CASE WHEN open_time IS NULL THEN 'no_daily_rows' WHEN open_time < 0 THEN 'not_open_yet'
                WHEN customer_category <> 1 THEN 'category'
                WHEN age NOT BETWEEN 16 AND 99 THEN 'age' END AS reason
    FROM ({SCORING_BASE_SQL}) WHERE master_account IS NOT NULL)
SELECT master_account, reason, count(*) AS rejected_rows,
       master_account IN (SELECT master_account FROM judged WHERE reason IS NULL) AS still_scored
FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2
"""

LATE_TRADE_MONTHS_SQL = f"""
SELECT left(account_code, 6) AS master_account,
       date_trunc('month', trading_date)::DATE AS label_month, min(load_date) AS first_load_date,
       (first_load_date - last_day(label_month) - 1)::INT AS days_late, count(*) AS trade_rows
FROM trades WHERE account_code IS NOT NULL AND trading_date {TRAINING_WINDOW}
GROUP BY 1, 2 HAVING days_late > 0
"""

TURNOVER_MISMATCHES_SQL = f"""
WITH traded AS (
    SELECT left(account_code, 6) AS master_account, trading_date AS business_date, count(*) AS n
    FROM trades GROUP BY 1, 2),
reported AS (
    SELECT master_account, report_date AS business_date, true AS has_row,
           sum(total_trading_amount)::DECIMAL(28, 2) AS turnover
    FROM account_daily GROUP BY 1, 2)
SELECT master_account, business_date,
       CASE WHEN has_row IS NULL THEN 'no_daily_row'
            WHEN n > 0 AND coalesce(turnover, 0) <= 0 THEN 'no_turnover'
            WHEN n IS NULL AND turnover > 0 THEN 'no_trades' END AS problem,
       coalesce(n, 0) AS trade_rows, turnover
FROM traded FULL JOIN reported USING (master_account, business_date)
WHERE master_account IS NOT NULL AND business_date {TRAINING_WINDOW} AND problem IS NOT NULL
"""


def _unpivot_numeric_features_sql(features_sql: str, id_columns: str) -> str:
    columns = ("last_trading_time", "open_time", "age", *MONTHLY_MEASURES)
    cast_exprs = ", ".join(
        f"coalesce({column}::DOUBLE, 0) AS {column}" for column in columns
    )
    return f"""
    SELECT {id_columns}, if(name IN {MONTHLY_MEASURES}, name || '_' || month, name) AS feature, value
    FROM (SELECT {id_columns}, month, {cast_exprs} FROM ({features_sql}) WHERE master_account IS NOT NULL)
    UNPIVOT (value FOR name IN ({", ".join(columns)}))
    WHERE name IN {MONTHLY_MEASURES} OR month = 1"""


_FEATURES_BY_LAYOUT_SQL = f"""
SELECT 'overlap' AS layout, * FROM ({TRAINING_FEATURES_SQL})
UNION ALL SELECT 'holdout', * EXCLUDE (role) FROM ({HOLDOUT_FEATURES_SQL}) WHERE role = 'train'
"""

LEAKAGE_AUDIT_SQL = f"""
WITH ranked AS (
    SELECT *, is_inactive = 1 AS idle, (rank() OVER w + count(*) OVER w) / 2 AS midrank
    FROM ({_unpivot_numeric_features_sql(_FEATURES_BY_LAYOUT_SQL, "layout, is_inactive")})
    WINDOW w AS (PARTITION BY layout, feature ORDER BY value))
SELECT layout, feature,
       (avg(midrank) FILTER (idle) - (count(*) FILTER (idle) + 1) / 2)
           / nullif(count(*) FILTER (NOT idle), 0) AS auc,
       coalesce(min(value) FILTER (idle) > max(value) FILTER (NOT idle)
                OR max(value) FILTER (idle) < min(value) FILTER (NOT idle), false)
           AS gives_label_away
FROM ranked GROUP BY 1, 2
"""

FEATURE_DRIFT_SQL = f"""
WITH cells AS MATERIALIZED ({_unpivot_numeric_features_sql(HOLDOUT_FEATURES_SQL, "role")}),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS train FROM cells WHERE role = 'train' GROUP BY 1),
cuts AS MATERIALIZED (
    SELECT feature, list(DISTINCT train[(k * len(train) + 9) // 10]) AS edges
    FROM sorted, range(1, 10) tenths(k) GROUP BY 1),
counts AS (
    SELECT feature, len(list_filter(edges, lambda edge: edge < value)) AS bin,
           count(*) FILTER (role = 'train') AS train, count(*) FILTER (role = 'score') AS score
    FROM cells JOIN cuts USING (feature) GROUP BY 1, 2),
smoothed AS (
    SELECT feature, coalesce(train, 0) + 0.5 AS train, coalesce(score, 0) + 0.5 AS score
    FROM (SELECT feature, unnest(range(len(edges) + 1)) AS bin FROM cuts)
    LEFT JOIN counts USING (feature, bin)),
shares AS (
    SELECT feature, train / sum(train) OVER w AS train, score / sum(score) OVER w AS score
    FROM smoothed WINDOW w AS (PARTITION BY feature))
SELECT * FROM (
    SELECT feature, count(*)::INT AS bins, sum((score - train) * ln(score / train)) AS psi
    FROM shares GROUP BY 1)
JOIN (
    SELECT feature, avg(value) FILTER (role = 'train') AS train_mean,
           avg(value) FILTER (role = 'score') AS score_mean
    FROM cells GROUP BY 1) USING (feature)
"""

_POINT_IN_TIME_CTES = ", ".join(
    f"{table} AS (FROM main.{table} WHERE load_date <= DATE '2025-04-01')"
    for table in FACT_KEYS
)
_ACCOUNT_FEATURE_VALUES_SQL = f"""
SELECT DISTINCT * FROM ({_unpivot_numeric_features_sql(TRAINING_FEATURES_SQL, "master_account")})
WHERE feature <> 'age'
"""

FEATURE_RESTATEMENTS_SQL = f"""
SELECT feature, count(*) AS accounts, count(*) FILTER (change > 0) AS changed_accounts,
       avg(change) AS mean_change, max(change) AS largest_change
FROM (SELECT feature, abs(coalesce(later.value, 0) - coalesce(earlier.value, 0)) AS change
      FROM (WITH {_POINT_IN_TIME_CTES} {_ACCOUNT_FEATURE_VALUES_SQL}) earlier
      FULL JOIN ({_ACCOUNT_FEATURE_VALUES_SQL}) later USING (master_account, feature))
GROUP BY 1
"""
