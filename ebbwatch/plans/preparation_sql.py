"""DuckDB SQL equivalents of :mod:`ebbwatch.plans.preparation`, using the default dates.

The queries operate on long-format tables. Each wide-format row appears once per month, so
statistics grouped by month match those of the corresponding wide columns.
"""

from ebbwatch.columns import MONTHLY_MEASURES, PROFILE_COLUMNS
from ebbwatch.plans.features_sql import (
    HOLDOUT_BASE_SQL,
    SCORING_BASE_SQL,
    SCORING_FEATURES_SQL,
    TRAINING_FEATURES_SQL,
)

IS_ELIGIBLE_SQL = "open_time >= 0 AND customer_category = 1 AND age > 15 AND age < 100"

_LEADING_COLUMNS = ("last_trading_time", "open_time", *PROFILE_COLUMNS)
_TRAILING_COLUMNS = (
    "last_trading_year",
    "last_trading_month",
    "last_trading_day",
    "age_group",
)
_INPUT_COLUMNS = (*_LEADING_COLUMNS, *MONTHLY_MEASURES, *_TRAILING_COLUMNS)


def _clean_features_sql(features_sql: str) -> str:
    measure_exprs = ", ".join(
        f"coalesce({name}::DOUBLE, 0) AS {name}" for name in MONTHLY_MEASURES
    )
    return f"""
    SELECT master_account, last_trading_time, open_time, is_inactive, age,
           CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 ELSE -999 END AS gender,
           if(branch_code = 'unknown', '-999', branch_code) AS branch_code,
           if(channel = 'unknown', '-999', channel) AS channel, customer_category,
           month, {measure_exprs},
           year(last_trading_date)::INT AS last_trading_year,
           month(last_trading_date)::INT AS last_trading_month,
           day(last_trading_date)::INT AS last_trading_day,
           CASE WHEN age < 30 THEN 0 WHEN age < 50 THEN 1 WHEN age < 60 THEN 2 WHEN age < 80 THEN 3
                ELSE -999 END AS age_group
    FROM ({features_sql}) WHERE {IS_ELIGIBLE_SQL}"""


def _category_index_sql(column: str) -> str:
    return f"coalesce(list_position({column}s, {column}) - 1, len({column}s))::INT AS {column}"


def _encoded(table: str) -> str:
    return f"""
    SELECT {table}.* REPLACE ({_category_index_sql("branch_code")}, {_category_index_sql("channel")})
    FROM {table}, (SELECT list_sort(list(DISTINCT branch_code)) AS branch_codes,
                          list_sort(list(DISTINCT channel)) AS channels FROM training)"""


def _standardize_sql(column_names: tuple[str, ...]) -> str:
    return ", ".join(
        f"(e.{name} - s.{name}.mean) / if(s.{name}.deviation = 0, 1, s.{name}.deviation) AS {name}"
        for name in column_names
    )


CLEAN_FEATURES_SQL = _clean_features_sql(TRAINING_FEATURES_SQL)
CLEAN_SCORING_SQL = _clean_features_sql(SCORING_FEATURES_SQL)

_MOMENTS_SQL = ", ".join(
    f"struct_pack(mean := avg({name}), deviation := stddev_pop({name})) AS {name}"
    for name in _INPUT_COLUMNS
)
_FITTED_CTES = f"""
WITH training AS MATERIALIZED ({CLEAN_FEATURES_SQL}),
encoded AS MATERIALIZED ({_encoded("training")}),
moments AS (SELECT month, {_MOMENTS_SQL} FROM encoded GROUP BY month)
"""

ENCODED_FEATURES_SQL = f"{_FITTED_CTES} SELECT * FROM encoded"

PREPARED_TRAINING_SQL = f"""
{_FITTED_CTES}
SELECT master_account, is_inactive, {_standardize_sql(_LEADING_COLUMNS)}, month, {_standardize_sql(MONTHLY_MEASURES)},
       {_standardize_sql(_TRAILING_COLUMNS)}
FROM encoded e JOIN moments s USING (month)
"""

PREPARED_SCORING_SQL = f"""
{_FITTED_CTES}, scoring AS ({CLEAN_SCORING_SQL})
SELECT master_account, {_standardize_sql(_LEADING_COLUMNS)}, month, {_standardize_sql(MONTHLY_MEASURES)}, {_standardize_sql(_TRAILING_COLUMNS)}
FROM ({_encoded("scoring")}) e JOIN moments s USING (month)
"""

SCALER_STATISTICS_SQL = f"""
{_FITTED_CTES}, listed AS (
    SELECT *, name IN {MONTHLY_MEASURES} AS is_monthly
    FROM moments UNPIVOT (moment FOR name IN ({", ".join(_INPUT_COLUMNS)})))
SELECT if(is_monthly, name || '_' || month, name) AS feature,
       (row_number() OVER (ORDER BY list_position({list(_INPUT_COLUMNS)}, name), month) - 1)::INT
           AS feature_index,
       moment.mean AS mean, moment.deviation AS deviation,
       if(moment.deviation = 0, 1, moment.deviation) AS divisor
FROM listed WHERE is_monthly OR month = 1
"""

TRAINING_VECTOR_ENTRIES_SQL = f"""
SELECT master_account,
       (dense_rank() OVER (ORDER BY list_position({list(_INPUT_COLUMNS)}, name), month) - 1)::INT
           AS feature_index,
       value
FROM ({PREPARED_TRAINING_SQL}) UNPIVOT (value FOR name IN ({", ".join(_INPUT_COLUMNS)}))
WHERE name IN {MONTHLY_MEASURES} OR month = 1
"""

CATEGORY_CODES_SQL = f"""
WITH sides AS (
    SELECT true AS in_training, branch_code, channel
    FROM ({HOLDOUT_BASE_SQL}) WHERE {IS_ELIGIBLE_SQL}
    UNION ALL SELECT false, branch_code, channel FROM ({SCORING_BASE_SQL}) WHERE {IS_ELIGIBLE_SQL}),
counted AS (
    SELECT column_name, if(text = 'unknown', '-999', text) AS category_value,
           count(*) FILTER (in_training) AS training_rows,
           count(*) FILTER (NOT in_training) AS scoring_rows
    FROM sides UNPIVOT (text FOR column_name IN (branch_code, channel)) GROUP BY 1, 2)
SELECT column_name, category_value,
       (SELECT count(*) FROM counted other
        WHERE other.column_name = this.column_name AND other.training_rows > 0
          AND (other.category_value < this.category_value OR this.training_rows = 0))::INT AS code,
       training_rows, scoring_rows
FROM counted this
"""
