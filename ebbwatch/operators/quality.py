"""Data quality checks for a month's features and labels."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    inline,
    lit,
    when,
)

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, LABEL, LOAD_DATE, TENURE
from ebbwatch.functions.dates import month_start
from ebbwatch.operators import cleaning
from ebbwatch.operators.activity import drop_null_accounts
from ebbwatch.operators.features import FeatureSpec
from ebbwatch.operators.reshape import union_tables
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.tables import CUSTOMER_DIM, FACT_TABLES, FactTable
from ebbwatch.sources.warehouse import Warehouse
from ebbwatch.validation import require_columns


def compute_source_quality(
    warehouse: Warehouse, tables: Sequence[FactTable] = FACT_TABLES
) -> DataFrame:
    """Count null and unknown accounts, invalid dates, late rows and duplicates per fact table."""
    account_defects = reduce(
        DataFrame.unionByName, [_count_account_defects(warehouse, t) for t in tables]
    )
    known_accounts = (
        warehouse.read(CUSTOMER_DIM)
        .select(ACCOUNT, lit(True).alias("known"))
        .distinct()
    )
    has_account = col(ACCOUNT).isNotNull()
    metrics = {
        "row_count": col("row_count"),
        "null_accounts": when(~has_account, col("row_count")),
        "unknown_accounts": when(has_account & col("known").isNull(), col("row_count")),
        "null_dates": col("null_dates"),
        "future_dates": col("future_dates"),
        "late_rows": col("late_rows"),
        "repeated_rows": col("repeated_rows"),
    }
    # Add a placeholder row per table so that empty tables still appear in the report.
    placeholder_df = create_literal_df(
        warehouse.spark, [(t.name,) for t in tables], "source_table string"
    )
    return (
        union_tables(
            [account_defects.join(known_accounts, ACCOUNT, "left"), placeholder_df]
        )
        .groupBy("source_table")
        .agg(
            *[
                coalesce(F.sum(value), lit(0)).alias(name)
                for name, value in metrics.items()
            ]
        )
    )


def _count_account_defects(warehouse: Warehouse, table: FactTable) -> DataFrame:
    """Count defects per account, grouping identical rows first to find duplicates in one scan."""
    dedup_cols = [name for name in table.schema.names if name != LOAD_DATE]
    load_delay_days = datediff(LOAD_DATE, table.date_column)
    distinct_rows = (
        warehouse.read(table)
        .groupBy(*dedup_cols)
        .agg(
            count("*").alias("copies"),
            count_if(load_delay_days < 0).alias("future_dates"),
            count_if(load_delay_days > 1).alias("late_rows"),
        )
    )
    return (
        table.keyed(distinct_rows)
        .groupBy(ACCOUNT)
        .agg(
            lit(table.name).alias("source_table"),
            F.sum("copies").alias("row_count"),
            F.sum(when(col(BUSINESS_DATE).isNull(), col("copies"))).alias("null_dates"),
            F.sum("future_dates").alias("future_dates"),
            F.sum("late_rows").alias("late_rows"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
        )
    )


def extract_report(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Summarize a feature table in one row: window, size, null keys, labels and eligible rows."""
    required_cols = (ACCOUNT, LABEL, TENURE, "customer_category", "age")
    return require_columns(features, required_cols, f"the {spec.name} extract").agg(
        lit(spec.name).alias("extract_name"),
        lit(spec.window.start).alias("window_start"),
        lit(spec.window.end).alias("window_end"),
        count("*").alias("row_count"),
        count_distinct(ACCOUNT).alias("accounts"),
        count_if(col(ACCOUNT).isNull()).alias("null_key_rows"),
        count_if(col(LABEL) == 1).alias("inactive_rows"),
        count_if(cleaning.is_eligible()).alias("eligible_rows"),
    )


def summarize_rejected_accounts(features: DataFrame) -> DataFrame:
    """Count the rows that cleaning rejects, per account and first failed eligibility rule."""
    rules = {
        "no_daily_rows": col(TENURE).isNotNull(),
        "not_open_yet": cleaning.is_open(),
        "category": cleaning.has_modelled_category(),
        "age": cleaning.has_modelled_age(),
    }
    reason = coalesce(
        *[when(~condition.eqNullSafe(True), name) for name, condition in rules.items()]
    )
    reason_counts = [
        expr(
            f"struct('{name}' AS reason, count_if(reason = '{name}') AS rejected_rows)"
        )
        for name in rules
    ]
    accounts = (
        drop_null_accounts(features)
        .select(ACCOUNT, reason.alias("reason"))
        .groupBy(ACCOUNT)
        .agg(
            array(*reason_counts).alias("tallies"),
            bool_or(col("reason").isNull()).alias("still_scored"),
        )
    )
    reasons_df = accounts.select(ACCOUNT, inline("tallies"), "still_scored")
    return reasons_df.filter(col("rejected_rows") > 0)


def find_late_trade_months(trades: DataFrame) -> DataFrame:
    """Find account-months whose trades all loaded after the run on the first of the next month."""
    account_months = (
        drop_null_accounts(trades)
        .groupBy(ACCOUNT, month_start().alias("label_month"))
        .agg(F.min(LOAD_DATE).alias("first_load_date"), count("*").alias("trade_rows"))
    )
    days_late = datediff("first_load_date", add_months("label_month", 1)).alias(
        "days_late"
    )
    delays = account_months.select(
        ACCOUNT, "label_month", "first_load_date", days_late, "trade_rows"
    )
    return delays.filter(col("days_late") > 0)


def find_turnover_mismatches(trades: DataFrame, daily: DataFrame) -> DataFrame:
    """Find account-days where the trades do not reconcile with the reported turnover."""
    combined_df = union_tables(
        [
            trades.select(ACCOUNT, BUSINESS_DATE, lit(True).alias("is_trade")),
            daily.select(ACCOUNT, BUSINESS_DATE, "total_trading_amount"),
        ]
    )
    trade_count = count("is_trade")
    turnover = F.sum("total_trading_amount")
    mismatch_type = (
        when(trade_count == count("*"), "no_daily_row")
        .when((trade_count > 0) & (turnover.isNull() | (turnover <= 0)), "no_turnover")
        .when((trade_count == 0) & (turnover > 0), "no_trades")
    )
    return (
        drop_null_accounts(combined_df)
        .groupBy(ACCOUNT, BUSINESS_DATE)
        .agg(
            mismatch_type.alias("problem"),
            trade_count.alias("trade_rows"),
            turnover.alias("turnover"),
        )
        .filter(col("problem").isNotNull())
    )
