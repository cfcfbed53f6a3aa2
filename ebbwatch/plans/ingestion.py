"""Ingestion queries: landing, date-parameterized SQL, upserts and incremental refreshes."""

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.columns import ACCOUNT, LOAD_DATE, MONTH_START
from ebbwatch.jobs.customer_periods import CustomerPeriods
from ebbwatch.jobs.daily_snapshots import DailySnapshots
from ebbwatch.jobs.monthly_activity import MonthlyActivity
from ebbwatch.periods import RunDates
from ebbwatch.plans.defaults import AS_OF
from ebbwatch.runtime import new_scratch_path
from ebbwatch.sources.landing import LandedWarehouse
from ebbwatch.sources.statements import run_statement_file
from ebbwatch.sources.tables import ACCOUNT_DAILY, CUSTOMER_HISTORY
from ebbwatch.sources.warehouse import Source, open_warehouse


def land_fact_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Land the seven fact tables partitioned by month and return per-partition counts."""
    landing_zone = LandedWarehouse(
        open_warehouse(spark, source), new_scratch_path(spark, "landed")
    )
    landing_zone.land()
    return landing_zone.inventory()


def dated_query_extract(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Run a date-parameterized SQL file to get daily totals of accounts, logins and turnover."""
    with resources.as_file(
        resources.files(__package__) / "daily_book_activity.sql"
    ) as path:
        return run_statement_file(
            open_warehouse(spark, source), path, as_of, [ACCOUNT_DAILY]
        )


def daily_snapshot_upsert(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Upsert daily snapshots, keeping one row per account and day.

    Rows are merged in three batches: those loaded before, during and after the previous month.
    """
    snapshots = DailySnapshots(spark, new_scratch_path(spark, "daily-snapshots"))
    snapshots.merge_all(
        _split_by_load_date(open_warehouse(spark, source).read(ACCOUNT_DAILY), as_of)
    )
    return snapshots.read()


def customer_validity_periods(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Merge customer changes into SCD Type 2 validity periods.

    Changes are merged in three batches: those loaded before, during and after the previous month.
    """
    periods = CustomerPeriods(spark, new_scratch_path(spark, "customer-periods"))
    periods.merge_all(
        _split_by_load_date(open_warehouse(spark, source).read(CUSTOMER_HISTORY), as_of)
    )
    return periods.read()


def monthly_activity_refresh(
    spark: SparkSession, source: Source, as_of: date = AS_OF
) -> DataFrame:
    """Build monthly counts as of the first of the month, then refresh with rows loaded later."""
    cutoff_date = RunDates(as_of).forecast_month.start
    table = MonthlyActivity(
        open_warehouse(spark, source), new_scratch_path(spark, "activity")
    )
    table.build(loaded_through=cutoff_date)
    table.refresh(loaded_after=cutoff_date)
    is_refreshed = (col("last_load_date") > cutoff_date).alias("refreshed")
    return table.read().select(
        ACCOUNT,
        MONTH_START,
        "trade_rows",
        "trade_dates",
        "order_quantity",
        is_refreshed,
    )


def _split_by_load_date(df: DataFrame, as_of: date) -> dict[str, DataFrame]:
    label_month = RunDates(as_of).label_month
    return {
        "history": df.filter(col(LOAD_DATE) < label_month.start),
        "last_month": df.filter(label_month.contains(LOAD_DATE)),
        "since": df.filter(col(LOAD_DATE) > label_month.end),
    }
