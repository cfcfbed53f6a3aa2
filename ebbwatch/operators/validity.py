"""Latest-record deduplication and slowly changing (SCD Type 2) customer attributes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, desc, lag, struct, when

from ebbwatch.columns import ACCOUNT, LOAD_DATE, PROFILE_COLUMNS

VALID_FROM, VALID_TO = "valid_from", "valid_to"


def get_latest_records(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest loaded row per key, breaking ties by greatest values (nulls sort lowest).

    This is a total ordering, so the result does not depend on input order or duplicate rows.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, LOAD_DATE)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(struct(LOAD_DATE, *value_cols)).alias("winner")
    )
    return latest_df.select(*key_cols, "winner.*").select(*df.columns)


def get_profiles_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return each account's profile in effect on ``as_of``, using its latest loaded correction."""
    latest_version = F.max(struct(VALID_FROM, LOAD_DATE, *PROFILE_COLUMNS)).alias(
        "latest"
    )
    accounts = (
        history.filter(col(VALID_FROM) <= as_of).groupBy(ACCOUNT).agg(latest_version)
    )
    return accounts.select(ACCOUNT, *[f"latest.{name}" for name in PROFILE_COLUMNS])


def with_validity_periods(changes: DataFrame) -> DataFrame:
    """Flag profile changes with ``starts_period`` and set their inclusive ``valid_to`` date.

    ``changes`` has one row per account and day, so the number of days bounds each window partition.
    """
    account_window = Window.partitionBy(ACCOUNT).orderBy(VALID_FROM)
    profile = struct(*PROFILE_COLUMNS)
    starts_period = col("starts_period")
    later_rows_window = account_window.orderBy(desc(VALID_FROM)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    next_start = F.min(when(starts_period, col(VALID_FROM))).over(later_rows_window)
    flagged_df = changes.withColumn(
        "starts_period", ~profile.eqNullSafe(lag(profile).over(account_window))
    )
    return flagged_df.withColumn(VALID_TO, when(starts_period, date_sub(next_start, 1)))
