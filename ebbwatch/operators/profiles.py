"""Non-trading account attributes: customer profile, tenure, branch and net asset value (NAV)."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    max_by,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, LOAD_DATE, PROFILE_COLUMNS, TENURE
from ebbwatch.functions.accounts import (
    ATTRIBUTE_DEFAULTS,
    attribute_or_default,
    category_code,
)
from ebbwatch.functions.dates import tenure_years

_NUM_SALT_BUCKETS = 1024


def deduplicate_profiles(customers: DataFrame) -> DataFrame:
    """Drop exact duplicate profiles. Conflicting profiles for the same account are all kept."""
    return customers.select(ACCOUNT, *PROFILE_COLUMNS).distinct()


def fill_profile_defaults(profiles: DataFrame) -> DataFrame:
    """Fill missing attributes with defaults and encode the customer category."""
    filled_cols = {name: attribute_or_default(name) for name in ATTRIBUTE_DEFAULTS}
    return profiles.withColumns(
        {**filled_cols, "customer_category": category_code("customer_category")}
    )


def with_profiles(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each account to its distinct profiles, using defaults for unmatched accounts."""
    return fill_profile_defaults(
        accounts.join(deduplicate_profiles(customers), ACCOUNT, "left")
    )


def get_profiles_with_counts(customers: DataFrame) -> DataFrame:
    """Return distinct profiles with defaults filled and the profile count of their account.

    Counts are aggregated and joined back on a salted key to avoid skew: a window or an unsalted
    join would send all profiles of one account, or all with a null account, to a single task.
    """
    salt = pmod(xxhash64(*PROFILE_COLUMNS), lit(_NUM_SALT_BUCKETS)).alias("salt")
    profiles = deduplicate_profiles(customers).withColumn("part", struct(ACCOUNT, salt))
    profile_count = (
        F.sum("count").over(Window.partitionBy(f"part.{ACCOUNT}")).alias("profiles")
    )
    counts = profiles.groupBy("part").count().select("part", profile_count)
    return fill_profile_defaults(profiles.join(counts, "part").drop("part"))


def get_opening_dates(daily: DataFrame) -> DataFrame:
    """Return each account's earliest opening date. Pass the full history, as reopening resets it."""
    return daily.groupBy(ACCOUNT).agg(F.min("open_date").alias("open_date"))


def compute_tenure(daily: DataFrame, end_date: date) -> DataFrame:
    """Return each account's earliest opening date and its tenure in years at ``end_date``."""
    return get_opening_dates(daily).withColumn(
        TENURE, tenure_years("open_date", end_date)
    )


def with_open_date(accounts: DataFrame, daily: DataFrame) -> DataFrame:
    """Add the ``open_date`` and ``has_daily`` columns needed to compute tenure."""
    return accounts.join(
        get_opening_dates(daily).withColumn("has_daily", lit(True)), ACCOUNT, "left"
    )


def tenure_or_null(end_date: date) -> Column:
    """Return tenure in years at ``end_date``, or null for an account without daily rows."""
    return when(col("has_daily"), tenure_years("open_date", end_date))


def with_tenure(accounts: DataFrame, daily: DataFrame, end_date: date) -> DataFrame:
    """Add the tenure column without the intermediate columns used to compute it."""
    return with_open_date(accounts, daily).select(
        *accounts.columns, tenure_or_null(end_date).alias(TENURE)
    )


def with_branch(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add one branch per account to avoid double counting, using the lowest code on conflict."""
    branches = customers.groupBy(ACCOUNT).agg(F.min("branch_code").alias("branch_code"))
    joined_df = accounts.join(branches, ACCOUNT, "left")
    return joined_df.withColumn("branch_code", attribute_or_default("branch_code"))


def get_latest_nav(daily: DataFrame, end_date: date) -> DataFrame:
    """Return each account's latest non-null NAV up to ``end_date``, breaking ties by load date.

    Business date, load date and NAV are packed into one numeric sort key so that Spark can use hash
    aggregation. Taking the maximum of a struct would sort all daily rows.
    """
    valid_df = daily.filter(col("nav").isNotNull() & (col(BUSINESS_DATE) <= end_date))
    date_key = unix_date(BUSINESS_DATE) * 2**32 + unix_date(LOAD_DATE)
    sort_key = date_key.cast("decimal(19, 0)") * 10**17 + col("nav")
    return valid_df.groupBy(ACCOUNT).agg(max_by("nav", sort_key).alias("nav"))
