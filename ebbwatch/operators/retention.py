"""Retention analysis: inactivity breakdowns, assets at risk and outreach call lists.

``labels`` is the output of :func:`ebbwatch.operators.activity.build_inactivity_labels`. Facts are
always aggregated to one row per account before they are joined to it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    inline,
    length,
    lit,
    row_number,
    struct,
    substr,
    when,
)

from ebbwatch.columns import (
    ACCOUNT,
    BUSINESS_DATE,
    LABEL,
    LAST_TRADE,
    PREDICTION,
    PROBABILITY,
    PROFILE_COLUMNS,
)
from ebbwatch.functions.money import MONEY_TYPE
from ebbwatch.functions.recode import UNKNOWN, age_band_name
from ebbwatch.operators.activity import (
    get_active_accounts,
    count_distinct_days,
    drop_null_accounts,
    inactivity_counts,
    inactivity_rate,
)
from ebbwatch.operators.profiles import with_branch
from ebbwatch.periods import Period
from ebbwatch.sources.tables import LOAN_TABLES

CALLS_PER_BRANCH = 20


def by_segment(labels: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate inactivity per value of each customer attribute, and overall.

    An account with several profiles counts once in each distinct segment it belongs to.
    """
    segments = {name: col(name) for name in PROFILE_COLUMNS if name != "age"}
    segments |= {"age_group": age_band_name("age"), "all": lit("all")}
    segment_structs = [
        struct(
            lit(name).alias("attribute"), coalesce(value, lit(UNKNOWN)).alias("segment")
        )
        for name, value in segments.items()
    ]
    return (
        labels.join(customers.distinct(), ACCOUNT, "left")
        .select(ACCOUNT, LABEL, inline(array(*segment_structs)))
        .distinct()
        .groupBy("attribute", "segment")
        .agg(*inactivity_counts(), inactivity_rate())
    )


def by_loan_mix(labels: DataFrame, loans: DataFrame) -> DataFrame:
    """Aggregate inactivity and distinct loans per combination of lending products used."""
    product_flags = {
        f"has_{product}": col("product") == product for product in LOAN_TABLES
    }
    per_loan = loans.groupBy(ACCOUNT, "loan_code").agg(
        *[bool_or(condition).alias(name) for name, condition in product_flags.items()]
    )
    borrowers = per_loan.groupBy(ACCOUNT).agg(
        *[bool_or(name).alias(name) for name in product_flags],
        count("loan_code").alias("loans"),
    )
    return (
        labels.join(borrowers, ACCOUNT, "left")
        .fillna({**dict.fromkeys(product_flags, False), "loans": 0})
        .groupBy(*product_flags)
        .agg(*inactivity_counts(), inactivity_rate(), F.sum("loans").alias("loans"))
    )


def by_sub_account(trades: DataFrame, window: Period, label_month: Period) -> DataFrame:
    """Count inactive sub-accounts per suffix, and those masked by the master account's label.

    An inactive sub-account is ``hidden`` if another one under the same master account traded.
    ``trades`` must cover both periods.
    """
    suffix = substr("account_code", length(ACCOUNT) + 1).alias("suffix")
    sub_accounts = trades.groupBy(ACCOUNT, suffix).agg(
        bool_or(window.contains(BUSINESS_DATE)).alias("in_window"),
        bool_or(label_month.contains(BUSINESS_DATE)).alias("traded"),
    )
    active_masters = get_active_accounts(
        trades.filter(label_month.contains(BUSINESS_DATE))
    )
    is_inactive = ~col("traded")
    return (
        drop_null_accounts(sub_accounts)
        .filter("in_window")
        .join(active_masters.withColumn("master_traded", lit(True)), ACCOUNT, "left")
        .groupBy("suffix")
        .agg(
            count("*").alias("sub_accounts"),
            count_if(is_inactive).alias("inactive"),
            count_if(is_inactive & col("master_traded")).alias("hidden"),
        )
    )


def assets_by_branch(
    labels: DataFrame, customers: DataFrame, navs: DataFrame
) -> DataFrame:
    """Sum NAV per branch for all accounts and for inactive ones, treating missing NAV as 0."""
    zero = lit(0).cast(MONEY_TYPE)
    nav = coalesce("nav", zero)
    return (
        with_branch(labels, customers)
        .join(navs, ACCOUNT, "left")
        .groupBy("branch_code")
        .agg(
            *inactivity_counts(),
            F.sum(nav).alias("total_nav"),
            F.sum(when(col(LABEL) == 1, nav).otherwise(zero)).alias("inactive_nav"),
        )
    )


def find_engaged_inactive_accounts(
    labels: DataFrame, daily: DataFrame, orders: DataFrame
) -> DataFrame:
    """Find inactive accounts with a login, deposit or order. Pass a single month of facts."""
    activity_days = daily.groupBy(ACCOUNT).agg(
        count_distinct_days(col("is_login") == 1).alias("login_days"),
        count_distinct_days(col("total_cash_in") > 0).alias("deposit_days"),
    )
    order_counts = orders.groupBy(ACCOUNT).agg(
        count_distinct("c_order_no").alias("order_quantity")
    )
    engagement_cols = ["login_days", "deposit_days", "order_quantity"]
    return (
        labels.filter(col(LABEL) == 1)
        .select(ACCOUNT, LAST_TRADE)
        .join(activity_days, ACCOUNT, "left")
        .join(order_counts, ACCOUNT, "left")
        .fillna(0, engagement_cols)
        .filter(greatest(*engagement_cols) > 0)
    )


def build_call_list(
    predictions: DataFrame,
    customers: DataFrame,
    navs: DataFrame,
    calls_per_branch: int = CALLS_PER_BRANCH,
) -> DataFrame:
    """Return each branch's top predicted-inactive accounts by NAV, excluding those with no NAV.

    Spark keeps only each task's top ``calls_per_branch`` rows per branch before the window shuffle,
    so a skewed branch is never shuffled to one task in full.
    """
    flagged_accounts = (
        predictions.filter(col(PREDICTION) == 1)
        .groupBy(ACCOUNT)
        .agg(F.max(PROBABILITY).alias(PROBABILITY))
    )
    nav_rank_window = Window.partitionBy("branch_code").orderBy(desc("nav"), ACCOUNT)
    return (
        with_branch(flagged_accounts.join(navs, ACCOUNT), customers)
        .withColumn("call_rank", row_number().over(nav_rank_window))
        .filter(col("call_rank") <= calls_per_branch)
        .select("branch_code", "call_rank", ACCOUNT, PROBABILITY, "nav")
    )
