"""Sessionize trades into spells: maximal runs of an account's trades with no long gap."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE
from ebbwatch.functions.dates import recency_days
from ebbwatch.periods import Period

MAX_GAP_DAYS = 30


def build_single_day_spells(trades: DataFrame) -> DataFrame:
    """Build a one-day spell per account and trading day, as input to :func:`merge_spells`."""
    return trades.groupBy(ACCOUNT, col(BUSINESS_DATE).alias("spell_start")).agg(
        F.max(BUSINESS_DATE).alias("spell_end"), count("*").alias("trade_rows")
    )


def build_spells_by_time_bucket(
    trades: DataFrame, period: Period, max_gap_days: int
) -> DataFrame:
    """Build a ``spells`` array per account, with one spell per non-empty time bucket of the period.

    A bucket is too short to contain a gap above ``max_gap_days``, so its first trade, last trade
    and trade count fully describe it. The aggregate is therefore fixed-width and can be used as
    streaming state.
    """
    bucket_sql = (
        f"datediff({BUSINESS_DATE}, DATE '{period.start}') div {max_gap_days + 1}"
    )
    spell_exprs = [
        f"""struct(min(if(stretch = {n}, {BUSINESS_DATE}, NULL)) AS spell_start,
                   max(if(stretch = {n}, {BUSINESS_DATE}, NULL)) AS spell_end,
                   count_if(stretch = {n}) AS trade_rows)"""
        for n in range((period.end - period.start).days // (max_gap_days + 1) + 1)
    ]
    return (
        trades.filter(period.contains(BUSINESS_DATE))
        .withColumn("stretch", expr(bucket_sql))
        .groupBy(ACCOUNT)
        .agg(expr(f"array({', '.join(spell_exprs)}) AS spells"))
        .withColumn("spells", F.filter("spells", lambda spell: spell.trade_rows > 0))
    )


def merge_spells(spells: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """Merge an account's spells that overlap or are at most ``max_gap_days`` apart.

    Each window partition has about one row per trading day, regardless of trade volume.
    """
    account_window = Window.partitionBy(ACCOUNT).orderBy("spell_start", "spell_end")
    prev_max_end = F.max("spell_end").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "after_gap", datediff("spell_start", prev_max_end) > max_gap_days
        )
        .withColumn("spell", count_if("after_gap").over(account_window))
        .groupBy(ACCOUNT, "spell")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("trade_rows").alias("trade_rows"),
        )
        .drop("spell")
    )


def with_lapse_flag(
    spells: DataFrame, as_of: date, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Add ``has_lapsed``, true for spells that no trade on or after ``as_of`` could extend."""
    return spells.withColumn(
        "has_lapsed", recency_days("spell_end", as_of) > max_gap_days
    )
