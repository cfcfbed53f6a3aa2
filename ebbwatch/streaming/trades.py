"""Streaming tables derived from trades: last trade, trading spells and account reactivations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, datediff, inline, struct

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, LABEL, LAST_TRADE
from ebbwatch.operators.activity import drop_null_accounts
from ebbwatch.operators.spells import (
    MAX_GAP_DAYS,
    merge_spells,
    build_spells_by_time_bucket,
    with_lapse_flag,
)
from ebbwatch.periods import Period
from ebbwatch.runtime import cached
from ebbwatch.sources.store import TableStore
from ebbwatch.streaming.base import UpsertStream, is_valid_fact


class LastTradeStream(UpsertStream):
    """Tracks each account's first and last trade dates and its trade count."""

    schema = "master_account string, first_trade_date date, last_trading_date date, trade_rows bigint"
    keys = (ACCOUNT,)

    def __init__(self, trades: DataFrame, folder: str) -> None:
        trade_stats_df = (
            trades.filter(is_valid_fact())
            .groupBy(ACCOUNT)
            .agg(
                F.min(BUSINESS_DATE).alias("first_trade_date"),
                F.max(BUSINESS_DATE).alias(LAST_TRADE),
                count("*").alias("trade_rows"),
            )
        )
        super().__init__(trade_stats_df, folder)


class ReactivationStream(UpsertStream):
    """Tracks the first trade within ``period`` of each account marked inactive in ``labels``.

    The watch list is persisted on the first start, so later label changes do not affect it.
    It is joined after the trades are aggregated to one row per account.
    """

    schema = (
        "master_account string, last_trading_date date, return_date date, days_away int"
    )
    keys = (ACCOUNT,)

    def __init__(
        self, trades: DataFrame, labels: DataFrame, period: Period, folder: str
    ) -> None:
        first_trades_df = (
            drop_null_accounts(trades)
            .filter(period.contains(BUSINESS_DATE))
            .groupBy(ACCOUNT)
            .agg(F.min(BUSINESS_DATE).alias("return_date"))
        )
        super().__init__(first_trades_df, folder)
        store = TableStore(self.spark, folder)
        inactive_df = (
            drop_null_accounts(labels)
            .filter(col(LABEL) == 1)
            .select(ACCOUNT, LAST_TRADE)
        )
        if not store.has("watch_list"):
            store.save("watch_list", inactive_df)
        self.watch_list = store.load("watch_list", inactive_df.schema)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is only committed if the whole batch is consumed, which a join does not guarantee.
        with cached(batch_df):
            reactivated_df = self.watch_list.join(batch_df, ACCOUNT)
            days_inactive = datediff("return_date", LAST_TRADE)
            self.table.apply(
                batch_id, reactivated_df.withColumn("days_away", days_inactive)
            )


class TradingSpellStream(UpsertStream):
    """Sessionizes trades within ``period`` into spells, which late trades may extend or merge.

    The state is one compact row per account, and trades are partially aggregated before the
    shuffle. Each batch replaces only its own accounts' spells, without reading the stored table.
    """

    schema = (
        "master_account string,"
        " spells array<struct<spell_start: date, spell_end: date, trade_rows: bigint>>"
    )
    keys = (ACCOUNT,)

    def __init__(
        self,
        trades: DataFrame,
        period: Period,
        folder: str,
        gap_days: int = MAX_GAP_DAYS,
    ) -> None:
        super().__init__(
            build_spells_by_time_bucket(drop_null_accounts(trades), period, gap_days),
            folder,
        )
        self.gap_days = gap_days

    def read(self) -> DataFrame:
        return self.table.read().select(ACCOUNT, inline("spells"))

    def read_on(self, as_of: date) -> DataFrame:
        """Read the stored spells, flagging those that have lapsed by ``as_of``."""
        return with_lapse_flag(self.read(), as_of, self.gap_days)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        merged_df = merge_spells(
            batch_df.select(ACCOUNT, inline("spells")), self.gap_days
        )
        spells = collect_list(struct("spell_start", "spell_end", "trade_rows"))
        self.table.apply(
            batch_id, merged_df.groupBy(ACCOUNT).agg(spells.alias("spells"))
        )
