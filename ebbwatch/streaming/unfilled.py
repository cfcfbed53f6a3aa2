"""Streaming detection of days on which an account placed orders but executed no trades."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE
from ebbwatch.sources.upsert_table import DELETED_COLUMN
from ebbwatch.streaming.base import UpsertStream, is_valid_fact


class UnfilledOrderStream(UpsertStream):
    """Tracks account-days with orders but no trades. A trade, however late, retracts its day.

    A stream-stream join would buffer every row and require a watermark. Aggregating the union of
    both streams keeps only two state values per account-day and tolerates any lateness.
    """

    schema = "master_account string, order_date date, order_events bigint"
    keys = (ACCOUNT, "order_date")

    def __init__(self, orders: DataFrame, trades: DataFrame, folder: str) -> None:
        def to_events(df: DataFrame, is_trade: bool) -> DataFrame:
            return df.filter(is_valid_fact()).select(
                ACCOUNT,
                col(BUSINESS_DATE).alias("order_date"),
                lit(is_trade).alias("is_trade"),
            )

        account_days_df = (
            to_events(orders, False)
            .union(to_events(trades, True))
            .groupBy(*self.keys)
            .agg(
                count_if(~col("is_trade")).alias("order_events"),
                bool_or("is_trade").alias(DELETED_COLUMN),
            )
        )
        super().__init__(account_days_df, folder)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.apply(batch_id, batch_df.filter(col("order_events") > 0))
