"""Table of monthly trade and order counts, refreshed by partition as late rows arrive."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, LOAD_DATE, MONTH_START
from ebbwatch.functions.dates import month_start
from ebbwatch.operators.activity import count_distinct_days, drop_null_accounts
from ebbwatch.operators.reshape import union_tables
from ebbwatch.periods import Period
from ebbwatch.runtime import map_concurrently, materialize_as_parquet
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.tables import ORDER_HISTORY, TRADES, FactTable
from ebbwatch.sources.warehouse import Warehouse

_TABLE_NAME = "monthly_activity"
_SCHEMA = (
    "master_account string, trade_rows bigint, trade_dates bigint, order_quantity bigint,"
    " last_load_date date, month_start date"
)


class MonthlyActivity:
    """The ``monthly_activity`` table, stored as Parquet partitioned by ``month_start``.

    Distinct counts are not additive, so months with new rows are recomputed from the fact tables.
    A refresh never reads the stored table, so it is idempotent and safe to retry after a failure.
    """

    def __init__(self, warehouse: Warehouse, base_dir: str) -> None:
        self.warehouse = warehouse
        self._store = TableStore(warehouse.spark, base_dir)

    def build(self, loaded_through: date = date.max) -> None:
        """Rebuild the full table from rows loaded on or before ``loaded_through``."""
        events_df = _build_events(self.warehouse.facts, loaded_through)
        self._store.save(
            _TABLE_NAME, _aggregate_monthly_counts(events_df), partition_by=MONTH_START
        )

    def refresh(
        self, loaded_after: date, loaded_through: date = date.max
    ) -> list[date]:
        """Overwrite the months affected by rows loaded in the given range, and return them."""
        first_load_date = loaded_after + timedelta(days=1)
        new_events_df = _build_events(
            lambda table: self.warehouse.arrivals(table, first_load_date),
            loaded_through,
        )
        months = sorted(
            row[0] for row in new_events_df.select(month_start()).distinct().collect()
        )
        if months:
            self._replace(
                months,
                materialize_as_parquet(self.recount(months, loaded_through), "recount"),
            )
        return months

    def recount(
        self, months: Sequence[date], loaded_through: date = date.max
    ) -> DataFrame:
        """Recompute the counts for the given months, reading only those months' facts."""

        def read_facts(table: FactTable) -> DataFrame:
            periods = Period.covering(months)
            return reduce(
                DataFrame.union,
                [self.warehouse.facts(table, period) for period in periods],
            )

        return _aggregate_monthly_counts(_build_events(read_facts, loaded_through))

    def read(self) -> DataFrame:
        """Read the counts; ``last_load_date`` is the latest load date of the source rows."""
        return self.warehouse.spark.read.schema(_SCHEMA).parquet(self._path)

    def _replace(self, months: Sequence[date], counts_df: DataFrame) -> None:
        partition_store = TableStore(self.warehouse.spark, self._path)

        def write_partition(month: date) -> None:
            month_df = counts_df.filter(Period(month, month).contains(MONTH_START))
            partition_store.save(f"{MONTH_START}={month}", month_df.drop(MONTH_START))

        map_concurrently(partition_store.spark, write_partition, months)

    @property
    def _path(self) -> str:
        return self._store.path(_TABLE_NAME)


def _build_events(
    read_facts: Callable[[FactTable], DataFrame], loaded_through: date
) -> DataFrame:
    common_columns = (ACCOUNT, BUSINESS_DATE, LOAD_DATE)
    trades_df = read_facts(TRADES).select(*common_columns, lit(True).alias("is_trade"))
    orders_df = read_facts(ORDER_HISTORY).select(*common_columns, "c_order_no")
    is_valid = col(BUSINESS_DATE).isNotNull() & (col(LOAD_DATE) <= loaded_through)
    return drop_null_accounts(union_tables([trades_df, orders_df])).filter(is_valid)


def _aggregate_monthly_counts(events_df: DataFrame) -> DataFrame:
    counts_df = events_df.groupBy(ACCOUNT, month_start()).agg(
        count("is_trade").alias("trade_rows"),
        count_distinct_days(col("is_trade")).alias("trade_dates"),
        count_distinct("c_order_no").alias("order_quantity"),
        F.max(LOAD_DATE).alias("last_load_date"),
    )
    return counts_df.hint("rebalance", MONTH_START)
