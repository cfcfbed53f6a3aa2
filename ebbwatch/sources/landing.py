"""Landing zone for fact tables, partitioned by month so that reads can prune partitions."""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, LOAD_DATE
from ebbwatch.functions.dates import year_month
from ebbwatch.runtime import create_literal_df, map_concurrently
from ebbwatch.sources import files
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.tables import FACT_TABLES, FactTable, Table
from ebbwatch.sources.warehouse import Warehouse
from ebbwatch.validation import InvalidInputError

PARTITION_COLUMN = "folder"
NO_ACCOUNT = "no_account"
NO_DATE = "no_date"
FUTURE_DATE = "future_date"

_BATCH_COLUMN = "loaded_from"


def landing_partition() -> Column:
    """Return a keyed row's partition value: its month, or the first matching quarantine reason."""
    return (
        when(col(ACCOUNT).isNull() | (col(ACCOUNT) == ""), NO_ACCOUNT)
        .when(col(BUSINESS_DATE).isNull(), NO_DATE)
        .when(col(BUSINESS_DATE) > col(LOAD_DATE), FUTURE_DATE)
        .otherwise(year_month())
    )


class LandedWarehouse(Warehouse):
    """Warehouse that reads facts from ``<table>/loaded_from=<day>/folder=<month or reason>``.

    Each batch holds the rows loaded from its start date up to, but excluding, that of the next
    batch. Non-fact tables are read from ``source``. Quarantined rows remain part of their table,
    so results match those computed on the raw tables.
    """

    def __init__(self, source: Warehouse, folder: str) -> None:
        super().__init__(source.spark)
        self.source = source
        self.folder = str(folder)

    def land(
        self, tables: Sequence[FactTable] = FACT_TABLES, resume: bool = False
    ) -> None:
        """Incrementally ingest new rows from ``source``, leaving older batches untouched.

        The latest load date may be incomplete, so it gets its own batch, which the next run
        overwrites. Repeated or interrupted runs therefore neither lose nor duplicate rows.
        Facts arrive in load order, so each task covers few months and no shuffle is needed.
        With ``resume``, tables that have already been fully landed are skipped.
        """
        self.source.verify(tables)
        pending = [table for table in tables if not (resume and self._is_landed(table))]
        map_concurrently(self.spark, self._land_table, pending)

    def landed(self, table: FactTable, loaded_from: date = date.min) -> DataFrame:
        """Read a landed table with its declared, master account and partition columns.

        Batches that end before ``loaded_from`` are pruned.
        """
        if not self._is_landed(table):
            raise InvalidInputError(
                f"{self.folder} holds no landed table named {table.name}"
            )
        extra_columns = [
            name
            for name in (ACCOUNT, PARTITION_COLUMN)
            if name not in table.schema.names
        ]
        schema = StructType(
            [
                *table.schema,
                *[StructField(name, StringType()) for name in extra_columns],
            ]
        )
        batch_dates = self._batch_days(table)
        if not batch_dates:
            return create_literal_df(self.spark, [], schema.toDDL())
        start_index = max(bisect_right(batch_dates, loaded_from) - 1, 0)
        partitions = [f"{_BATCH_COLUMN}={day}" for day in batch_dates[start_index:]]
        return (
            self._batches(table)
            .load_partitions(partitions, schema)
            .select(*schema.names)
        )

    def inventory(self, tables: Sequence[FactTable] = FACT_TABLES) -> DataFrame:
        """Count rows and distinct accounts per table and partition."""
        key_dfs = [
            self.landed(table).select(
                lit(table.name).alias("source_table"), PARTITION_COLUMN, ACCOUNT
            )
            for table in tables
        ]
        return (
            reduce(DataFrame.union, key_dfs)
            .groupBy("source_table", PARTITION_COLUMN)
            .agg(
                count("*").alias("row_count"), count_distinct(ACCOUNT).alias("accounts")
            )
        )

    def read(self, table: Table) -> DataFrame:
        if table not in FACT_TABLES:
            return self.source.read(table)
        return self.landed(table).select(*table.schema.names)

    def read_months(self, table: FactTable, start: date, end: date) -> DataFrame:
        partition_col = col(PARTITION_COLUMN)
        in_months = partition_col.between(
            *[f"{day.year:04}{day.month:02}" for day in (start, end)]
        )
        pruned_df = self.landed(table).filter(
            in_months | partition_col.isin(NO_ACCOUNT, FUTURE_DATE)
        )
        return pruned_df.select(*table.schema.names)

    def read_loads(self, table: FactTable, start: date) -> DataFrame:
        return self.landed(table, loaded_from=start).select(*table.schema.names)

    def _land_table(self, table: FactTable) -> None:
        store = self._batches(table)
        batch_dates = self._batch_days(table)
        df = (
            self.source.arrivals(table, batch_dates[-1])
            if batch_dates
            else self.source.facts(table)
        )
        df = df.withColumn(PARTITION_COLUMN, landing_partition()).drop(BUSINESS_DATE)
        min_date, max_date = df.agg(F.min(LOAD_DATE), F.max(LOAD_DATE)).first()
        if max_date:
            start = batch_dates[-1] if batch_dates else min_date
            load_date = col(LOAD_DATE)
            if start < max_date:
                store.save(
                    f"{_BATCH_COLUMN}={start}",
                    df.filter(load_date < max_date),
                    PARTITION_COLUMN,
                )
            store.save(
                f"{_BATCH_COLUMN}={max_date}",
                df.filter(load_date == max_date),
                PARTITION_COLUMN,
            )
        files.mark_finished(self.spark, store.folder)

    def _is_landed(self, table: FactTable) -> bool:
        return files.is_finished(self.spark, self._batches(table).folder)

    def _batches(self, table: FactTable) -> TableStore:
        return TableStore(self.spark, f"{self.folder}/{table.name}")

    def _batch_days(self, table: FactTable) -> list[date]:
        return [
            date.fromisoformat(name.partition("=")[2])
            for name in self._batches(table).names()
        ]
