"""A common interface for reading the source tables from any storage backend."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, LOAD_DATE
from ebbwatch.periods import Period
from ebbwatch.runtime import map_concurrently
from ebbwatch.sources.tables import LOAN_TABLES, SOURCE_TABLES, FactTable, Table
from ebbwatch.validation import require_columns

_CATALOG_PREFIX = "catalog:"


class Warehouse(ABC):
    """Reads source tables with their declared schemas, failing if a column is missing."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read all rows of a table."""

    def verify(self, tables: Iterable[Table] = SOURCE_TABLES) -> None:
        """Raise an error naming the table and column if any declared column is missing."""
        map_concurrently(self.spark, self.read, tables)

    def facts(self, table: FactTable, period: Period | None = None) -> DataFrame:
        """Return keyed rows dated within ``period``; by default all rows, including null dates."""
        if period is None:
            return table.keyed(self.read(table))
        df = self.read_months(table, period.start, period.end)
        return table.keyed(df.filter(period.contains(table.date_column)))

    def facts_since(self, table: FactTable, since: date) -> DataFrame:
        """Return keyed rows dated on or after ``since``."""
        df = self.read_months(table, since, date.max)
        return table.keyed(df.filter(col(table.date_column) >= since))

    def arrivals(self, table: FactTable, start: date) -> DataFrame:
        """Return keyed rows loaded on or after ``start``."""
        return table.keyed(
            self.read_loads(table, start).filter(col(LOAD_DATE) >= start)
        )

    def loans(self, period: Period | None = None) -> DataFrame:
        """Union the daily loan records of all lending products, keeping duplicates."""
        product_dfs = [
            self.facts(table, period).select(
                ACCOUNT, "loan_code", BUSINESS_DATE, lit(product).alias("product")
            )
            for product, table in LOAN_TABLES.items()
        ]
        return reduce(DataFrame.unionByName, product_dfs)

    def read_months(self, table: FactTable, start: date, end: date) -> DataFrame:
        """Read at least the rows dated in this month range. Override to prune partitions."""
        return self.read(table)

    def read_loads(self, table: FactTable, start: date) -> DataFrame:
        """Read at least the rows loaded on or after ``start``. Override to prune partitions."""
        return self.read(table)


class ParquetWarehouse(Warehouse):
    """Warehouse backed by a directory with one ``<table>.parquet`` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = str(folder).rstrip("/")
        self._checked: set[str] = set()

    def path(self, table: Table) -> str:
        """Return the path of the table."""
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        self._check(table)
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def verify(self, tables: Iterable[Table] = SOURCE_TABLES) -> None:
        map_concurrently(self.spark, self._check, tables)

    def _check(self, table: Table) -> None:
        """Validate the file schema once, as the declared schema reads missing columns as null."""
        if table.name not in self._checked:
            raw_df = self.spark.read.parquet(self.path(table))
            require_columns(raw_df, table.schema.names, table.name)
            self._checked.add(table.name)


class CatalogWarehouse(Warehouse):
    """Warehouse backed by session catalog tables or views, optionally within a namespace."""

    def __init__(self, spark: SparkSession, namespace: str | None = None) -> None:
        super().__init__(spark)
        self.namespace = namespace

    def read(self, table: Table) -> DataFrame:
        name = f"{self.namespace}.{table.name}" if self.namespace else table.name
        return table.conform(self.spark.table(name))


class PointInTimeWarehouse(Warehouse):
    """A point-in-time view of another warehouse that excludes rows loaded after ``day``."""

    def __init__(self, source: Warehouse, day: date) -> None:
        super().__init__(source.spark)
        self.source = source
        self._had_arrived = col(LOAD_DATE) <= day

    def read(self, table: Table) -> DataFrame:
        df = self.source.read(table)
        return df.filter(self._had_arrived) if LOAD_DATE in table.schema.names else df

    def read_months(self, table: FactTable, start: date, end: date) -> DataFrame:
        return self.source.read_months(table, start, end).filter(self._had_arrived)

    def read_loads(self, table: FactTable, start: date) -> DataFrame:
        return self.source.read_loads(table, start).filter(self._had_arrived)

    def verify(self, tables: Iterable[Table] = SOURCE_TABLES) -> None:
        self.source.verify(tables)


Source = str | Warehouse


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Resolve a Parquet directory, ``catalog:<namespace>`` or existing instance to a warehouse."""
    if isinstance(source, Warehouse):
        return source
    if str(source).startswith(_CATALOG_PREFIX):
        return CatalogWarehouse(spark, source.removeprefix(_CATALOG_PREFIX))
    return ParquetWarehouse(spark, source)
