"""Streaming file source and base classes for incrementally maintained tables.

Late data is always accepted, so no stream sets a watermark and state is never evicted. State is
kept off-heap in RocksDB unless the session configures its own state store provider.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ebbwatch.columns import ACCOUNT, BUSINESS_DATE, LOAD_DATE
from ebbwatch.sources import files
from ebbwatch.sources.tables import FactTable, Table
from ebbwatch.sources.upsert_table import UpsertTable

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_settings_lock = threading.Lock()


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``inbox``, oldest first, adding key columns to fact tables."""
    files.ensure_dir(spark, str(inbox))
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(str(inbox))
    return table.keyed(df) if isinstance(table, FactTable) else df


def is_valid_fact() -> Column:
    """Match keyed rows with a non-null account and a business date on or before the load date."""
    return col(ACCOUNT).isNotNull() & (col(BUSINESS_DATE) <= col(LOAD_DATE))


class CheckpointedStream(ABC):
    """A resumable stream that stores its output and checkpoint under one directory."""

    def __init__(self, df: DataFrame, folder: str) -> None:
        self.rows = df
        self.folder = str(folder)
        self.spark = df.sparkSession

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output written so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return a writer configured with the sink and output mode."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query with a Spark trigger, such as ``processingTime="1 hour"``."""
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        with _session_defaults(self.spark, _STATE_DEFAULTS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def run(self, interval: str | None = None) -> None:
        """Process all available data and stop, or keep running if ``interval`` is given."""
        query = (
            self.start(processingTime=interval)
            if interval
            else self.start(availableNow=True)
        )
        query.awaitTermination()


class UpsertStream(CheckpointedStream):
    """Upserts each micro-batch into a keyed table, using the batch ID as the table version.

    Spark replays a batch with the same ID after a restart, so no row is lost or counted twice.
    """

    schema: str
    keys: tuple[str, ...]

    def __init__(self, df: DataFrame, folder: str) -> None:
        super().__init__(df, folder)
        self.table = UpsertTable(self.spark, f"{folder}/table", self.schema, self.keys)

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's upserts and deletes to the table."""
        self.table.apply(batch_id, batch_df)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(self._store)


@contextmanager
def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set defaults for unset configs while a query starts and copies the config."""
    with _settings_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
