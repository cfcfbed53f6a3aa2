"""A keyed table on plain Parquet that lets streams and merges upsert only the changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from ebbwatch.runtime import create_literal_df
from ebbwatch.sources.store import TableStore

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "version"


class UpsertTable:
    """A merge-on-read table made of the latest snapshot and the versioned change sets after it.

    Write cost depends on the size of the change set, not of the table. Writes become visible
    atomically and are idempotent per version. Every ``compact_every`` versions, the changes are
    compacted into a new snapshot, which bounds the read cost. Keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 20,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.compact_every = compact_every
        self._changes = TableStore(spark, f"{folder}/changes")
        self._snapshots = TableStore(spark, f"{folder}/snapshots")

    def next_version(self) -> int:
        """Return the next change set version, for writers that do not track their own."""
        return max(_versions(self._changes), default=-1) + 1

    def apply(self, version: int, changes_df: DataFrame) -> None:
        """Upsert one row per key, or delete the key where ``_deleted`` is true."""
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, lit(False))
        self._changes.save(_version_dir_name(version), changes_df)
        if (version + 1) % self.compact_every == 0 and not self._snapshots.has(
            _version_dir_name(version)
        ):
            self._snapshots.save(_version_dir_name(version), self.read(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        base_version = max(_versions(self._snapshots, version), default=-1)
        if base_version < 0:
            snapshot_df = create_literal_df(self.spark, [], self.schema)
        else:
            snapshot_df = self._snapshots.load(
                _version_dir_name(base_version), self.schema
            )
        change_dirs = [
            _version_dir_name(v)
            for v in _versions(self._changes, version)
            if v > base_version
        ]
        if not change_dirs:
            return snapshot_df

        changes_df = self._changes.load_partitions(
            change_dirs,
            f"{self.schema}, {DELETED_COLUMN} boolean, {_VERSION_COLUMN} bigint",
        )
        latest_window = Window.partitionBy(*self.keys).orderBy(desc(_VERSION_COLUMN))
        is_current = (row_number().over(latest_window) == 1) & ~col(DELETED_COLUMN)
        upserts_df = changes_df.withColumn("_current", is_current).filter("_current")
        unchanged_df = snapshot_df.join(changes_df, self.keys, "left_anti")
        return upserts_df.select(*snapshot_df.columns).unionByName(unchanged_df)

    def superseded(self) -> list[str]:
        """Return directories no longer needed by reads or restarts, for a retention job to delete.

        Only those covered by the second-latest snapshot qualify, because a restart may replay the
        version of the latest one.
        """
        snapshot_versions = _versions(self._snapshots)
        if len(snapshot_versions) < 2:
            return []
        compacted_versions = [
            v for v in _versions(self._changes) if v <= snapshot_versions[-2]
        ]
        return [
            *[
                self._snapshots.path(_version_dir_name(v))
                for v in snapshot_versions[:-2]
            ],
            *[self._changes.path(_version_dir_name(v)) for v in compacted_versions],
        ]


def _version_dir_name(version: int) -> str:
    return f"{_VERSION_COLUMN}={version}"


def _versions(store: TableStore, max_version: int | None = None) -> list[int]:
    versions = sorted(int(name.partition("=")[2]) for name in store.names())
    return [v for v in versions if max_version is None or v <= max_version]
