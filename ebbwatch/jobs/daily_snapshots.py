"""Table of the latest row per account and day, upserted from deliveries with corrections."""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ebbwatch.columns import ACCOUNT, LOAD_DATE
from ebbwatch.functions.dates import year_month
from ebbwatch.operators.validity import get_latest_records
from ebbwatch.runtime import create_literal_df
from ebbwatch.sources import files
from ebbwatch.sources.store import TableStore
from ebbwatch.sources.tables import ACCOUNT_DAILY

_KEY_COLUMNS = [ACCOUNT, ACCOUNT_DAILY.date_column]
_PARTITION_COLUMN = "report_month"


class DailySnapshots:
    """Copy-on-write table partitioned by month. A merge writes affected months as a new version.

    Each partition is read from the latest committed version that contains it. Nothing is modified
    in place, so an interrupted merge leaves the previous table state intact.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = spark
        self._versions = TableStore(spark, f"{base_dir}/versions")
        self._quarantine = TableStore(spark, f"{base_dir}/quarantine")

    def merged_deliveries(self) -> list[str]:
        """Return the names of the merged deliveries, in merge order."""
        return [version.partition("-")[2] for version in self._versions.names()]

    def merge_all(self, deliveries: Mapping[str, DataFrame]) -> None:
        """Merge named deliveries in order, skipping those already merged."""
        merged_names = set(self.merged_deliveries())
        for name, delivery_df in deliveries.items():
            if name not in merged_names:
                self.merge(name, delivery_df)

    def merge(self, name: str, delivery_df: DataFrame) -> None:
        """Upsert a delivery by account and date, and quarantine rows with null keys."""
        df = ACCOUNT_DAILY.conform(delivery_df)
        has_key = col(ACCOUNT).isNotNull() & col(ACCOUNT_DAILY.date_column).isNotNull()
        self._quarantine.save(f"delivery={name}", df.filter(~has_key))

        valid_df = df.filter(has_key)
        month = year_month(ACCOUNT_DAILY.date_column)
        affected_months = {
            row[0] for row in valid_df.select(month).distinct().collect()
        }
        merged_df = get_latest_records(
            self.read(affected_months).union(valid_df), _KEY_COLUMNS
        ).withColumn(_PARTITION_COLUMN, month)
        self._versions.save(
            f"{len(self._versions.names()):06}-{name}",
            merged_df,
            partition_by=_PARTITION_COLUMN,
        )

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read the current rows for the given ``yyyyMM`` months, or for all months by default."""
        paths_by_month = self._copies()
        paths = [
            paths_by_month[month][-1]
            for month in paths_by_month
            if months is None or month in months
        ]
        if not paths:
            return create_literal_df(self.spark, [], ACCOUNT_DAILY.schema.toDDL())
        return self.spark.read.schema(ACCOUNT_DAILY.schema).parquet(*paths)

    def quarantined(self) -> DataFrame:
        """Return rows with a null account or date, tagged with their source ``delivery``."""
        schema = f"{ACCOUNT_DAILY.schema.toDDL()}, delivery string"
        return self._quarantine.load_partitions(schema=schema)

    def superseded(self) -> list[str]:
        """List partition paths superseded by a later version, for a retention job to delete."""
        return [path for paths in self._copies().values() for path in paths[:-1]]

    def _copies(self) -> dict[str, list[str]]:
        """Map each month to its partition paths across committed versions, oldest first."""
        paths_by_month = defaultdict(list)
        for version_path in map(self._versions.path, self._versions.names()):
            for partition_dir in files.list_subdirs(self.spark, version_path):
                paths_by_month[partition_dir.partition("=")[2]].append(
                    f"{version_path}/{partition_dir}"
                )
        return paths_by_month
