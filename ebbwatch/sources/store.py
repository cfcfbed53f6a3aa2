"""Storage for named Parquet tables under a single root directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.sources import files
from ebbwatch.validation import InvalidInputError

Schema = StructType | str


class TableStore:
    """Stores each table in its own subdirectory, leaving the rest of the root untouched."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not a table name")
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named table exists and is fully written."""
        return files.is_finished(self.spark, self.path(name))

    def names(self) -> list[str]:
        """Return the sorted names of all fully written tables."""
        return files.list_finished_subdirs(self.spark, self.folder)

    def stamp(self, name: str) -> str | None:
        """Return a token that changes on every save, or ``None`` if no complete table exists."""
        return files.read_finished_marker(self.spark, self.path(name))

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` and read it back. An existing table is replaced only after a full write."""
        path = self.path(name)
        with files.replacing(self.spark, self.folder, name) as staging_dir:
            df.write.parquet(staging_dir, partitionBy=partition_by)
        return self._reader(df.schema).parquet(path)

    def load(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a fully written table."""
        if not self.has(name):
            raise InvalidInputError(
                f"{self.folder} holds no finished table named {name}"
            )
        return self._reader(schema).parquet(self.path(name))

    def load_partitions(
        self, names: Sequence[str] | None = None, schema: Schema | None = None
    ) -> DataFrame:
        """Read ``column=value`` tables as one partitioned table; defaults to all complete ones."""
        names = self.names() if names is None else names
        if not names:
            raise InvalidInputError(f"{self.folder} holds no finished partition")
        return (
            self._reader(schema)
            .option("basePath", self.folder)
            .parquet(*map(self.path, names))
        )

    def _reader(self, schema: Schema | None) -> DataFrameReader:
        return self.spark.read if schema is None else self.spark.read.schema(schema)
