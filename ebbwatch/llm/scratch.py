"""Intermediate tables, written as Parquet to storage shared by all executors.

A written table survives executor loss and truncates the lineage. Spark also knows its size, so a
join broadcasts it only if it is small. Otherwise each side gets its own exchange, which adaptive
query execution needs in order to split a skewed key across tasks.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.runtime import new_scratch_path
from ebbwatch.sources.files import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Context manager for a temporary directory of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, f"{name}-scratch")
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        file_system, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``. The result is readable until the context exits."""
        return write_table(df, f"{self._folder}/{next(self._numbers)}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` to a retained directory, for tables that a returned result depends on."""
    return write_table(df, new_scratch_path(df.sparkSession, name))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not exist yet."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
