"""Spark runtime utilities: session setup, checkpointing, caching and concurrent actions."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_checkpoint_dir_lock = threading.Lock()


def build_session(app_name: str = "ebbwatch") -> SparkSession:
    """Build the CLI's SparkSession; master, memory and directories come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Configure and return the checkpoint directory, which all executors must be able to access.

    Uses ``spark.checkpoint.dir`` or the directory already set on the SparkContext. Only a local
    session may leave both unset; it falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="ebbwatch-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet for column pruning and predicate pushdown."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of a ``with`` block, then unpersist."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with known size statistics from rows such as model parameters."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions in a thread pool to use cores that would otherwise be idle.

    Results are returned in the order of ``items``. The first failure in that order is raised,
    and any actions that have not yet started are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
