"""Utilities to list, mark and replace directories on any Hadoop-compatible file system.

A job writes a completion marker only after all files in a directory are written. Readers and
resumed runs check that marker, so partial output is never mistaken for a complete result.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

FINISHED_MARKER = "_FINISHED"
# Marker file that Spark and Hadoop writers create after a successful write.
SUCCESS_MARKER = "_SUCCESS"

# Spark readers ignore directories whose names start with an underscore.
_STAGED, _REPLACED = "_staged", "_replaced"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def ensure_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if missing, e.g. an inbox before its first delivery."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mark_finished(spark: SparkSession, folder: str, stamp: str = "") -> None:
    """Write the directory's completion marker, containing ``stamp`` or a random UUID by default."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{FINISHED_MARKER}")
    stream = fs.create(marker_path, True)
    try:
        stream.write((stamp or uuid.uuid4().hex).encode())
    finally:
        stream.close()


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory exists and has a completion marker."""
    return exists(spark, f"{folder}/{FINISHED_MARKER}")


def read_finished_marker(spark: SparkSession, folder: str) -> str | None:
    """Return the contents of the directory's completion marker, or ``None`` if it has none."""
    if not is_finished(spark, folder):
        return None
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{FINISHED_MARKER}")
    stream = fs.open(marker_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def replacing(
    spark: SparkSession, folder: str, name: str, stamp: str = ""
) -> Iterator[str]:
    """Yield a staging path, then commit it as ``folder/name`` when the block succeeds.

    The previous version is unchanged until the commit and is preserved on failure. On success it
    is moved to a backup directory rather than deleted; see :func:`list_replaced_dirs`.
    """
    unique_name = f"{name}-{uuid.uuid4().hex}"
    staging_dir = f"{folder}/{_STAGED}/{unique_name}"
    target = f"{folder}/{name}"
    try:
        yield staging_dir
        backup_moves = (
            [(target, f"{folder}/{_REPLACED}/{unique_name}")]
            if exists(spark, target)
            else []
        )
        with ExitStack() as rollback:
            for source, destination in [*backup_moves, (staging_dir, target)]:
                _move(spark, source, destination)
                rollback.callback(_move, spark, destination, source)
            mark_finished(spark, target, stamp)
            rollback.pop_all()
    finally:
        fs, staging_path = resolve_hadoop_path(spark, staging_dir)
        fs.delete(staging_path, True)


def list_replaced_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the backup paths of replaced directories, for a retention job to delete."""
    return [
        f"{folder}/{_REPLACED}/{name}"
        for name in list_subdirs(spark, f"{folder}/{_REPLACED}")
    ]


def list_subdirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden subdirectories, or ``[]`` if ``folder`` is missing."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = fs.listStatus(path)
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_finished_subdirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subdirectories that have a completion marker."""
    return [
        name
        for name in list_subdirs(spark, folder)
        if is_finished(spark, f"{folder}/{name}")
    ]


def list_delivered_subdirs(spark: SparkSession, inbox: str) -> list[str]:
    """Return the sorted names of inbox subdirectories marked ``_SUCCESS`` or ``_FINISHED``."""
    return [
        name
        for name in list_subdirs(spark, inbox)
        if any(
            exists(spark, f"{inbox}/{name}/{marker}")
            for marker in (SUCCESS_MARKER, FINISHED_MARKER)
        )
    ]


def _move(spark: SparkSession, source: str, destination: str) -> None:
    fs, target = resolve_hadoop_path(spark, destination)
    fs.mkdirs(target.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target):
        raise OSError(f"could not move {source} to {destination}")
