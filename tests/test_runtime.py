"""Tests for the checkpoint directory and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from ebbwatch.runtime import (
    map_concurrently,
    materialize,
    new_scratch_path,
    ensure_checkpoint_dir,
)


def mock_session_without_checkpoint_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_and_checkpoints_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "work").startswith(f"{checkpoint_dir}/work-")
    assert new_scratch_path(spark, "work") != new_scratch_path(spark, "work")

    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert len(set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints) == 1


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(mock_session_without_checkpoint_dir("yarn"))


def test_local_session_defaults_to_temp_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    checkpoint_dir = ensure_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
    assert Path(checkpoint_dir).is_dir()


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    results = map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("owner")), range(9), 3
    )
    sc.setLocalProperty("owner", None)
    assert results == [(n, "test") for n in range(9)]


def test_map_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
