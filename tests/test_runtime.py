"""Tests for scratch directory resolution and concurrent Spark actions."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from pantrylens.runtime import (
    map_concurrently,
    resolve_output_folder,
    get_shared_folder,
)


def session_without_checkpoints(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_output_folder_defaults_to_unique_path_under_shared_folder(spark):
    first_path = resolve_output_folder(spark)
    second_path = resolve_output_folder(spark)
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))
    assert resolve_output_folder(spark, "chosen") == "chosen"


def test_checkpoint_dir_is_set_from_cluster_config():
    session = session_without_checkpoints("yarn")
    session.conf.get.return_value = "hdfs:///shared"
    assert get_shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoints(master))


def test_local_session_falls_back_to_temp_dir():
    assert Path(get_shared_folder(session_without_checkpoints("local[2]"))).is_dir()


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "analytics")
    results = map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("team")), range(9), 3
    )
    sc.setLocalProperty("team", None)
    assert results == [(n, "analytics") for n in range(9)]
