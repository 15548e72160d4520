"""Tests for the SparkSession helpers."""

from unittest.mock import Mock

import pytest

from playtally.session import (
    run_concurrently,
    overriding,
    scratch_path,
    get_checkpoint_dir,
)


def mock_cluster_session(checkpoint_dir):
    """Return a mock YARN session configured with the given checkpoint directory."""
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/")
    first_path = scratch_path(session, "stats")
    second_path = scratch_path(session, "stats")
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/playtally-stats-")


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None))


def test_run_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("playtally.test", "inherited")
    results = run_concurrently(
        spark, lambda item: (item, sc.getLocalProperty("playtally.test")), range(4)
    )
    assert results == [(item, "inherited") for item in range(4)]


def test_overridden_config_is_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), overriding(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
        raise KeyError
    assert spark.conf.getAll == original_conf
