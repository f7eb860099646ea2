"""Tests for scratch and checkpoint directories, and for restoring session settings."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from loopwise.plans.workspace import (
    CHECKPOINT_SETTING,
    new_scratch_dir,
    saved,
    get_checkpoint_dir,
)
from loopwise.session import using_settings


def make_stub_session(master, settings):
    """Return a mock SparkSession, since one process cannot have two sessions with different masters."""
    spark = Mock(conf=settings)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.setCheckpointDir = (
        lambda path: spark.sparkContext.getCheckpointDir.configure_mock(
            return_value=path
        )
    )
    return spark


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir():
    spark = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first = new_scratch_dir(spark, "store")
    second = new_scratch_dir(spark, "store")
    assert first.startswith("hdfs:///shared/loopwise-store-")
    assert first != second


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_local_mode_reuses_one_temporary_checkpoint_dir():
    spark = make_stub_session("local[2]", {})
    assert Path(get_checkpoint_dir(spark)).is_dir()
    assert get_checkpoint_dir(spark) == get_checkpoint_dir(spark)


def test_saved_dataframe_is_written_to_checkpoint_dir(spark):
    checkpointed_df = saved(spark.range(10))
    assert any(
        Path(urlparse(spark.sparkContext.getCheckpointDir()).path).rglob("part-*")
    )
    assert checkpointed_df.count() == 10


def test_settings_are_restored_after_error(spark):
    before = spark.conf.getAll
    with pytest.raises(KeyError), using_settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.loopwise.new": 1}
    ):
        raise KeyError
    assert spark.conf.getAll == before
