"""Test that larger inputs increase the task count rather than the task size, and are shuffled only once."""

import re

import pytest

from loopwise.queries import models, quality
from loopwise.session import TASK_ROWS, using_settings
from loopwise.sources import store
from tests.rows import DAY, reading, write_tables
from tests.test_plan_shapes import get_executed_plan

ROWS_PER_TASK = 50


@pytest.fixture
def tasks(spark):
    """Set the rows per task and yield a task count above the session's default parallelism."""
    with using_settings(spark, {TASK_ROWS.key: ROWS_PER_TASK}):
        yield spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def data_dir(tmp_path, tasks):
    """Write enough historical readings to fill the expected number of tasks."""
    speeds = [
        500.0 if n % 97 == 0 else 10.0 + n // 11 % 4
        for n in range(tasks * ROWS_PER_TASK)
    ]
    rows = [reading("a", n * DAY / 100, speed=speed) for n, speed in enumerate(speeds)]
    return write_tables(tmp_path, detector_readings=rows)


def get_shuffle_partition_counts(df, capsys) -> list[int]:
    """Return the partition count of each shuffle in the executed plan, starting from the scan."""
    plan = get_executed_plan(df, capsys)
    return [
        int(count)
        for count in re.findall(r"Exchange \w+partitioning\(.*, (\d+)\),", plan)
    ][::-1]


def test_stuck_detector_query_has_bounded_task_size(spark, data_dir, tasks, capsys):
    assert (
        get_shuffle_partition_counts(
            quality.stuck_detector_spells(spark, data_dir), capsys
        )[0]
        == tasks
    )


def test_deduplicated_readings_are_written_with_single_shuffle(
    spark, data_dir, tasks, capsys, monkeypatch
):
    apply_layout, written_dfs = store._laid_out, []

    def capture_layout(*args):
        written_dfs.append(apply_layout(*args))
        return written_dfs[-1]

    monkeypatch.setattr(store, "_laid_out", capture_layout)
    assert (
        quality.deduplicate_readings(spark, data_dir).count() == tasks * ROWS_PER_TASK
    )
    assert [get_shuffle_partition_counts(df, capsys) for df in written_dfs] == [[tasks]]


def test_outlier_detection_has_single_shuffle_and_bounded_task_size(
    spark, data_dir, tasks, capsys
):
    assert get_shuffle_partition_counts(
        quality.speed_outliers(spark, data_dir), capsys
    ) == [tasks]


def test_daily_median_computation_has_bounded_task_size(spark, data_dir, tasks, capsys):
    assert (
        get_shuffle_partition_counts(models.speed_level_shift(spark, data_dir), capsys)[
            0
        ]
        == tasks
    )
