"""Test the guaranteed bounds of queries that are approximate or allow multiple valid results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from loopwise.operators.thinning import thin_speeds
from loopwise.operators.trends import smoothed_flow
from loopwise.queries import interpolation, profiles, rollups
from loopwise.session import GROUP_ROWS, using_settings
from tests.rows import DAY, at, read_input_rows, reading, table, collect_tuples


@pytest.fixture(params=["larger_dir", "awkward_dir"], scope="module")
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(data_dir):
    return read_input_rows(data_dir, "detector_readings")


def filter_positive_speed(rows):
    return [row for row in rows if (row["speed"] or 0) > 0]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_percentiles_are_within_one_percent_by_rank(spark, data_dir, history):
    speeds = defaultdict(list)
    for row in sorted(filter_positive_speed(history), key=lambda row: row["speed"]):
        speeds[row["detector_id"]].append(row["speed"])
    result = collect_tuples(profiles.approx_speed_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (detector_id, len(values)) for detector_id, values in speeds.items()
    )
    for detector_id, count, *estimates in result:
        for quantile, estimate in zip((0.15, 0.5, 0.85), estimates, strict=True):
            assert (
                bisect_left(speeds[detector_id], estimate)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                bisect_right(speeds[detector_id], estimate)
                >= (quantile - 0.01) * count - 1
            )


def test_rollup_sizes_are_within_five_percent(spark, data_dir, history):
    result = collect_tuples(rollups.approx_rollup_sizes(spark, data_dir))
    assert [row[0] for row in result] == [10, 60, 300, 3600, 86400]
    for width, total, estimate, reduction in result:
        groups = {
            (
                row["detector_id"],
                (row["reading_time"] - at(0)) // timedelta(seconds=width),
            )
            for row in history
        }
        assert (total, estimate, reduction) == (
            len(history),
            approx_count(len(groups)),
            (1 - estimate / total) * 100,
        )


def test_active_detectors_are_within_five_percent(spark, data_dir, history):
    ids_by_hour = defaultdict(list)
    for row in history:
        ids_by_hour[
            row["reading_time"].replace(minute=0, second=0, microsecond=0)
        ].append(row["detector_id"])
    windows = {
        hour: [
            detector_id
            for lag in range(4)
            for detector_id in ids_by_hour.get(hour - timedelta(hours=lag), [])
        ]
        for hour in ids_by_hour
    }
    assert sorted(
        collect_tuples(rollups.estimate_active_detectors(spark, data_dir))
    ) == [
        (hour, len(detector_ids), approx_count(len(set(detector_ids))))
        for hour, detector_ids in sorted(windows.items())
    ]


def assert_downsampled(rows, retained_rows):
    """Assert that linear interpolation recovers every speed within 1 m/s and no retained interior point is redundant."""
    series = defaultdict(dict)
    retained_times = defaultdict(list)
    for row in sorted(
        filter_positive_speed(rows), key=lambda row: (row["reading_time"], row["speed"])
    ):
        series[row["detector_id"], row["reading_time"].date()][row["reading_time"]] = (
            row["speed"]
        )
    for detector_id, time, speed in sorted(retained_rows):
        assert series[detector_id, time.date()][time] == speed
        retained_times[detector_id, time.date()].append(time)
    assert len(set(retained_rows)) == len(retained_rows)

    for key, points in series.items():
        times, speeds = list(points), np.array(list(points.values()))
        seconds = np.array([(time - times[0]).total_seconds() for time in times])
        indices = [bisect_left(times, time) for time in retained_times[key]]
        assert (indices[0], indices[-1]) == (0, len(times) - 1)
        assert (
            np.abs(np.interp(seconds, seconds[indices], speeds[indices]) - speeds).max()
            <= 1.000001
        )
        for left, right in zip(indices, indices[2:], strict=False):
            interpolated = np.interp(
                seconds[left:right], seconds[[left, right]], speeds[[left, right]]
            )
            assert np.abs(interpolated - speeds[left:right]).max() > 0.999999


def test_downsampled_speeds_are_within_tolerance_and_minimal(spark, data_dir, history):
    assert_downsampled(
        history, collect_tuples(interpolation.lossy_speed_compression(spark, data_dir))
    )


def test_downsampling_leaves_no_redundant_points_at_slice_boundaries(spark, as_if_huge):
    rng = Random(5)
    signals = {
        "flat": lambda t: 12.0,
        "wave": lambda t: 20 + 8 * math.sin(t / 60),
        "restless": lambda t: 15 + rng.uniform(-0.8, 0.8),
        "wild": lambda t: rng.uniform(5, 12),
    }
    rows = [
        reading(detector_id, DAY - 330 + t, speed=signal(t))
        for detector_id, signal in signals.items()
        for t in range(560)
    ]
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        retained_rows = collect_tuples(
            thin_speeds(table(spark, rows), slice_points=100)
        )
    assert_downsampled(rows, retained_rows)
    assert sum(detector_id == "flat" for detector_id, _, _ in retained_rows) == 4


def test_downsampling_is_independent_of_partitioning(spark):
    readings_df = table(
        spark, [reading("d", t, speed=20 + 8 * math.sin(t / 60)) for t in range(2_000)]
    )
    with using_settings(spark, {GROUP_ROWS.key: 700}):
        repartitioned_result = sorted(
            collect_tuples(thin_speeds(readings_df.repartition(5)))
        )
    assert repartitioned_result == sorted(collect_tuples(thin_speeds(readings_df)))


@pytest.mark.parametrize("weight", [0.002, 0.25, 0.999])
def test_sliced_exponential_smoothing_matches_sequential_recurrence(spark, weight):
    rng = Random(6)
    buckets = sorted(rng.sample(range(9_000), 3_500))
    flows = [1e12] + [rng.uniform(0, 2000) for _ in buckets[1:]]
    expected = [flows[0]]
    for flow in flows[1:]:
        expected.append(weight * flow + (1 - weight) * expected[-1])
    readings_df = table(
        spark,
        [
            reading("d", 300 * n, flow=flow)
            for n, flow in zip(buckets, flows, strict=True)
        ],
    )
    smoothed = collect_tuples(
        smoothed_flow(readings_df, weight=weight).orderBy("bucket"), "smoothed_flow"
    )
    assert [level for (level,) in smoothed] == pytest.approx(expected, rel=1e-10)
