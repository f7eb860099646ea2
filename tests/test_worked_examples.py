"""Test the core operators on small inputs against hand-calculated results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from loopwise.functions import clock
from loopwise.operators.asof import (
    asof_join,
    interpolate,
    interpolate_from_start,
    build_start_probes,
)
from loopwise.operators.gaps import find_gaps, longest_gaps, suggest_fill, with_previous
from loopwise.operators.ranges import (
    compute_range_stats,
    select_range,
    select_trailing_window,
)
from loopwise.operators.rollups import (
    downsample,
    get_latest_buckets,
    latest_rollup,
    compute_row_reduction,
)
from loopwise.operators.series import (
    compute_completeness,
    get_latest_time,
    count_rows_per_series,
)
from loopwise.schemas import INPUT_TABLES
from tests.rows import DAY, at, collect_multiset, reading, table, collect_tuples

# Columns: detector ID, time offset in seconds, flow, speed, vehicles entered.
ROWS = [
    ("d1", 0, 9000, 5, 3),
    ("d1", 600, 3600, 12, 1),
    ("d1", 899, 0, -1, 0),
    ("d1", 900, 3600, 13, 1),
    ("d2", 0, 100, 8, 1),
    ("d2", 100, 300, 10, 2),
    ("d2", 300, 500, 14, 1),
    ("d3", 0, 100, 10, 1),
    ("d3", 10, 200, 12, 1),
    ("d3", 20.5, 300, 14, 1),
    ("d3", 80.5, 0, -1, 0),
    ("d3", 15000, 700, 9, 2),
    ("d4", 299, 50, 7, 1),
]


@pytest.fixture(scope="module")
def readings(spark):
    return table(
        spark,
        [
            reading(name, t, flow=flow, speed=speed, n_veh_entered=n)
            for name, t, flow, speed, n in ROWS
        ],
    )


def probes(spark, detector_id, *seconds):
    return table(
        spark,
        [(n, detector_id, at(t)) for n, t in enumerate(seconds)],
        INPUT_TABLES["speed_probes"],
    )


def test_row_counts_are_grouped_and_sorted_by_detector(readings):
    assert collect_tuples(count_rows_per_series(readings)) == [
        ("d1", 4),
        ("d2", 3),
        ("d3", 5),
        ("d4", 1),
    ]


def test_range_bounds_are_inclusive(readings):
    assert collect_multiset(
        select_range(readings, ["d1", "d2"], at(300), at(899), ["speed"])
    ) == {(14,): 1, (12,): 1, (-1,): 1}


def test_trailing_window_ends_at_latest_reading_across_detectors(readings):
    assert get_latest_time(readings) == at(15000)
    assert sorted(
        collect_tuples(compute_range_stats(select_trailing_window(readings)))
    ) == [
        ("d1", 3, 2400, 3600, 0, at(600), 12, None),
        ("d3", 1, 700, 700, 700, at(15000), 9, None),
    ]


def test_interpolation_handles_intermediate_exact_and_out_of_range_times(
    spark, readings
):
    estimates_df = interpolate(
        readings, probes(spark, "d2", 150, 100, -1, 301)
    ).orderBy("probe_id")
    assert collect_tuples(
        estimates_df, "before_time", "after_time", "ratio", "speed_estimate"
    ) == [
        (at(100), at(300), 0.25, 11),
        (at(100), at(100), 0, 10),
        (None, at(0), None, None),
        (at(300), None, None, None),
    ]


def test_interpolate_from_start_matches_general_interpolation(readings):
    assert collect_multiset(interpolate_from_start(readings)) == collect_multiset(
        interpolate(readings, build_start_probes(readings))
    )


@pytest.mark.parametrize(
    ("side", "target"), [("before", 40 * DAY), ("after", -40 * DAY)]
)
def test_asof_join_takes_all_values_from_single_row_at_any_distance(
    spark, side, target
):
    tied_rows = [
        reading("d", 0, speed=9, flow=None),
        reading("d", 0, speed=8, flow=500),
        reading("d", 0, flow=900),
    ]
    matched_df = asof_join(
        table(spark, tied_rows), probes(spark, "d", target), ["speed", "flow"], side
    )
    assert collect_tuples(
        matched_df, "matched_time", "speed", "flow", "distance_seconds"
    ) == [(at(0), 9, None, 40 * DAY)]


def test_ten_second_gap_threshold_is_exclusive(readings):
    gaps_df = longest_gaps(
        suggest_fill(find_gaps(select_range(readings, ["d3"])))
    ).orderBy("gap_rank")
    assert collect_tuples(gaps_df, "curr_time", "gap_seconds", "fill_speed") == [
        (at(15000), 14919.5, 4),
        (at(80.5), 60, 6.5),
        (at(20.5), 10.5, 13),
    ]


@pytest.mark.parametrize("seconds", [0, 1, 60, 299, 3600])
def test_gaps_match_reading_intervals_above_threshold(readings, seconds):
    expected_df = with_previous(readings, "flow").filter(F.col("gap_seconds") > seconds)
    assert collect_multiset(
        find_gaps(readings, timedelta(seconds=seconds), "flow")
    ) == collect_multiset(
        expected_df,
        "detector_id",
        "prev_time",
        "reading_time",
        "prev_flow",
        "flow",
        "gap_seconds",
    )


def test_density_is_rows_per_second_and_null_for_zero_span(readings):
    result_df = compute_completeness(select_range(readings, ["d3", "d4"])).orderBy(
        "detector_id"
    )
    assert collect_tuples(
        result_df, "total_points", "span_seconds", "points_per_second"
    ) == [(5, 15000, 1 / 3000), (1, 0, None)]


def test_latest_rollup_row_limit_can_truncate_a_bucket(readings):
    expected = [
        (1, at(15000), "d3", 1, 700, 700, 2),
        (2, at(900), "d1", 1, 3600, 3600, 1),
        (3, at(600), "d1", 2, 1800, 3600, 1),
        (4, at(300), "d2", 1, 500, 500, 1),
        (5, at(0), "d1", 1, 9000, 9000, 3),
    ]
    assert collect_tuples(get_latest_buckets(downsample(readings), 5)) == expected
    assert collect_tuples(latest_rollup(readings, count=5)) == expected


def test_row_reduction_is_negative_for_sparse_series(readings):
    assert collect_tuples(compute_row_reduction(downsample(readings))) == [
        (13, 5, 4, 20, pytest.approx(-53.846154), 8)
    ]


def test_downsample_supports_custom_width_origin_and_aggregates(readings):
    rollup_df = downsample(
        select_range(readings, ["d1"]),
        timedelta(seconds=700),
        [F.min("speed")],
        origin=at(200),
    )
    assert sorted(collect_tuples(rollup_df)) == [
        (at(-500), "d1", 5),
        (at(200), "d1", -1),
        (at(900), "d1", 13),
    ]


@pytest.mark.parametrize(("start", "rollup_rows"), [(0, 36), (60, 39)])
def test_operators_handle_dense_per_second_readings(spark, start, rollup_rows):
    dense_df = table(
        spark,
        [reading(name, start + t, speed=t) for name in "abc" for t in range(3600)],
    )
    assert collect_multiset(
        compute_completeness(dense_df), "total_points", "points_per_second"
    ) == {(3600, 3600 / 3599): 3}
    assert collect_multiset(
        interpolate_from_start(dense_df), "ratio", "speed_estimate"
    ) == {(0, 150): 3}
    assert find_gaps(dense_df).isEmpty()
    assert downsample(dense_df).count() == rollup_rows


def test_time_functions_handle_timestamp_just_before_epoch(spark):
    timestamp = clock.timestamp_lit(clock.EPOCH - clock.MICROSECOND)
    columns = [
        clock.time_bucket(clock.WEEK, timestamp),
        clock.utc_day(timestamp),
        clock.weekday(timestamp),
        clock.hour_of_day(timestamp),
    ]
    assert collect_tuples(spark.range(1).select(*columns)) == [
        (clock.EPOCH - 3 * clock.DAY, date(1969, 12, 31), 3, 23)
    ]
