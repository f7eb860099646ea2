"""Tests for the scans and shuffles in the core query plans, which determine their cost on a cluster."""

import re

import pytest

from loopwise.jobs.readings import create_store, read_readings
from loopwise.operators.ranges import asked_about, select_range
from loopwise.plans.skew import Lookup
from loopwise.queries import gaps, profiles, quality, ranges, rollups
from tests.rows import DAY, reading, table


def get_executed_plan(df, capsys) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("query", "metrics", "scans"),
    [
        (ranges.series_completeness, "", 1),
        (rollups.rollup_five_minutes, "flow n_veh_entered", 1),
        (rollups.rollup_row_reduction, "", 1),
        (gaps.longest_gaps_report, "speed", 1),
        (gaps.previous_reading_deltas, "speed", 2),
        (profiles.cumulative_vehicles, "n_veh_entered", 2),
        (profiles.moving_flow_stats, "flow", 1),
        (profiles.busiest_detectors_daily, "n_veh_entered", 1),
        (quality.stuck_detector_spells, "speed", 1),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_queries_prune_columns_and_run_entirely_in_jvm(
    spark, sample_dir, capsys, query, metrics, scans
):
    plan = get_executed_plan(query(spark, sample_dir), capsys)
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert (
        scanned_columns == [["reading_time", "detector_id", *metrics.split()]] * scans
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query", [ranges.recent_flow_report, rollups.latest_rollup_rows]
)
def test_recent_reading_queries_push_down_time_filter(spark, sample_dir, capsys, query):
    assert "GreaterThanOrEqual(reading_time" in get_executed_plan(
        query(spark, sample_dir), capsys
    )


def test_single_detector_lookup_pushes_filter_down_to_store_scan(spark, store, capsys):
    create_store(store, table(spark, [reading("a", 0), reading("b", DAY)]))
    assert "EqualTo(detector_id,a)" in get_executed_plan(
        select_range(read_readings(store), ["a"]), capsys
    )


@pytest.mark.parametrize(("asked", "read"), [(0, 0), (3, 3), (51, 51), (150, 150)])
def test_filters_readings_to_requested_detectors(spark, asked, read):
    readings = [reading(f"d{n}", 0) for n in range(200)]
    requests_df = table(spark, [*readings[:asked], reading(None, 0)] * 2)
    assert asked_about(table(spark, readings), requests_df).count() == read


@pytest.mark.parametrize(
    "query", [gaps.longest_gaps_report, profiles.busiest_detectors_daily]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, capsys, query):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(query(spark, sample_dir), capsys),
    )


def test_gap_detection_shuffles_readings_once(spark, sample_dir, capsys):
    plan = get_executed_plan(gaps.all_gaps_with_fill(spark, sample_dir), capsys)
    assert len(re.findall(r"- Exchange hashpartitioning\(slice", plan)) == 1


def test_lookup_above_threshold_is_not_broadcast(spark, as_if_huge, capsys):
    assert "Broadcast" not in get_executed_plan(
        Lookup(spark.range(5), ["id"]).onto(spark.range(50)), capsys
    )
