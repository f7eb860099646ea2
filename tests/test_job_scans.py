"""Tests for how often store jobs scan the readings, and that reusing intermediate results does not change the output."""

from datetime import timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from loopwise.functions.clock import WEEK
from loopwise.jobs import analysis, summaries, upkeep
from loopwise.jobs.readings import append_readings, create_store
from loopwise.operators.asof import (
    interpolate,
    interpolate_from_start,
    build_start_probes,
)
from loopwise.operators.gaps import find_gaps, suggest_fill
from loopwise.operators.ranges import asked_about, build_detector_lookup
from loopwise.operators.rollups import BUCKET_KEY, downsample, build_rollup_report
from loopwise.operators.series import compute_completeness, get_daily_endpoints
from loopwise.plans.slices import plan_time_slices
from loopwise.session import using_settings
from loopwise.sources.inputs import read_history
from loopwise.sources.store import Store
from loopwise.sources.tables import READINGS
from tests.rows import DAY, HOUR, at, collect_multiset, reading, table, collect_tuples
from tests.test_plan_shapes import get_executed_plan
from tests.test_store import day, get_files_by_day

HISTORY = [
    reading(name, hour * HOUR, speed=float(hour), flow=1.0)
    for name in "ab"
    for hour in range(0, 240, 6)
]
EDGE_CASE_ROWS = [
    *[
        reading("twice", second, speed=speed)
        for second in (0, 145, 152)
        for speed in (None, 2.0, 2.0, -1.0)
    ],
    *[reading(None, second, speed=1.0) for second in (0, 2 * DAY)],
    reading("single", DAY),
    {"detector_id": "twice", "speed": 9.0},
    {"detector_id": "timeless", "speed": 9.0},
]


@pytest.fixture
def scanned(spark, monkeypatch):
    """Return an accumulator that counts the rows scanned from the readings table."""
    row_count = spark.sparkContext.accumulator(0)
    read_chunks = Store.read_chunks
    count_row_udf = F.udf(lambda _: row_count.add(1) or True, "boolean")

    def read_chunks_with_count(store, stored_table, chunks):
        df = read_chunks(store, stored_table, chunks)
        return (
            df.filter(count_row_udf("occupancy"))
            if stored_table.name == READINGS.name
            else df
        )

    monkeypatch.setattr(Store, "read_chunks", read_chunks_with_count)
    return row_count


def test_analyses_reuse_reading_counts(spark, store, scanned, tmp_path):
    create_store(store, table(spark, HISTORY))
    upkeep.compact(store)
    scanned.value = 0
    analysis.run_analysis(store, str(tmp_path / "reports"))
    assert 0 < scanned.value < 6 * len(HISTORY)


def test_compaction_counts_rows_from_footers_including_split_files(spark, store):
    history = table(spark, HISTORY)
    for _ in range(2):
        append_readings(store, history)
    before = get_files_by_day(store)
    df_class = type(history)
    with using_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert store.row_counts(READINGS, store.manifest().chunks) == {
            day(n): 16 for n in range(10)
        }
    with patch.object(
        df_class, "collect", autospec=True, side_effect=df_class.collect
    ) as collect_spy:
        compaction_stats = upkeep.compact(store)
    plans = [
        call.args[0]._jdf.queryExecution().executedPlan().toString()
        for call in collect_spy.call_args_list
    ]
    assert ["PushedAggregation: [COUNT(*)]" in plan for plan in plans] == [True, True]
    assert compaction_stats == [
        (
            chunk_day,
            2,
            1,
            *[
                sum(file.stat().st_size for file in files)
                for files in (before[chunk_day], after)
            ],
        )
        for chunk_day, after in get_files_by_day(store).items()
    ]


@pytest.mark.parametrize("rows", [[], HISTORY + EDGE_CASE_ROWS], ids=["empty", "odd"])
def test_daily_endpoints_preserve_counts_and_time_ranges(spark, rows):
    readings = table(spark, rows)
    assert collect_multiset(
        compute_completeness(get_daily_endpoints(readings), weight="records")
    ) == collect_multiset(compute_completeness(readings))
    assert collect_multiset(
        build_start_probes(get_daily_endpoints(readings))
    ) == collect_multiset(build_start_probes(readings))


def test_reports_and_slices_match_standalone_operators(
    spark, store, awkward_dir, as_if_huge, tmp_path
):
    readings = read_history(spark, awkward_dir)
    create_store(store, readings)
    with patch.object(analysis, "find_gaps", wraps=find_gaps) as find_gaps_spy:
        reports = analysis.run_analysis(store, str(tmp_path / "reports"))
    shared_slices = find_gaps_spy.call_args.kwargs["slices"]
    expected_slices = plan_time_slices(readings)
    assert shared_slices.piled and [
        collect_multiset(cells.table) for cells in shared_slices.overfull
    ] == [collect_multiset(c.table) for c in expected_slices.overfull]
    assert collect_multiset(reports["completeness"]) == collect_multiset(
        compute_completeness(readings)
    )
    baseline_df = read_history(spark.newSession(), awkward_dir)
    assert collect_multiset(reports["gaps"]) == collect_multiset(
        suggest_fill(find_gaps(baseline_df))
    )
    assert collect_multiset(reports["speed_estimates"]) == collect_multiset(
        interpolate(baseline_df, build_start_probes(baseline_df))
    )


def test_detector_analysis_scans_requested_series_three_times(
    spark, store, scanned, tmp_path
):
    history = table(spark, HISTORY)
    create_store(store, history)
    analysis.analyse_detectors(store, history, str(tmp_path / "reports"))
    assert scanned.value // len(HISTORY) == 3


def test_detector_lookup_is_not_deduplicated_on_each_scan(spark, capsys):
    readings = [reading(f"d{n}", 0) for n in range(200)]
    lookup = build_detector_lookup(
        table(spark, [*readings[:150], reading(None, 0), reading("unknown", 0)] * 2)
    )
    filtered_df = asked_about(table(spark, [*readings, reading(None, 0)]), lookup)
    assert collect_multiset(filtered_df) == collect_multiset(
        table(spark, readings[:150])
    )
    assert "Aggregate" not in get_executed_plan(filtered_df, capsys)


@pytest.mark.parametrize("seconds", [150, -60])
def test_interpolation_matches_with_and_without_precomputed_gaps(spark, seconds):
    series = {
        "in a gap": [0, 139, 3 * DAY],
        "in the shortest gap": [0, 149.999999, 160],
        "in the longest step": [0, 140.000001, 150.000001],
        "between two gaps": [0, 150, 300],
        "just ended": [0, 141, 145],
        "long ended": [0, 20],
        "dense": range(0, 200, 4),
    }
    rows = [
        reading(name, t, speed=float(t + n))
        for name, times in series.items()
        for t in times
        for n in (1, 0)
    ]
    readings = table(spark, rows + EDGE_CASE_ROWS)
    offset = timedelta(seconds=seconds)
    expected = collect_multiset(
        interpolate(
            readings, build_start_probes(readings.dropna(subset="detector_id"), offset)
        )
    )
    assert collect_multiset(interpolate_from_start(readings, offset)) == expected
    assert (
        collect_multiset(
            interpolate_from_start(
                readings,
                offset,
                ends=get_daily_endpoints(readings),
                gaps=find_gaps(readings),
            )
        )
        == expected
    )


def test_grains_with_raw_counts_scan_readings_once(spark, store, scanned):
    create_store(store, table(spark, HISTORY))
    upkeep.run_maintenance(store, at(10 * DAY), keep=WEEK)
    totals = (
        summaries.read_grains_with_raw_counts(store)
        .groupBy("grain")
        .sum("records", "raw_rows")
    )
    assert collect_multiset(totals) == {
        (grain, 80, 56): 1 for grain in summaries.GRAIN_WIDTHS
    }
    assert scanned.value == len(HISTORY)


@pytest.mark.parametrize("chunk_days", [1, 3])
def test_raw_counts_include_late_and_unrefreshed_readings(spark, store, chunk_days):
    late_rows = [
        reading("a", 0),
        reading("a", 0),
        reading("", 2 * HOUR, flow=3.0),
        reading("b", 8 * DAY),
    ]
    create_store(store, table(spark, HISTORY), chunk_days)
    upkeep.run_maintenance(store, at(10 * DAY), keep=WEEK)
    append_readings(store, table(spark, late_rows))
    summaries.refresh_rollup(store)
    summaries.refresh_grains(store)
    append_readings(
        store, table(spark, [reading("a", 4 * DAY), reading("new", 4 * DAY)])
    )

    grains_df = summaries.read_grains_with_raw_counts(store)
    for grain, width in summaries.GRAIN_WIDTHS.items():
        raw_counts = {
            row[:2]: row[2]
            for row in collect_tuples(downsample(store.read(READINGS), width))
        }
        expected_rollup = collect_tuples(
            downsample(table(spark, HISTORY + late_rows), width),
            *BUCKET_KEY,
            "records",
            "max_flow",
        )
        actual = collect_multiset(
            grains_df.filter(F.col("grain") == grain),
            *BUCKET_KEY,
            "records",
            "max_flow",
            "raw_rows",
        )
        assert actual == {
            (*row, raw_counts.get(row[:2], 0)): 1 for row in expected_rollup
        }


def test_hourly_rollup_is_complete_when_five_minute_rollup_starts_late_or_is_stale(
    spark, store
):
    late_rows = [reading("a", 1, flow=5.0), reading("a", 5 * DAY)]
    unrefreshed_rows = [reading("b", 5 * DAY, flow=2.0)] * 2
    create_store(store, table(spark, HISTORY))
    summaries.refresh_grains(store)
    upkeep.drop_older_than(store, at(10 * DAY), WEEK)
    append_readings(store, table(spark, late_rows))
    summaries.refresh_rollup(store)
    append_readings(store, table(spark, unrefreshed_rows))
    summaries.refresh_grains(store)
    expected = downsample(
        table(spark, HISTORY + late_rows + unrefreshed_rows), timedelta(hours=1)
    )
    assert collect_multiset(
        build_rollup_report(store.read(summaries.GRAIN_TABLES["hour"]))
    ) == collect_multiset(expected)
