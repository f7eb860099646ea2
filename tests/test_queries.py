"""Tests that each built-in query expressible in SQL matches its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loopwise.queries import (
    gaps,
    interpolation,
    loading,
    models,
    profiles,
    quality,
    ranges,
    roads,
    rollups,
    runs,
    streams,
    upkeep,
)
from loopwise.queries.catalog import QUERIES, Query
from loopwise.session import GROUP_ROWS, using_settings
from tests import awkward
from tests.compare import assert_same_table, run_sql

REFERENCE_SQL = {
    loading.create_readings_store: loading.STORED_DAYS_SQL,
    loading.repeated_file_loads: loading.DUPLICATE_FILES_SQL,
    runs.detector_analysis_report: runs.DETECTOR_SUMMARY_SQL,
    runs.named_detector_report: runs.DETECTOR_ANSWERS_SQL,
    ranges.recent_flow_report: ranges.RECENT_FLOW_SQL,
    ranges.read_time_range: ranges.TIME_RANGE_SQL,
    ranges.range_request_report: ranges.REQUEST_STATS_SQL,
    ranges.history_extent: ranges.HISTORY_EXTENT_SQL,
    ranges.rows_per_detector: ranges.ROW_COUNTS_SQL,
    ranges.series_completeness: ranges.COMPLETENESS_SQL,
    interpolation.speed_after_series_start: interpolation.START_ESTIMATES_SQL,
    interpolation.reading_at_or_before: interpolation.READING_BEFORE_SQL,
    interpolation.reading_at_or_after: interpolation.READING_AFTER_SQL,
    interpolation.interpolate_probe_speeds: interpolation.PROBE_ESTIMATES_SQL,
    interpolation.resample_speed: interpolation.SPEED_GRID_SQL,
    interpolation.gap_filled_hourly_flow: interpolation.FILLED_HOURS_SQL,
    interpolation.interpolation_backtest: interpolation.FILL_ERRORS_SQL,
    gaps.previous_reading_deltas: gaps.PREVIOUS_READINGS_SQL,
    gaps.all_gaps_with_fill: gaps.GAPS_SQL,
    gaps.longest_gaps_report: gaps.LONGEST_GAPS_SQL,
    gaps.fill_short_gaps: gaps.GAP_FILLS_SQL,
    gaps.reporting_runs: gaps.RUNS_SQL,
    gaps.daily_availability: gaps.AVAILABILITY_SQL,
    gaps.gap_neighbour_cover: gaps.NEIGHBOUR_COVERAGE_SQL,
    rollups.rollup_five_minutes: rollups.ROLLUP_SQL,
    rollups.latest_rollup_rows: rollups.LATEST_ROLLUP_SQL,
    rollups.rollup_row_reduction: rollups.ROW_REDUCTION_SQL,
    rollups.refresh_stored_rollup: rollups.REFRESHED_ROLLUP_SQL,
    rollups.rollup_hierarchy: rollups.ROLLUP_GRAINS_SQL,
    upkeep.compact_old_days: upkeep.COMPACTED_DAYS_SQL,
    upkeep.drop_expired_days: upkeep.EXPIRED_DAYS_SQL,
    upkeep.downsample_then_expire: upkeep.TIERED_DAYS_SQL,
    upkeep.store_upkeep_run: upkeep.RETAINED_GRANULARITIES_SQL,
    upkeep.rechunk_store: upkeep.WEEKLY_CHUNKS_SQL,
    upkeep.upsert_feed_readings: upkeep.MERGED_READINGS_SQL,
    quality.deduplicate_readings: quality.CLEAN_READINGS_SQL,
    quality.shifted_reloads: quality.TIME_SHIFTED_DUPLICATES_SQL,
    quality.misspelt_detector_ids: quality.MISSPELT_IDS_SQL,
    quality.reading_quality_audit: quality.AUDIT_SQL,
    quality.stuck_detector_spells: quality.STUCK_PERIODS_SQL,
    quality.speed_outliers: quality.OUTLIERS_SQL,
    quality.feed_lateness_profile: quality.ARRIVAL_LATENCY_SQL,
    profiles.moving_flow_stats: profiles.MOVING_FLOW_SQL,
    profiles.cumulative_vehicles: profiles.CUMULATIVE_VEHICLES_SQL,
    profiles.smoothed_bucket_flow: profiles.SMOOTHED_FLOW_SQL,
    profiles.vehicle_weighted_speed: profiles.WEIGHTED_SPEEDS_SQL,
    profiles.time_weighted_occupancy: profiles.TIME_WEIGHTED_OCCUPANCY_SQL,
    profiles.daily_peak_hour: profiles.PEAK_HOURS_SQL,
    profiles.weekly_flow_profile: profiles.WEEKLY_PROFILE_SQL,
    profiles.busiest_detectors_daily: profiles.BUSIEST_DETECTORS_SQL,
    profiles.hourly_chart_points: profiles.CHART_POINTS_SQL,
    roads.road_edge_hourly_flow: roads.EDGE_FLOWS_SQL,
    roads.congestion_episodes: roads.CONGESTION_EPISODES_SQL,
    roads.lane_section_balance: roads.SECTION_BALANCE_SQL,
    roads.undercounting_detectors: roads.UNDERCOUNTS_SQL,
    roads.section_travel_lag: roads.TRAVEL_LAGS_SQL,
    roads.congested_areas: roads.CONGESTED_AREAS_SQL,
    roads.nearest_metered_edge: roads.IMPUTED_EDGE_SPEEDS_SQL,
    streams.stream_rollup: streams.FEED_ROLLUP_SQL,
    streams.stream_closed_buckets: streams.CLOSED_BUCKETS_SQL,
    streams.stream_late_readings: streams.LATE_READINGS_SQL,
    streams.backfill_late_readings: streams.BACKFILLED_DAYS_SQL,
    streams.stream_deduplicate_feed: streams.DISTINCT_FEED_SQL,
    streams.stream_gap_table: streams.FEED_GAPS_SQL,
    streams.stream_resample_speed: streams.FEED_SPEED_GRID_SQL,
    streams.stream_latest_reading: streams.LATEST_READINGS_SQL,
    streams.stream_four_hour_peaks: streams.FEED_PEAKS_SQL,
    streams.stream_congestion_alerts: streams.CONGESTION_ALERTS_SQL,
    streams.stream_flow_deviation: streams.FLOW_DEVIATION_SQL,
    models.clipped_speed_baseline: models.CLIPPED_BASELINE_SQL,
    models.fit_speed_occupancy: models.SPEED_OCCUPANCY_SQL,
    models.speed_level_shift: models.LEVEL_SHIFTS_SQL,
}

parametrize_sql_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


def run_selected_queries(
    request, spark, data_dir, settings=None
) -> dict[Query, Future]:
    """Run the queries of all selected tests that use the calling fixture, concurrently since planning is single-threaded."""

    def run_query(query):
        session = spark.newSession()
        with using_settings(session, settings or {}):
            return query(session, data_dir).toArrow()

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            query: pool.submit(run_query, query)
            for query in (test.callspec.params["query"] for test in tests)
        }


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def on_awkward_as_if_huge(request, spark, awkward_dir):
    return run_selected_queries(
        request, spark, awkward_dir, awkward.LARGE_DATA_SETTINGS
    )


@pytest.fixture(scope="module")
def on_awkward_unpiled(request, spark, awkward_dir):
    return run_selected_queries(
        request, spark, awkward_dir, {GROUP_ROWS.key: awkward.COPIES + 50}
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@parametrize_sql_queries
def test_matches_reference_sql_on_sample_data(on_sample, sample_dir, query):
    assert_same_table(
        on_sample[query].result(), run_sql(REFERENCE_SQL[query], sample_dir)
    )


@parametrize_sql_queries
def test_matches_reference_sql_on_edge_cases_with_slicing_and_salting(
    on_awkward_as_if_huge, awkward_dir, query
):
    expected = run_sql(REFERENCE_SQL[query], awkward_dir)
    assert (
        expected.num_rows
    ), "the made-up tables should give every query something to find"
    assert_same_table(on_awkward_as_if_huge[query].result(), expected)


@pytest.mark.parametrize(
    "query",
    [
        ranges.range_request_report,
        interpolation.reading_at_or_before,
        interpolation.reading_at_or_after,
        gaps.previous_reading_deltas,
        quality.stuck_detector_spells,
        profiles.moving_flow_stats,
        profiles.cumulative_vehicles,
        profiles.time_weighted_occupancy,
    ],
    ids=lambda query: query.__name__,
)
def test_matches_reference_sql_when_duplicates_are_just_under_group_limit(
    on_awkward_unpiled, awkward_dir, query
):
    assert_same_table(
        on_awkward_unpiled[query].result(), run_sql(REFERENCE_SQL[query], awkward_dir)
    )


@pytest.mark.parametrize("query", QUERIES.values(), ids=list(QUERIES))
def test_handles_empty_tables(on_empty, empty_dir, query):
    result = on_empty[query].result()
    if query in REFERENCE_SQL:
        assert_same_table(result, run_sql(REFERENCE_SQL[query], empty_dir))
    elif query is rollups.approx_rollup_sizes:
        expected_row = {
            "total_rows": 0,
            "estimated_groups": 0,
            "reduction_percent": None,
        }
        assert result.drop_columns("width_seconds").to_pylist() == [expected_row] * 5
    else:
        assert result.num_rows == 0
