"""End-to-end pipeline runs that write reports from stored history or raw files."""

from pyspark.sql import DataFrame, SparkSession

from loopwise.jobs.analysis import (
    analyse_detectors,
    summarise_requested_detectors,
    summarise_detectors,
    run_all,
    run_analysis,
)
from loopwise.plans.workspace import new_scratch_dir
from loopwise.queries.common import create_empty_store, create_history_store
from loopwise.queries.gaps import GAPS_SQL
from loopwise.queries.interpolation import START_ESTIMATES_SQL
from loopwise.queries.ranges import COMPLETENESS_SQL, RECENT_FLOW_SQL
from loopwise.queries.rollups import ROLLUP_SQL
from loopwise.sources.inputs import read_input


def detector_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and compact the history, write all standard reports, and return one summary row per detector."""
    store = create_history_store(spark, data_dir)
    reports = run_analysis(store, new_scratch_dir(spark, "reports"))
    store.sweep()
    return summarise_detectors(reports)


DETECTOR_SUMMARY_SQL = f"""
WITH gaps AS (
    SELECT detector_id, count(*) AS gaps, max(gap_seconds) AS longest_gap_seconds FROM ({GAPS_SQL}) GROUP BY ALL),
buckets AS (
    SELECT detector_id, count(*) AS bucket_count, sum(total_vehicles)::BIGINT AS total_vehicles
    FROM ({ROLLUP_SQL}) GROUP BY ALL)
SELECT detector_id, coalesce(records, 0) AS recent_records, avg_flow AS recent_avg_flow, max_flow AS recent_max_flow,
       speed_estimate, coalesce(gaps, 0) AS gap_count, longest_gap_seconds, points_per_second, bucket_count,
       total_vehicles
FROM ({COMPLETENESS_SQL})
LEFT JOIN ({RECENT_FLOW_SQL}) USING (detector_id)
LEFT JOIN ({START_ESTIMATES_SQL}) USING (detector_id)
LEFT JOIN gaps USING (detector_id)
LEFT JOIN buckets USING (detector_id)
"""


def named_detector_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recent peak, initial speed estimate and gaps for the detectors listed in the range requests."""
    requests = read_input(spark, data_dir, "range_requests")
    return summarise_requested_detectors(
        analyse_detectors(
            create_history_store(spark, data_dir),
            requests,
            new_scratch_dir(spark, "reports"),
        ),
        requests,
    )


DETECTOR_ANSWERS_SQL = f"""
WITH gaps AS (
    SELECT detector_id, count(*) AS gaps, first(prev_time ORDER BY gap_seconds DESC, prev_time) AS longest_gap_start,
           max(gap_seconds) AS longest_gap_seconds
    FROM ({GAPS_SQL}) GROUP BY ALL)
SELECT detector_id, coalesce(total_points, 0) AS total_points, peak_time, max_flow AS peak_flow, speed_estimate,
       coalesce(gaps, 0) AS gap_count, longest_gap_start, longest_gap_seconds
FROM (SELECT DISTINCT detector_id FROM range_requests WHERE detector_id IS NOT NULL)
LEFT JOIN ({COMPLETENESS_SQL}) USING (detector_id)
LEFT JOIN (FROM ({RECENT_FLOW_SQL}) WHERE max_flow IS NOT NULL) USING (detector_id)
LEFT JOIN ({START_ESTIMATES_SQL}) USING (detector_id)
LEFT JOIN gaps USING (detector_id)
"""


def run_files_to_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, ingest the XML files, write all standard reports, and return the five-minute rollup."""
    store = create_empty_store(spark)
    reports = run_all(
        store,
        read_input(spark, data_dir, "detector_files"),
        new_scratch_dir(spark, "reports"),
    )
    store.sweep()
    return reports["rollup"]
