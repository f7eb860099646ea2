"""Time range queries for readings and flow statistics."""

from pyspark.sql import DataFrame, SparkSession

from loopwise.functions.clock import EPOCH, HOUR
from loopwise.jobs.readings import get_latest_timestamp, read_readings
from loopwise.operators.ranges import (
    RECENT_WINDOW,
    compute_request_stats,
    compute_range_stats,
    select_trailing_window,
)
from loopwise.operators.series import (
    compute_completeness,
    count_rows_per_series,
    get_table_extent,
)
from loopwise.queries.common import (
    FLOW_STATS_COLUMNS_SQL,
    LATEST_TIME_SQL,
    READINGS_SQL,
    create_history_store,
    utc_sql,
)
from loopwise.sources.inputs import read_history, read_input


def recent_flow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's flow statistics and peak reading for the four hours up to the table's latest reading."""
    return compute_range_stats(select_trailing_window(read_history(spark, data_dir)))


RECENT_FLOW_SQL = f"""
WITH {READINGS_SQL}
SELECT detector_id, count(*) OVER detector AS records, avg(flow) OVER detector AS avg_flow,
       max(flow) OVER detector AS max_flow, min(flow) OVER detector AS min_flow,
       reading_time AS peak_time, speed AS peak_speed, occupancy AS peak_occupancy
FROM readings WHERE reading_time >= {LATEST_TIME_SQL} - INTERVAL 4 HOUR
WINDOW detector AS (PARTITION BY detector_id)
QUALIFY row_number() OVER (
    PARTITION BY detector_id
    ORDER BY flow DESC NULLS LAST, reading_time, speed DESC NULLS LAST, occupancy DESC NULLS LAST) = 1
"""


def read_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored readings from 48 to 4 hours before the latest one, scanning only the matching day partitions."""
    store = create_history_store(spark, data_dir)
    latest_time = get_latest_timestamp(store) or EPOCH
    readings = read_readings(
        store, latest_time - 48 * HOUR, latest_time - RECENT_WINDOW
    )
    return readings.select("reading_time", "detector_id", "flow", "speed", "occupancy")


TIME_RANGE_SQL = f"""
WITH {READINGS_SQL}
SELECT reading_time, detector_id, flow, speed, occupancy FROM readings
WHERE reading_time BETWEEN {LATEST_TIME_SQL} - INTERVAL 48 HOUR AND {LATEST_TIME_SQL} - INTERVAL 4 HOUR
"""


def range_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flow statistics and peak time for each requested detector and time range."""
    return compute_request_stats(
        read_history(spark, data_dir), read_input(spark, data_dir, "range_requests")
    )


REQUEST_STATS_SQL = f"""
WITH {READINGS_SQL}, requests AS (SELECT {utc_sql("range_start", "range_end")} FROM range_requests)
SELECT request_id, {FLOW_STATS_COLUMNS_SQL}
FROM requests LEFT JOIN readings
  ON readings.detector_id = requests.detector_id
 AND reading_time BETWEEN coalesce(range_start, '-infinity') AND coalesce(range_end, 'infinity')
GROUP BY request_id
"""


def history_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the history's row count and its earliest and latest timestamps."""
    return get_table_extent(read_history(spark, data_dir))


HISTORY_EXTENT_SQL = f"""
WITH {READINGS_SQL}
SELECT count(*) AS total_rows, min(reading_time) AS first_time, max(reading_time) AS last_time FROM readings
"""


def rows_per_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical readings per detector, ordered by detector ID."""
    return count_rows_per_series(read_history(spark, data_dir))


ROW_COUNTS_SQL = "SELECT detector_id, count(*) AS row_count FROM detector_readings GROUP BY ALL ORDER BY detector_id"


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's row count, first and last timestamps, and rows per second over that span."""
    return compute_completeness(read_history(spark, data_dir))


COMPLETENESS_SQL = f"""
WITH {READINGS_SQL}
SELECT detector_id, count(*) AS total_points, min(reading_time) AS first_time, max(reading_time) AS last_time,
       date_diff('microsecond', first_time, last_time) / 1e6 AS span_seconds,
       total_points / nullif(span_seconds, 0) AS points_per_second
FROM readings GROUP BY detector_id
"""
