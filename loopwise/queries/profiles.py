"""Per-detector time series queries: moving, cumulative, hourly, daily and weekly traffic aggregates."""

from pyspark.sql import DataFrame, SparkSession

from loopwise.operators.profiles import (
    find_busiest_detectors,
    downsample_for_chart,
    compute_time_weighted_occupancy,
    find_peak_periods,
    build_weekly_profile,
    compute_weighted_speeds,
)
from loopwise.operators.sketches import estimate_speed_percentiles
from loopwise.operators.trends import (
    compute_cumulative_count,
    compute_moving_flow,
    smoothed_flow,
)
from loopwise.queries.common import READINGS_SQL
from loopwise.sources.inputs import read_history, read_input


def moving_flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and mean and peak flow over a trailing five-minute window at each reading timestamp."""
    return compute_moving_flow(read_history(spark, data_dir))


MOVING_FLOW_SQL = f"""
WITH {READINGS_SQL}
SELECT DISTINCT ON (detector_id, reading_time) detector_id, reading_time, count(*) OVER recent AS records,
       avg(flow) OVER recent AS avg_flow, max(flow) OVER recent AS max_flow
FROM readings WINDOW recent AS (PARTITION BY detector_id ORDER BY reading_time RANGE INTERVAL 300 SECOND PRECEDING)
"""


def cumulative_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles entering at each reading timestamp, with a running total per detector."""
    return compute_cumulative_count(read_history(spark, data_dir))


CUMULATIVE_VEHICLES_SQL = f"""
WITH {READINGS_SQL}
SELECT detector_id, reading_time, coalesce(sum(n_veh_entered), 0)::BIGINT AS vehicles,
       (sum(vehicles) OVER (PARTITION BY detector_id ORDER BY reading_time))::BIGINT AS cumulative_vehicles
FROM readings GROUP BY detector_id, reading_time
"""


def smoothed_bucket_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average (alpha = 0.25) of each detector's five-minute flow."""
    return smoothed_flow(read_history(spark, data_dir))


SMOOTHED_FLOW_SQL = f"""
WITH RECURSIVE {READINGS_SQL},
buckets AS MATERIALIZED (
    SELECT detector_id, bucket, avg(flow) AS avg_flow, row_number() OVER (PARTITION BY detector_id ORDER BY bucket) AS n
    FROM readings WHERE flow IS NOT NULL GROUP BY detector_id, bucket),
smoothed AS (
    SELECT *, avg_flow AS smoothed_flow FROM buckets WHERE n = 1
    UNION ALL
    SELECT b.*, 0.25 * b.avg_flow + 0.75 * s.smoothed_flow
    FROM smoothed s JOIN buckets b ON b.detector_id = s.detector_id AND b.n = s.n + 1)
SELECT * EXCLUDE (n) FROM smoothed
"""


def vehicle_weighted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly vehicle-weighted mean speed, harmonic mean speed and mean length, ignoring empty intervals."""
    return compute_weighted_speeds(read_history(spark, data_dir))


WEIGHTED_SPEEDS_SQL = f"""
WITH {READINGS_SQL}
SELECT detector_id, hour_start, sum(n_veh_contrib)::BIGINT AS vehicles,
       sum(n_veh_contrib * speed) / vehicles AS mean_speed, vehicles / sum(n_veh_contrib / speed) AS harmonic_speed,
       sum(n_veh_contrib * veh_length) FILTER (veh_length > 0) / sum(n_veh_contrib) FILTER (veh_length > 0)
           AS mean_length
FROM readings WHERE n_veh_contrib > 0 AND speed > 0 GROUP BY detector_id, hour_start
"""


def time_weighted_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted average occupancy for irregularly sampled series."""
    return compute_time_weighted_occupancy(
        read_history(spark, data_dir), read_input(spark, data_dir, "detectors")
    )


TIME_WEIGHTED_OCCUPANCY_SQL = f"""
WITH {READINGS_SQL},
points AS (
    SELECT detector_id, reading_time AS since, hour_start AS first_hour, max(occupancy) AS occupancy
    FROM readings WHERE occupancy IS NOT NULL GROUP BY ALL),
holds AS (
    SELECT *, least(lead(since) OVER (PARTITION BY detector_id ORDER BY since),
                    since + to_microseconds(round(greatest(10, period_seconds) * 1e6)::BIGINT)) AS until
    FROM points LEFT JOIN detectors USING (detector_id)),
pieces AS (
    SELECT *, date_diff('microsecond', greatest(since, hour_start), least(until, hour_start + INTERVAL 1 HOUR)) AS held
    FROM (SELECT *, unnest(range(first_hour, until, INTERVAL 1 HOUR)) AS hour_start FROM holds))
SELECT detector_id, hour_start, sum(held) / 1e6 AS covered_seconds, sum(held * occupancy) / sum(held) AS avg_occupancy
FROM pieces GROUP BY ALL
"""


def daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest 60-minute window and the total vehicle count per detector and day."""
    return find_peak_periods(read_history(spark, data_dir))


PEAK_HOURS_SQL = f"""
WITH {READINGS_SQL},
buckets AS (SELECT detector_id, day, bucket, coalesce(sum(n_veh_entered), 0) AS vehicles FROM readings GROUP BY ALL),
periods AS (
    SELECT detector_id, day, bucket AS peak_start,
           (sum(vehicles) OVER (PARTITION BY detector_id, day ORDER BY bucket
                                RANGE BETWEEN CURRENT ROW AND INTERVAL 55 MINUTE FOLLOWING))::BIGINT AS peak_vehicles,
           (sum(vehicles) OVER (PARTITION BY detector_id, day))::BIGINT AS day_vehicles
    FROM buckets)
FROM periods QUALIFY row_number() OVER (PARTITION BY detector_id, day ORDER BY peak_vehicles DESC, peak_start) = 1
"""


def weekly_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's mean, minimum and maximum hourly flow by weekday and hour of day."""
    return build_weekly_profile(read_history(spark, data_dir))


WEEKLY_PROFILE_SQL = f"""
WITH {READINGS_SQL},
hours AS (SELECT detector_id, hour_start, avg(flow) AS flow FROM readings WHERE flow IS NOT NULL GROUP BY ALL)
SELECT detector_id, isodow(hour_start)::INT AS weekday, hour(hour_start)::INT AS hour_of_day,
       count(*) AS days_observed, avg(flow) AS usual_flow, min(flow) AS low_flow, max(flow) AS high_flow
FROM hours GROUP BY ALL
"""


def busiest_detectors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten detectors by vehicle count, with their share of that day's traffic."""
    return find_busiest_detectors(read_history(spark, data_dir))


BUSIEST_DETECTORS_SQL = f"""
WITH {READINGS_SQL},
totals AS (
    SELECT day, detector_id, coalesce(sum(n_veh_entered), 0)::BIGINT AS total_vehicles FROM readings GROUP BY ALL)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY total_vehicles DESC, detector_id))::INT AS day_rank,
       detector_id, total_vehicles, total_vehicles / nullif(sum(total_vehicles) OVER (PARTITION BY day), 0) AS day_share
FROM totals QUALIFY day_rank <= 10
"""


def hourly_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to the first, last, minimum and maximum speed per detector and hour, preserving chart shape."""
    return downsample_for_chart(read_history(spark, data_dir))


CHART_POINTS_SQL = f"""
WITH {READINGS_SQL}
SELECT detector_id, hour_start,
       min(reading_time) AS first_time, first(speed ORDER BY reading_time, speed DESC) AS first_speed,
       max(reading_time) AS last_time, last(speed ORDER BY reading_time, speed) AS last_speed,
       first(reading_time ORDER BY speed, reading_time) AS min_time, min(speed) AS min_speed,
       first(reading_time ORDER BY speed DESC, reading_time) AS max_time, max(speed) AS max_speed
FROM readings WHERE speed > 0 GROUP BY ALL
"""


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each detector's 15th, 50th and 85th percentile speed over its full history."""
    return estimate_speed_percentiles(read_history(spark, data_dir))
