"""Queries for estimating values between readings: as-of joins, interpolation and resampling."""

from pyspark.sql import DataFrame, SparkSession

from loopwise.functions.traffic import has_speed
from loopwise.operators.asof import asof_join, interpolate, interpolate_from_start
from loopwise.operators.resampling import backtest_fills, fill_empty_buckets, resample
from loopwise.operators.thinning import thin_speeds
from loopwise.queries.common import READINGS_SQL, SPEED_POINTS_SQL, utc_sql
from loopwise.sources.inputs import read_history, read_input

_MATCHED_METRICS = ("speed", "flow", "occupancy")

_PROBES_SQL = f"probes AS (SELECT {utc_sql('target_time')} FROM speed_probes)"
_DEDUPLICATED_READINGS_SQL = """instants AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY detector_id, reading_time
        ORDER BY speed DESC NULLS LAST, flow DESC NULLS LAST, occupancy DESC NULLS LAST) = 1)"""
_ESTIMATES_SQL = """b.reading_time AS before_time, b.speed AS before_speed,
       a.reading_time AS after_time, a.speed AS after_speed,
       if(before_time = after_time, 0,
          date_diff('microsecond', before_time, target_time) / date_diff('microsecond', before_time, after_time))
           AS ratio,
       before_speed + (after_speed - before_speed) * ratio AS speed_estimate
FROM probes p
ASOF LEFT JOIN instants b ON p.detector_id = b.detector_id AND p.target_time >= b.reading_time
ASOF LEFT JOIN instants a ON p.detector_id = a.detector_id AND p.target_time <= a.reading_time"""


def speed_after_series_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each detector's speed 150 seconds after its first reading."""
    return interpolate_from_start(read_history(spark, data_dir))


START_ESTIMATES_SQL = f"""
WITH {READINGS_SQL}, {_DEDUPLICATED_READINGS_SQL},
probes AS (
    SELECT detector_id, min(reading_time) AS first_time, max(reading_time) AS last_time,
           first_time + INTERVAL 150 SECOND AS target_time
    FROM readings GROUP BY detector_id)
SELECT p.*, {_ESTIMATES_SQL}
"""


def reading_at_or_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe to its detector's latest reading at or before the target time."""
    return asof_join(
        read_history(spark, data_dir),
        read_input(spark, data_dir, "speed_probes"),
        _MATCHED_METRICS,
        "before",
    )


READING_BEFORE_SQL = f"""
WITH {READINGS_SQL}, {_DEDUPLICATED_READINGS_SQL}, {_PROBES_SQL}
SELECT p.*, reading_time AS matched_time, speed, flow, occupancy,
       date_diff('microsecond', reading_time, target_time) / 1e6 AS distance_seconds
FROM probes p ASOF LEFT JOIN instants i ON p.detector_id = i.detector_id AND target_time >= reading_time
"""


def reading_at_or_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe to its detector's earliest reading at or after the target time."""
    return asof_join(
        read_history(spark, data_dir),
        read_input(spark, data_dir, "speed_probes"),
        _MATCHED_METRICS,
        "after",
    )


READING_AFTER_SQL = f"""
WITH {READINGS_SQL}, {_DEDUPLICATED_READINGS_SQL}, {_PROBES_SQL}
SELECT p.*, reading_time AS matched_time, speed, flow, occupancy,
       date_diff('microsecond', target_time, reading_time) / 1e6 AS distance_seconds
FROM probes p ASOF LEFT JOIN instants i ON p.detector_id = i.detector_id AND target_time <= reading_time
"""


def interpolate_probe_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linearly interpolated speed at each probe's target time, with the readings before and after it."""
    estimates = interpolate(
        read_history(spark, data_dir), read_input(spark, data_dir, "speed_probes")
    )
    return estimates.drop("detector_id", "target_time")


PROBE_ESTIMATES_SQL = f"""
WITH {READINGS_SQL}, {_DEDUPLICATED_READINGS_SQL}, {_PROBES_SQL}
SELECT probe_id, {_ESTIMATES_SQL}
"""


def resample_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample measured speeds to a ten-second grid. Gaps longer than one minute are not interpolated."""
    return resample(read_history(spark, data_dir).filter(has_speed()))


SPEED_GRID_SQL = f"""
WITH {READINGS_SQL}, {SPEED_POINTS_SQL},
grid AS (
    SELECT DISTINCT detector_id, time_bucket(INTERVAL 10 SECOND, reading_time) + to_seconds(ahead) AS grid_time
    FROM (SELECT *, unnest(generate_series(0, 60, 10)) AS ahead FROM points))
SELECT g.*,
       if(a.reading_time = b.reading_time, b.speed,
          b.speed + (a.speed - b.speed) * date_diff('microsecond', b.reading_time, grid_time)
                                        / date_diff('microsecond', b.reading_time, a.reading_time)) AS speed,
       a.reading_time <> b.reading_time AS interpolated
FROM grid g
ASOF JOIN points b ON g.detector_id = b.detector_id AND grid_time >= b.reading_time
ASOF JOIN points a ON g.detector_id = a.detector_id AND grid_time <= a.reading_time
WHERE date_diff('microsecond', b.reading_time, a.reading_time) <= 60e6
"""


def gap_filled_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a continuous hourly flow series per detector, with forward-filled and interpolated values for missing hours."""
    return fill_empty_buckets(read_history(spark, data_dir)).withColumnRenamed(
        "bucket", "hour_start"
    )


FILLED_HOURS_SQL = f"""
WITH {READINGS_SQL},
hours AS (SELECT detector_id, hour_start, avg(flow) AS flow FROM readings WHERE flow IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT detector_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM hours GROUP BY detector_id)
SELECT g.*, a.hour_start = b.hour_start AS observed, b.flow AS carried_flow,
       if(observed, b.flow,
          b.flow + (a.flow - b.flow) * date_diff('hour', b.hour_start, g.hour_start)
                                     / date_diff('hour', b.hour_start, a.hour_start)) AS linear_flow
FROM grid g
ASOF JOIN hours b ON g.detector_id = b.detector_id AND g.hour_start >= b.hour_start
ASOF JOIN hours a ON g.detector_id = a.detector_id AND g.hour_start <= a.hour_start
"""


def interpolation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest linear interpolation, midpoint fill and forward fill against each detector's known speeds."""
    return backtest_fills(read_history(spark, data_dir).filter(has_speed()))


FILL_ERRORS_SQL = f"""
WITH {READINGS_SQL}, {SPEED_POINTS_SQL},
triples AS (
    SELECT *, lag(speed) OVER series AS v0, lead(speed) OVER series AS v1,
           date_diff('microsecond', lag(reading_time) OVER series, reading_time)
               / date_diff('microsecond', lag(reading_time) OVER series, lead(reading_time) OVER series) AS ratio
    FROM points WINDOW series AS (PARTITION BY detector_id ORDER BY reading_time))
SELECT detector_id, count(*) AS tested_points, avg(abs(v0 + (v1 - v0) * ratio - speed)) AS linear_mae,
       avg(abs((v0 + v1) / 2 - speed)) AS midpoint_mae, avg(abs(v0 - speed)) AS carry_mae
FROM triples WHERE ratio IS NOT NULL GROUP BY detector_id
"""


def lossy_speed_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample speeds per detector and day to the points needed to interpolate the rest to within 1 m/s."""
    return thin_speeds(read_history(spark, data_dir))
