"""Model queries on historical readings: baselines, forecasting, imputation, clustering and incident detection."""

from pyspark.sql import DataFrame, SparkSession

from loopwise.models.baselines import (
    compute_sigma_clipped_baseline,
    detect_level_shifts,
    fit_speed_occupancy_regression,
)
from loopwise.models.clustering import cluster_profiles, build_daily_profiles
from loopwise.models.forecast import forecast_flows
from loopwise.models.imputation import impute_speeds
from loopwise.models.incidents import find_incidents
from loopwise.operators.register import build_sections
from loopwise.queries.common import READINGS_SQL, read_placements
from loopwise.sources.inputs import read_history, read_input


def clipped_speed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's baseline speed using up to five iterations of 3-sigma clipping."""
    return compute_sigma_clipped_baseline(read_history(spark, data_dir))


CLIPPED_BASELINE_SQL = """
WITH RECURSIVE remaining AS (
    SELECT detector_id, speed, 0 AS pass FROM detector_readings WHERE speed > 0
    UNION ALL
    SELECT detector_id, speed, pass + 1 FROM remaining WHERE pass < 5
    WINDOW detector AS (PARTITION BY detector_id)
    QUALIFY abs(speed - avg(speed) OVER detector) <= 3 * stddev_pop(speed) OVER detector + 0.000001),
passes AS (
    SELECT detector_id, pass, count(*) AS n, avg(speed) AS mean, stddev_pop(speed) AS spread
    FROM remaining GROUP BY ALL)
SELECT detector_id, min(n) AS kept, max(n) - min(n) AS removed, (count(DISTINCT n) - 1)::INT AS rounds,
       arg_max(mean, pass) AS mean_speed, arg_max(spread, pass) AS stddev_speed
FROM passes GROUP BY detector_id
"""


def fit_speed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of speed on occupancy for each detector."""
    return fit_speed_occupancy_regression(read_history(spark, data_dir))


SPEED_OCCUPANCY_SQL = """
SELECT detector_id, count(*) AS points, regr_intercept(speed, occupancy) AS intercept,
       regr_slope(speed, occupancy) AS slope, if(min(speed) < max(speed), regr_r2(speed, occupancy), NULL) AS r_squared
FROM detector_readings WHERE speed > 0 AND occupancy BETWEEN 0 AND 100
GROUP BY detector_id HAVING count(DISTINCT occupancy) >= 2
"""


def speed_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely change point in each detector's daily median speed, a sign of calibration drift."""
    return detect_level_shifts(read_history(spark, data_dir))


LEVEL_SHIFTS_SQL = f"""
WITH {READINGS_SQL},
days AS (SELECT detector_id, day, median(speed) AS speed FROM readings WHERE speed > 0 GROUP BY ALL),
parts AS (
    SELECT detector_id, cut.day AS shift_day, days.day < cut.day AS earlier, count(*) AS n, avg(days.speed) AS level,
           count(*) * var_pop(days.speed) AS error
    FROM days cut JOIN days USING (detector_id) GROUP BY ALL),
splits AS (
    SELECT detector_id, a.n + b.n AS days_observed, shift_day, a.level AS speed_before, b.level AS speed_after
    FROM parts a JOIN parts b USING (detector_id, shift_day)
    WHERE a.earlier AND NOT b.earlier AND a.n >= 3 AND b.n >= 3
    QUALIFY a.error + b.error <= min(a.error + b.error) OVER (PARTITION BY detector_id) + 0.000001)
FROM splits QUALIFY shift_day = min(shift_day) OVER (PARTITION BY detector_id)
"""


def forecast_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast flow one hour ahead for the last three days, using a model trained on earlier data."""
    return forecast_flows(read_history(spark, data_dir)).predictions


def impute_speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute speeds for the last three days from the other metrics, using a model trained on earlier data."""
    return impute_speeds(read_history(spark, data_dir)).predictions.drop("mean_speed")


def cluster_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group detectors into four clusters by daily traffic profile, such as morning, evening or night peaks."""
    return cluster_profiles(build_daily_profiles(read_history(spark, data_dir)))


def detect_traffic_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when adjacent detectors report congestion that is unusual for the time, most severe first."""
    lane_sections = build_sections(read_input(spark, data_dir, "detectors"))
    return find_incidents(
        read_history(spark, data_dir), lane_sections, read_placements(spark, data_dir)
    )
