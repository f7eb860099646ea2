"""Queries for detecting, filling and diagnosing gaps in time series."""

from pyspark.sql import DataFrame, SparkSession

from loopwise.operators.gaps import (
    fill_gaps,
    find_gaps,
    longest_gaps,
    suggest_fill,
    with_previous,
)
from loopwise.operators.outages import (
    compute_availability,
    compute_neighbour_coverage,
    split_into_runs,
)
from loopwise.queries.common import READINGS_SQL
from loopwise.sources.inputs import read_history, read_input

_PERIODS_SQL = """periods AS (
    SELECT detector_id, round(period_seconds * 1e6)::BIGINT AS period FROM detectors WHERE period > 0)"""
_SILENCES_SQL = """silences AS (
    SELECT detector_id, lane_id, reading_time, n_veh_entered,
           lag(reading_time) OVER (PARTITION BY detector_id ORDER BY reading_time) AS prev_time,
           date_diff('microsecond', prev_time, reading_time) / 1e6 > greatest(10, period_seconds) AS too_long
    FROM readings LEFT JOIN detectors USING (detector_id))"""


def previous_reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's speed with the previous reading's time and speed, and the seconds between them."""
    return with_previous(
        read_history(spark, data_dir).select("detector_id", "reading_time", "speed")
    )


PREVIOUS_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT detector_id, reading_time, speed, lag(reading_time) OVER series AS prev_time,
       lag(speed) OVER series AS prev_speed, date_diff('microsecond', prev_time, reading_time) / 1e6 AS gap_seconds
FROM readings WINDOW series AS (PARTITION BY detector_id ORDER BY reading_time, speed NULLS FIRST)
"""


def all_gaps_with_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all gaps longer than ten seconds, with the mean of the two endpoint speeds as the fill value."""
    return suggest_fill(find_gaps(read_history(spark, data_dir)))


GAPS_SQL = f"""
SELECT detector_id, prev_time, reading_time AS curr_time, prev_speed, speed AS curr_speed, gap_seconds,
       (prev_speed + speed) / 2 AS fill_speed
FROM ({PREVIOUS_READINGS_SQL}) WHERE gap_seconds > 10
"""


def longest_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's five longest gaps with their fill values."""
    return longest_gaps(all_gaps_with_fill(spark, data_dir))


LONGEST_GAPS_SQL = f"""
SELECT detector_id,
       (row_number() OVER (PARTITION BY detector_id ORDER BY gap_seconds DESC, prev_time))::INT AS gap_rank,
       * EXCLUDE (detector_id)
FROM ({GAPS_SQL}) QUALIFY gap_rank <= 5
"""


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing readings for registered detectors in gaps of up to five minutes, using the gap's fill speed."""
    return fill_gaps(
        read_history(spark, data_dir), read_input(spark, data_dir, "detectors")
    )


GAP_FILLS_SQL = f"""
WITH {_PERIODS_SQL}
SELECT detector_id,
       make_timestamp(unnest(range(epoch_us(prev_time) + period, epoch_us(curr_time), period))) AS fill_time,
       prev_time AS gap_start, fill_speed
FROM ({GAPS_SQL}) JOIN periods USING (detector_id) WHERE gap_seconds <= 300
"""


def reporting_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each detector's readings into runs, splitting at gaps longer than both its period and ten seconds."""
    return split_into_runs(
        read_history(spark, data_dir), read_input(spark, data_dir, "detectors")
    )


RUNS_SQL = f"""
WITH {READINGS_SQL}, {_SILENCES_SQL},
numbered AS (
    SELECT *, 1 + count(*) FILTER (too_long) OVER (PARTITION BY detector_id ORDER BY reading_time) AS run_number
    FROM silences)
SELECT detector_id, run_number, min(reading_time) AS run_start, max(reading_time) AS run_end, count(*) AS records,
       sum(n_veh_entered)::BIGINT AS total_vehicles
FROM numbered GROUP BY ALL
"""


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of expected readings received per registered detector and day, including days with none."""
    return compute_availability(
        read_history(spark, data_dir), read_input(spark, data_dir, "detectors")
    )


AVAILABILITY_SQL = f"""
WITH {READINGS_SQL}, {_PERIODS_SQL},
expected AS (
    SELECT *, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM readings))::DATE AS day
    FROM periods)
SELECT detector_id, day, ceil(86400e6 / period)::BIGINT AS expected_slots,
       count(DISTINCT date_diff('microsecond', day::TIMESTAMP, reading_time) // period) AS filled_slots,
       filled_slots / expected_slots AS availability
FROM expected LEFT JOIN readings USING (detector_id, day) GROUP BY detector_id, day, period
"""


def gap_neighbour_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the same-lane detectors that reported during each long gap, to distinguish detector faults from outages."""
    return compute_neighbour_coverage(
        read_history(spark, data_dir), read_input(spark, data_dir, "detectors")
    )


NEIGHBOUR_COVERAGE_SQL = f"""
WITH {READINGS_SQL}, {_SILENCES_SQL},
pairs AS (
    SELECT s.detector_id, prev_time AS gap_start, reading_time AS gap_end, d.detector_id AS neighbour
    FROM silences s LEFT JOIN detectors d ON s.lane_id = d.lane_id AND s.detector_id <> d.detector_id
    WHERE too_long)
SELECT p.detector_id, gap_start, gap_end, count(neighbour) AS neighbours,
       count(*) FILTER (reading_time < gap_end) AS active_neighbours
FROM pairs p ASOF LEFT JOIN readings r ON neighbour = r.detector_id AND gap_start < reading_time
GROUP BY ALL
"""
