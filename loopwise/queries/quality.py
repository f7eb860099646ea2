"""Data quality queries for historical readings and the feed."""

from pyspark.sql import DataFrame, SparkSession

from loopwise.operators.quality import (
    audit_readings,
    deduplicate,
    compute_arrival_latency,
    find_misspelt_ids,
    find_outliers,
    find_time_shifted_duplicates,
    find_stuck_periods,
)
from loopwise.queries.common import FEED_SQL, READINGS_SQL, create_empty_store
from loopwise.schemas import METRICS, READING
from loopwise.session import small_split_settings, using_settings
from loopwise.sources.inputs import read_history, read_input
from loopwise.sources.tables import CLEAN_READINGS


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by detector and timestamp, and store them with counts of copies and distinct versions."""
    store = create_empty_store(spark)
    history = read_history(spark, data_dir)
    with using_settings(spark, small_split_settings(spark, history.count())):
        store.append(CLEAN_READINGS, deduplicate(history), is_spread=True)
    return store.read(CLEAN_READINGS).drop("day")


CLEAN_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT {", ".join(READING)}, count(*) OVER instant AS copies,
       count(DISTINCT ({", ".join(METRICS)})) OVER instant AS versions
FROM readings
WINDOW instant AS (PARTITION BY detector_id, reading_time)
QUALIFY row_number() OVER (
    PARTITION BY detector_id, reading_time
    ORDER BY speed DESC NULLS LAST, flow DESC NULLS LAST, occupancy DESC NULLS LAST, veh_length DESC NULLS LAST,
             n_veh_contrib DESC NULLS LAST, n_veh_entered DESC NULLS LAST) = 1
"""


def shifted_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of readings that appear to have been reloaded, with the time offset to the next duplicate."""
    return find_time_shifted_duplicates(read_history(spark, data_dir))


TIME_SHIFTED_DUPLICATES_SQL = f"""
WITH {READINGS_SQL},
twins AS (
    SELECT *, lead(reading_time) OVER (PARTITION BY detector_id, {", ".join(METRICS)} ORDER BY reading_time) AS again
    FROM (SELECT DISTINCT * FROM readings WHERE speed > 0) QUALIFY again IS NOT NULL)
SELECT detector_id, day, date_diff('microsecond', reading_time, again) / 1e6 AS shift_seconds,
       count(*) AS twins, min(reading_time) AS first_time, max(reading_time) AS last_time
FROM twins GROUP BY ALL HAVING count(DISTINCT speed) >= 3
"""


def misspelt_detector_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detector IDs that fail to match a registered ID only because of case or leading or trailing spaces."""
    return find_misspelt_ids(
        read_history(spark, data_dir), read_input(spark, data_dir, "detectors")
    )


MISSPELT_IDS_SQL = f"""
WITH {READINGS_SQL},
strays AS (
    SELECT detector_id, count(*) AS records, min(reading_time) AS first_time, max(reading_time) AS last_time
    FROM readings ANTI JOIN detectors USING (detector_id) GROUP BY ALL)
SELECT s.detector_id, d.detector_id AS registered_id, records, first_time, last_time
FROM strays s JOIN detectors d ON lower(trim(s.detector_id, ' ')) = lower(trim(d.detector_id, ' '))
QUALIFY count(*) OVER (PARTITION BY s.detector_id) = 1
"""


def reading_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each detector's readings with null, default or out-of-range values, and flag whether it is registered."""
    return audit_readings(
        read_history(spark, data_dir), read_input(spark, data_dir, "detectors")
    )


AUDIT_SQL = f"""
SELECT detector_id, count(lane_id) > 0 AS registered, count(reading_time) AS records,
       count(reading_time) FILTER ({" OR ".join(f"{name} IS NULL" for name in METRICS)}) AS null_rows,
       count(*) FILTER ({" AND ".join(f"{name} = 0" for name in METRICS)}) AS zero_rows,
       count(*) FILTER (speed = -1) AS no_vehicle_rows,
       count(*) FILTER (n_veh_contrib < 0 OR n_veh_entered < 0 OR flow < 0 OR occupancy < 0 OR occupancy > 100
                        OR nullif(speed, -1) < 0 OR nullif(veh_length, -1) < 0) AS impossible_rows
FROM detector_readings FULL JOIN detectors USING (detector_id) GROUP BY detector_id
"""


def stuck_detector_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a detector reported an identical speed for ten or more consecutive readings."""
    return find_stuck_periods(read_history(spark, data_dir))


STUCK_PERIODS_SQL = f"""
WITH {READINGS_SQL},
instants AS (SELECT detector_id, reading_time, max(speed) AS speed FROM readings GROUP BY ALL),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY detector_id ORDER BY reading_time)
            - row_number() OVER (PARTITION BY detector_id, speed ORDER BY reading_time) AS spell
    FROM instants)
SELECT detector_id, min(reading_time) AS spell_start, max(reading_time) AS spell_end, count(*) AS points, speed
FROM numbered WHERE speed > 0 GROUP BY detector_id, speed, spell HAVING points >= 10
"""


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speed outliers using the modified z-score against each detector's daily median."""
    return find_outliers(read_history(spark, data_dir))


OUTLIERS_SQL = f"""
WITH {READINGS_SQL},
centred AS (SELECT *, median(speed) OVER (PARTITION BY detector_id, day) AS median_speed FROM readings WHERE speed > 0)
SELECT detector_id, reading_time, speed, median_speed,
       0.6745 * (speed - median_speed)
           / nullif(median(abs(speed - median_speed)) OVER (PARTITION BY detector_id, day), 0) AS score
FROM centred QUALIFY abs(score) > 3.5
"""


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, p95 and maximum arrival latency and the out-of-order reading count per detector."""
    return compute_arrival_latency(read_input(spark, data_dir, "reading_feed"))


ARRIVAL_LATENCY_SQL = f"""
WITH {FEED_SQL},
delays AS (
    SELECT detector_id, date_diff('microsecond', reading_time, received_at) / 1e6 AS delay,
           reading_time < max(reading_time) OVER (
               PARTITION BY detector_id ORDER BY epoch_us(received_at)
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
    FROM feed)
SELECT detector_id, count(*) AS arrivals, list(delay ORDER BY delay)[ceil(0.5 * arrivals)::BIGINT] AS median_delay,
       list(delay ORDER BY delay)[ceil(0.95 * arrivals)::BIGINT] AS p95_delay, max(delay) AS max_delay,
       count(*) FILTER (overtaken) AS out_of_order
FROM delays GROUP BY detector_id
"""
