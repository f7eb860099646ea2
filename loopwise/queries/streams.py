"""Streaming queries. Each runs a job over all available input and returns the table that the job maintains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.functions.clock import seconds_between
from loopwise.functions.measures import flow_stats_columns, build_aggregations
from loopwise.jobs.readings import get_chunk_stats
from loopwise.operators.rollups import build_rollup_report
from loopwise.operators.series import time_extent_aggregates
from loopwise.queries.common import (
    FEED_SQL,
    FLOW_STATS_COLUMNS_SQL,
    READINGS_SQL,
    ROLLUP_COLUMNS_SQL,
    create_empty_store,
    read_placements,
    xml_folder,
)
from loopwise.schemas import READING
from loopwise.sources.inputs import read_history, stream_feed
from loopwise.sources.store import Store
from loopwise.sources.tables import READINGS
from loopwise.sources.xml_folder import stream_folder
from loopwise.streaming import aggregates, intake, series, watermarked
from loopwise.streaming.runner import StreamingJob

_ALL_FILES = 2**31 - 1


def _after_feed(spark: SparkSession, data_dir: str, job: StreamingJob) -> Store:
    """Run `job` over the entire feed, writing to a new store, and return that store."""
    store = create_empty_store(spark)
    job.run(stream_feed(spark, f"{data_dir}/reading_feed.parquet"), store)
    store.sweep()
    return store


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest XML files as a stream from a folder, and summarise the stored readings per detector and day."""
    store = create_empty_store(spark)
    with xml_folder(spark, data_dir) as folder:
        intake.file_ingest_job(folder).run(stream_folder(spark, folder), store)
    daily_groups = store.read(READINGS).groupBy("day", "detector_id")
    return daily_groups.agg(
        F.count("*").alias("row_count"),
        *time_extent_aggregates(),
        *build_aggregations(["total_vehicles"]),
    )


def stream_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the feed's five-minute rollup incrementally, including arbitrarily late readings."""
    return build_rollup_report(
        _after_feed(spark, data_dir, aggregates.live_rollup()).read(
            aggregates.LIVE_ROLLUP
        )
    )


FEED_ROLLUP_SQL = f"""
WITH {FEED_SQL}
SELECT bucket, detector_id, {ROLLUP_COLUMNS_SQL} FROM feed GROUP BY ALL
"""


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each five-minute bucket once, when the one-hour watermark passes its end, with no later updates."""
    store = create_empty_store(spark)
    # The feed files are unordered, so read them all in one micro-batch to avoid splitting a delivery.
    watermarked.closing_rollup().run(
        stream_feed(spark, f"{data_dir}/reading_feed.parquet", _ALL_FILES), store
    )
    return build_rollup_report(store.read(watermarked.CLOSED_BUCKETS))


CLOSED_BUCKETS_SQL = f"""
WITH {FEED_SQL},
arrivals AS (SELECT *, date_trunc('hour', received_at) AS delivery, bucket + INTERVAL 65 MINUTE AS closes FROM feed),
deliveries AS (
    SELECT delivery,
           max(max(reading_time)) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM arrivals GROUP BY delivery)
SELECT bucket, detector_id, {ROLLUP_COLUMNS_SQL}
FROM arrivals JOIN deliveries USING (delivery)
WHERE (newest IS NULL OR closes > newest) AND closes <= (SELECT max(reading_time) FROM feed) GROUP BY ALL
"""


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's on-time readings and return those over an hour late, which are staged for backfill."""
    late_readings = _after_feed(spark, data_dir, intake.timely_intake()).read(
        intake.LATE_ARRIVALS
    )
    delay = seconds_between("reading_time", "received_at").alias("delay_seconds")
    return late_readings.select(
        "arrival_id", "detector_id", "reading_time", "day", delay
    )


LATE_READINGS_SQL = f"""
WITH {FEED_SQL}
SELECT arrival_id, detector_id, reading_time, day,
       date_diff('microsecond', reading_time, received_at) / 1e6 AS delay_seconds
FROM feed WHERE received_at > reading_time + INTERVAL 1 HOUR
"""


def backfill_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the feed's on-time readings, backfill late ones in one batch, and return statistics per day partition."""
    store = _after_feed(spark, data_dir, intake.timely_intake())
    intake.backfill(store)
    store.sweep()
    return get_chunk_stats(store)


BACKFILLED_DAYS_SQL = f"""
WITH {FEED_SQL}
SELECT day, count(*) AS row_count, count(DISTINCT detector_id) AS detector_count, min(reading_time) AS first_time,
       max(reading_time) AS last_time, sum(n_veh_entered)::BIGINT AS total_vehicles
FROM feed GROUP BY day
"""


def stream_deduplicate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed and return the stored readings."""
    return (
        _after_feed(spark, data_dir, intake.distinct_intake())
        .read(READINGS)
        .drop("day")
    )


DISTINCT_FEED_SQL = f"""
WITH {FEED_SQL}
SELECT DISTINCT {", ".join(READING)} FROM feed
"""


def stream_gap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track gaps longer than ten seconds in the feed, updating a gap when a late reading falls within it."""
    return (
        _after_feed(spark, data_dir, series.live_gaps())
        .read(series.LIVE_GAPS)
        .drop("day")
    )


FEED_GAPS_SQL = f"""
WITH {FEED_SQL}
SELECT detector_id, lag(reading_time) OVER (PARTITION BY detector_id ORDER BY reading_time) AS prev_time,
       reading_time AS curr_time, date_diff('microsecond', prev_time, curr_time) / 1e6 AS gap_seconds
FROM feed QUALIFY gap_seconds > 10
"""


def stream_resample_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the feed's speeds to a one-minute grid, updating them for late and corrected readings."""
    return (
        _after_feed(spark, data_dir, series.live_speeds())
        .read(series.LIVE_SPEEDS)
        .drop("day")
    )


FEED_SPEED_GRID_SQL = f"""
WITH {FEED_SQL},
points AS (
    SELECT detector_id, reading_time, speed FROM feed
    QUALIFY row_number() OVER (PARTITION BY detector_id, reading_time ORDER BY received_at DESC, arrival_id DESC) = 1
        AND speed > 0),
grid AS (
    SELECT DISTINCT detector_id, date_trunc('minute', reading_time) + to_minutes(ahead) AS grid_time
    FROM (SELECT *, unnest(generate_series(0, 5)) AS ahead FROM points))
SELECT g.*,
       if(a.reading_time = b.reading_time, b.speed,
          b.speed + (a.speed - b.speed) * date_diff('microsecond', b.reading_time, grid_time)
                                        / date_diff('microsecond', b.reading_time, a.reading_time)) AS speed
FROM grid g
ASOF JOIN points b ON g.detector_id = b.detector_id AND grid_time >= b.reading_time
ASOF JOIN points a ON g.detector_id = a.detector_id AND grid_time <= a.reading_time
WHERE date_diff('microsecond', b.reading_time, a.reading_time) <= 300e6
"""


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detector's latest reading and its lag behind the feed's maximum event time."""
    latest_readings = _after_feed(spark, data_dir, aggregates.live_latest()).read(
        aggregates.LATEST_ARRIVALS
    )
    lag_seconds = seconds_between(
        "reading_time", latest_readings.agg(F.max("reading_time")).scalar()
    ).alias("behind_seconds")
    return latest_readings.select(
        "detector_id",
        "arrival_id",
        "reading_time",
        "flow",
        "speed",
        "occupancy",
        lag_seconds,
    )


LATEST_READINGS_SQL = f"""
WITH {FEED_SQL}
SELECT detector_id, arrival_id, reading_time, flow, speed, occupancy,
       date_diff('microsecond', reading_time, max(reading_time) OVER ()) / 1e6 AS behind_seconds
FROM feed
QUALIFY row_number() OVER (PARTITION BY detector_id ORDER BY reading_time DESC, received_at DESC, arrival_id DESC) = 1
"""


def stream_four_hour_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's flow statistics and peak time per detector over four-hour windows that slide hourly."""
    windows = _after_feed(spark, data_dir, aggregates.live_peaks()).read(
        aggregates.LIVE_PEAKS
    )
    return windows.select(
        "detector_id", F.col("bucket").alias("window_start"), *flow_stats_columns()
    )


FEED_PEAKS_SQL = f"""
WITH {FEED_SQL}
SELECT detector_id, window_start, {FLOW_STATS_COLUMNS_SQL}
FROM (SELECT *, hour_start - to_hours(unnest([0, 1, 2, 3])) AS window_start FROM feed) GROUP BY ALL
"""


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's final alerts: five-minute buckets in which most speeds were below half the speed limit."""
    store = _after_feed(
        spark, data_dir, aggregates.live_alerts(read_placements(spark, data_dir))
    )
    alerts = store.read(aggregates.LIVE_ALERTS)
    return alerts.select(
        "detector_id", "bucket", "edge_id", "measured", "slow", "min_speed"
    )


CONGESTION_ALERTS_SQL = f"""
WITH {FEED_SQL}
SELECT detector_id, bucket, edge_id, count(*) AS measured, count(*) FILTER (speed < speed_limit / 2) AS slow,
       min(speed) AS min_speed
FROM feed JOIN detectors USING (detector_id) JOIN lanes USING (lane_id)
WHERE speed > 0 GROUP BY ALL HAVING slow > measured / 2
"""


def stream_flow_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's hourly flow with the historical mean for the same detector and hour of day."""
    store = _after_feed(
        spark, data_dir, aggregates.live_deviation(read_history(spark, data_dir))
    )
    hourly_flows = store.read(aggregates.LIVE_DEVIATION).withColumnRenamed(
        "bucket", "hour_start"
    )
    return hourly_flows.select(
        "detector_id", "hour_start", "avg_flow", "usual_flow", "flow_ratio"
    )


FLOW_DEVIATION_SQL = f"""
WITH {READINGS_SQL}, {FEED_SQL},
usual AS (SELECT detector_id, hour(reading_time) AS hour_of_day, avg(flow) AS usual_flow FROM readings GROUP BY ALL),
live AS (
    SELECT detector_id, hour_start, hour(reading_time) AS hour_of_day, avg(flow) AS avg_flow
    FROM feed WHERE flow IS NOT NULL GROUP BY ALL)
SELECT detector_id, hour_start, avg_flow, usual_flow, if(usual_flow > 0, avg_flow / usual_flow, NULL) AS flow_ratio
FROM live LEFT JOIN usual USING (detector_id, hour_of_day)
"""
