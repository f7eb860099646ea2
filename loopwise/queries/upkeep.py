"""Store maintenance queries: compaction, retention, archiving and upserting corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.functions.clock import DAY, hour_of_day
from loopwise.functions.measures import avg_flow
from loopwise.jobs.merge import merge_feed, read_readings_with_origin
from loopwise.jobs.readings import (
    append_readings,
    get_chunk_stats,
    get_latest_timestamp,
)
from loopwise.jobs.summaries import read_grains_with_raw_counts
from loopwise.jobs.upkeep import (
    CompactedDay,
    archive_older_than,
    compact,
    compact_older_than,
    compute_daily_totals,
    drop_older_than,
    rechunk,
    run_maintenance,
    find_uncompacted_days,
)
from loopwise.operators.rollups import BUCKET_KEY
from loopwise.plans.workspace import saved, create_local_df
from loopwise.queries.common import (
    FEED_SQL,
    LATEST_TIME_SQL,
    READINGS_SQL,
    ROLLUP_COLUMNS_SQL,
    create_empty_store,
    create_history_store,
)
from loopwise.schemas import READING
from loopwise.sources.inputs import read_history, read_input
from loopwise.sources.tables import READINGS


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history in morning and afternoon batches, compact every day, and return compaction statistics."""
    store = create_empty_store(spark)
    history_df = read_history(spark, data_dir)
    is_morning = hour_of_day() < 12
    for batch_filter in (is_morning, ~is_morning):
        append_readings(store, history_df.filter(batch_filter))
    stats_df = create_local_df(
        spark,
        compact(store),
        dict.fromkeys(CompactedDay._fields, "bigint") | {"day": "date"},
    )
    store.sweep()
    return get_chunk_stats(store).drop("first_time", "last_time").join(stats_df, "day")


def compact_old_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact days that ended at least a week before the latest reading, and return statistics for every day."""
    store = create_history_store(spark, data_dir)
    if now := get_latest_timestamp(store):
        compact_older_than(store, now)
    store.sweep()
    is_compacted = ~F.col("day").isin(find_uncompacted_days(store))
    return get_chunk_stats(store).select(
        "day", is_compacted.alias("compacted"), "row_count", "total_vehicles"
    )


COMPACTED_DAYS_SQL = f"""
WITH {READINGS_SQL}
SELECT day, day + INTERVAL 1 DAY <= {LATEST_TIME_SQL} - INTERVAL 7 DAY AS compacted,
       count(*) AS row_count, sum(n_veh_entered)::BIGINT AS total_vehicles
FROM readings GROUP BY day
"""


def drop_expired_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop days that ended at least two weeks before the latest reading, and return row counts before and after."""
    store = create_history_store(spark, data_dir)
    before_df = saved(
        store.read(READINGS).groupBy("day").agg(F.count("*").alias("rows_before"))
    )
    now = get_latest_timestamp(store)
    dropped_days = drop_older_than(store, now) if now else []
    store.sweep()
    after_df = store.read(READINGS).groupBy("day").agg(F.count("*").alias("rows_after"))
    counts_df = before_df.join(after_df, "day", "left").fillna(0)
    return counts_df.select(
        "day",
        F.col("day").isin(dropped_days).alias("dropped"),
        "rows_before",
        "rows_after",
    )


EXPIRED_DAYS_SQL = f"""
WITH {READINGS_SQL},
days AS (
    SELECT day, day + INTERVAL 1 DAY <= {LATEST_TIME_SQL} - INTERVAL 14 DAY AS dropped, count(*) AS rows_before
    FROM readings GROUP BY day)
SELECT *, if(dropped, 0, rows_before) AS rows_after FROM days
"""


def downsample_then_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace readings older than a week with five-minute rollups, and return daily detector totals from both tiers."""
    store = create_history_store(spark, data_dir)
    if now := get_latest_timestamp(store):
        archive_older_than(store, now)
    store.sweep()
    return compute_daily_totals(store)


TIERED_DAYS_SQL = f"""
WITH {READINGS_SQL},
aged AS (SELECT *, day + INTERVAL 1 DAY <= {LATEST_TIME_SQL} - INTERVAL 7 DAY AS archived FROM readings)
SELECT detector_id, day, if(archived, 'rollup', 'raw') AS tier,
       if(archived, count(DISTINCT bucket), count(*)) AS stored_rows, {ROLLUP_COLUMNS_SQL}
FROM aged GROUP BY detector_id, day, archived
"""


def store_upkeep_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run maintenance with ten-day retention before and after appending the feed, and return rollups at every grain."""
    store = create_empty_store(spark)
    for batch_df in (
        read_history(spark, data_dir),
        read_input(spark, data_dir, "reading_feed"),
    ):
        append_readings(store, batch_df)
        if now := get_latest_timestamp(store):
            run_maintenance(store, now, keep=10 * DAY)
    store.sweep()
    rollups_df = read_grains_with_raw_counts(store)
    return rollups_df.select(
        "grain",
        *BUCKET_KEY,
        "records",
        avg_flow(),
        "max_flow",
        "total_vehicles",
        "raw_rows",
    )


RETAINED_GRANULARITIES_SQL = f"""
WITH {READINGS_SQL}, {FEED_SQL},
stored AS (
    SELECT *, day + INTERVAL 1 DAY > max(reading_time) OVER () - INTERVAL 10 DAY AS is_raw
    FROM (FROM readings UNION ALL BY NAME FROM feed)),
grains (grain, minutes) AS (VALUES ('five_minutes', 5), ('hour', 60), ('day', 1440), ('week', 10080))
SELECT grain, time_bucket(to_minutes(minutes), reading_time) AS bucket, detector_id, {ROLLUP_COLUMNS_SQL},
       count(*) FILTER (is_raw) AS raw_rows
FROM (SELECT * EXCLUDE (bucket) FROM stored), grains GROUP BY ALL
"""


def rechunk_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the stored history from daily to weekly chunks, append the feed, and return per-chunk statistics."""
    store = create_history_store(spark, data_dir)
    rechunk(store, 7)
    append_readings(store, read_input(spark, data_dir, "reading_feed"))
    store.sweep()
    return get_chunk_stats(store).withColumnRenamed("day", "chunk_start")


WEEKLY_CHUNKS_SQL = f"""
WITH {READINGS_SQL}, {FEED_SQL}
SELECT date_trunc('week', day)::DATE AS chunk_start, count(*) AS row_count,
       count(DISTINCT detector_id) AS detector_count, min(reading_time) AS first_time, max(reading_time) AS last_time,
       sum(n_veh_entered)::BIGINT AS total_vehicles
FROM (FROM readings UNION ALL BY NAME FROM feed) GROUP BY chunk_start
"""


def upsert_feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest feed arrival per key into the stored history, and return all readings with their origin."""
    store = create_history_store(spark, data_dir)
    merge_feed(store, read_input(spark, data_dir, "reading_feed"))
    store.sweep()
    return read_readings_with_origin(store)


MERGED_READINGS_SQL = f"""
WITH {READINGS_SQL}, {FEED_SQL},
winners AS (
    SELECT {", ".join(READING)} FROM feed
    QUALIFY row_number() OVER (PARTITION BY detector_id, reading_time ORDER BY received_at DESC, arrival_id DESC) = 1)
SELECT *, 'updated' AS origin FROM winners SEMI JOIN readings USING (detector_id, reading_time)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN readings USING (detector_id, reading_time)
UNION ALL
SELECT {", ".join(READING)}, 'kept' FROM readings ANTI JOIN winners USING (detector_id, reading_time)
"""
