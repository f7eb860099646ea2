"""Rollup queries: on-demand aggregation, materialisation, incremental refresh and size estimation."""

from pyspark.sql import DataFrame, SparkSession

from loopwise.functions.clock import utc_day
from loopwise.functions.measures import avg_flow
from loopwise.jobs.readings import append_readings
from loopwise.jobs.summaries import build_grains, read_grains, refresh_rollup
from loopwise.operators.rollups import (
    BUCKET_KEY,
    downsample,
    latest_rollup,
    compute_row_reduction,
    build_rollup_report,
)
from loopwise.operators.sketches import (
    count_active_detectors,
    hourly_sketches,
    estimate_rollup_row_counts,
)
from loopwise.queries.common import (
    FEED_SQL,
    READINGS_SQL,
    ROLLUP_COLUMNS_SQL,
    create_empty_store,
    create_history_store,
)
from loopwise.sources.inputs import read_history, read_input
from loopwise.sources.tables import FIVE_MINUTE_ROLLUP, HOURLY_SKETCHES


def rollup_five_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, mean and peak flow, and vehicle count per detector and five-minute bucket."""
    return downsample(read_history(spark, data_dir))


ROLLUP_SQL = f"""
WITH {READINGS_SQL}
SELECT bucket, detector_id, {ROLLUP_COLUMNS_SQL} FROM readings GROUP BY ALL
"""


def latest_rollup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest rows of the five-minute rollup."""
    return latest_rollup(read_history(spark, data_dir)).drop("records")


LATEST_ROLLUP_SQL = f"""
SELECT (row_number() OVER (ORDER BY bucket DESC, detector_id))::INT AS row_rank, * EXCLUDE (records)
FROM ({ROLLUP_SQL}) QUALIFY row_rank <= 10
"""


def rollup_row_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the row count reduction from the five-minute rollup."""
    return compute_row_reduction(downsample(read_history(spark, data_dir)))


ROW_REDUCTION_SQL = f"""
WITH {READINGS_SQL}
SELECT count(*) AS total_rows, count(DISTINCT bucket) AS bucket_count, count(DISTINCT detector_id) AS detector_count,
       bucket_count * detector_count AS aggregated_rows,
       (1 - aggregated_rows / nullif(total_rows, 0)) * 100 AS reduction_percent,
       count(DISTINCT (bucket, detector_id)) AS actual_groups
FROM readings
"""


def refresh_stored_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history and its rollup, append the feed, and refresh only the rollup's affected day partitions."""
    store = create_history_store(spark, data_dir)
    refresh_rollup(store)
    append_readings(store, read_input(spark, data_dir, "reading_feed"))
    refreshed_days = refresh_rollup(store)
    store.sweep()
    return build_rollup_report(store.read(FIVE_MINUTE_ROLLUP)).withColumn(
        "refreshed", utc_day("bucket").isin(refreshed_days)
    )


REFRESHED_ROLLUP_SQL = f"""
WITH {READINGS_SQL}, {FEED_SQL}
SELECT bucket, detector_id, {ROLLUP_COLUMNS_SQL}, day IN (SELECT day FROM feed) AS refreshed
FROM (FROM readings UNION ALL BY NAME FROM feed) GROUP BY bucket, detector_id, day
"""


def rollup_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise and return hourly, daily and weekly rollups, each aggregated from the next finer grain."""
    store = create_empty_store(spark)
    build_grains(store, read_history(spark, data_dir))
    rollups = read_grains(store)
    return rollups.select(
        "grain",
        *BUCKET_KEY,
        "records",
        avg_flow(),
        "min_flow",
        "max_flow",
        "total_vehicles",
    )


ROLLUP_GRAINS_SQL = f"""
WITH {READINGS_SQL}
SELECT grain, date_trunc(grain, reading_time)::TIMESTAMP AS bucket, detector_id, count(*) AS records,
       avg(flow) AS avg_flow, min(flow) AS min_flow, max(flow) AS max_flow, sum(n_veh_entered)::BIGINT AS total_vehicles
FROM (SELECT * EXCLUDE (bucket), unnest(['hour', 'day', 'week']) AS grain FROM readings) GROUP BY ALL
"""


def approx_rollup_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rollup row counts in a single pass, for bucket widths from ten seconds to one day."""
    return estimate_rollup_row_counts(read_history(spark, data_dir))


def estimate_active_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly sketches and use them to estimate the number of active detectors per four-hour window."""
    store = create_empty_store(spark)
    store.append(HOURLY_SKETCHES, hourly_sketches(read_history(spark, data_dir)))
    return count_active_detectors(store.read(HOURLY_SKETCHES))
