"""Downsampling of series into time buckets. Buckets are half-open, and empty buckets produce no row."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    BUCKET_ORIGIN,
    FIVE_MINUTES,
    from_micros,
    time_bucket,
)
from loopwise.functions.measures import ROLLUP, avg_flow, build_aggregations, merge
from loopwise.operators.ranges import select_range
from loopwise.operators.series import SERIES_KEY

BUCKET_KEY = ("bucket", "detector_id")
LATEST_ROWS_LIMIT = 10


def summarise(
    readings: DataFrame,
    width: timedelta = FIVE_MINUTES,
    measures: Sequence[str] = ROLLUP,
) -> DataFrame:
    """Aggregate readings into mergeable summaries per `bucket` and detector."""
    return downsample(readings, width, build_aggregations(measures))


def coarsen(
    summaries: DataFrame, width: timedelta, measures: Sequence[str] = ROLLUP
) -> DataFrame:
    """Merge summaries into coarser buckets. `width` must be a multiple of the input bucket width."""
    return summaries.groupBy(
        time_bucket(width, "bucket").alias("bucket"), *SERIES_KEY
    ).agg(*merge(measures))


def build_rollup_report(summaries: DataFrame) -> DataFrame:
    """Convert summaries to report columns: record count, mean and peak flow, and total vehicles."""
    return summaries.select(
        *BUCKET_KEY, "records", avg_flow(), "max_flow", "total_vehicles"
    )


def downsample(
    readings: DataFrame,
    width: timedelta = FIVE_MINUTES,
    aggregates: Sequence[Column] | None = None,
    origin: datetime = BUCKET_ORIGIN,
) -> DataFrame:
    """Aggregate per `bucket` and detector, using `aggregates` or, by default, the `build_rollup_report` columns."""
    buckets = readings.groupBy(
        time_bucket(width, origin=origin).alias("bucket"), *SERIES_KEY
    )
    return (
        buckets.agg(*aggregates)
        if aggregates
        else build_rollup_report(buckets.agg(*build_aggregations(ROLLUP)))
    )


def compute_mean_flows(readings: DataFrame, width: timedelta) -> DataFrame:
    """Compute the mean `flow` per `bucket` and detector, omitting groups whose flows are all null."""
    return downsample(
        readings.filter(F.col("flow").isNotNull()), width, [F.avg("flow").alias("flow")]
    )


def get_latest_buckets(rollup: DataFrame, count: int = LATEST_ROWS_LIMIT) -> DataFrame:
    """Return the latest `count` rollup rows with `row_rank`. The limit may split a bucket; lower ids rank first."""
    order = [F.desc("bucket"), *SERIES_KEY]
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
    return rollup.orderBy(*order).limit(count).select(rank.alias("row_rank"), "*")


def latest_rollup(
    readings: DataFrame, width: timedelta = FIVE_MINUTES, count: int = LATEST_ROWS_LIMIT
) -> DataFrame:
    """Compute the latest `count` rollup rows, aggregating only the latest `count` buckets, which must contain them."""
    buckets = readings.select(
        F.unix_micros(time_bucket(width)).alias("start")
    ).distinct()
    start_micros = min(
        (row.start for row in buckets.orderBy(F.desc("start")).take(count)),
        default=None,
    )
    return get_latest_buckets(
        downsample(select_range(readings, start=from_micros(start_micros)), width),
        count,
    )


def compute_row_reduction(rollup: DataFrame) -> DataFrame:
    """Return one row comparing a rollup's size with its source row count, the sum of `records`.

    `aggregated_rows` is the size of the full detector-by-bucket grid, which can exceed the source
    row count; `actual_groups` is the rollup's actual row count.
    """
    counts = rollup.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("total_rows"),
        F.count_distinct("bucket").alias("bucket_count"),
        F.count_distinct(*SERIES_KEY).alias("detector_count"),
        F.count("*").alias("actual_groups"),
    )
    full_grid_rows = F.col("bucket_count") * F.col("detector_count")
    return counts.select(
        "total_rows",
        "bucket_count",
        "detector_count",
        full_grid_rows.alias("aggregated_rows"),
        reduction_percent(full_grid_rows),
        "actual_groups",
    )


def reduction_percent(rollup_rows: Column) -> Column:
    """Return the percentage reduction from `total_rows` to `rollup_rows`, or null for an empty table."""
    return ((1 - F.try_divide(rollup_rows, "total_rows")) * 100).alias(
        "reduction_percent"
    )
