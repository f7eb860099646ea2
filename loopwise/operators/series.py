"""Basic statistics and pre-aggregation for a readings table and its per-detector series."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import from_micros, seconds_between, utc_day
from loopwise.functions.measures import build_aggregations, per_reading
from loopwise.plans.slices import TimeSlices

SERIES_KEY = ("detector_id",)
READING_KEY = ("detector_id", "reading_time")


def time_extent_aggregates() -> list[Column]:
    """Return aggregate expressions for the `first_time` and `last_time` of a group of readings."""
    return [
        F.min("reading_time").alias("first_time"),
        F.max("reading_time").alias("last_time"),
    ]


def get_table_extent(readings: DataFrame) -> DataFrame:
    """Return one row with the `total_rows`, `first_time` and `last_time` of the whole table."""
    return readings.agg(F.count("*").alias("total_rows"), *time_extent_aggregates())


def get_time_bounds(readings: DataFrame) -> tuple[datetime | None, datetime | None]:
    """Return the min and max timestamps, or (None, None) if empty. Used as literals, they prune later scans."""
    first, last = (
        get_table_extent(readings)
        .select(F.unix_micros("first_time"), F.unix_micros("last_time"))
        .first()
    )
    return from_micros(first), from_micros(last)


def get_latest_time(readings: DataFrame) -> datetime | None:
    """Return the timestamp of the latest reading."""
    return get_time_bounds(readings)[1]


def count_rows_per_series(readings: DataFrame) -> DataFrame:
    """Return the `row_count` of each detector, ordered by detector id."""
    return (
        readings.groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("row_count"))
        .orderBy(*SERIES_KEY)
    )


def get_series_extent(readings: DataFrame) -> DataFrame:
    """Return the `first_time` and `last_time` of each detector."""
    return readings.groupBy(*SERIES_KEY).agg(*time_extent_aggregates())


def get_daily_endpoints(readings: DataFrame) -> DataFrame:
    """Return the first and last `reading_time` per detector and UTC day, with the day's `records` on the first row.

    This much smaller table can replace the readings when only counts and time extents are needed.
    """
    daily_stats = readings.groupBy(*SERIES_KEY, utc_day()).agg(
        *build_aggregations(["records"]), *time_extent_aggregates()
    )
    return daily_stats.selectExpr(
        *SERIES_KEY,
        "stack(2, first_time, records, last_time, 0L) AS (reading_time, records)"
    )


def compute_completeness(readings: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute each detector's row count, time extent and rows per second. The rate is null for a single timestamp.

    `weight` names a column holding the number of readings each row represents.
    """
    total = F.sum(weight) if weight else F.count("*")
    return (
        readings.groupBy(*SERIES_KEY)
        .agg(total.alias("total_points"), *time_extent_aggregates())
        .withColumn("span_seconds", seconds_between("first_time", "last_time"))
        .withColumn("points_per_second", F.try_divide("total_points", "span_seconds"))
    )


def max_per_timestamp(readings: DataFrame, value_col: str = "speed") -> DataFrame:
    """Deduplicate to one row per detector and timestamp, keeping the maximum of `value_col`."""
    return readings.groupBy(*READING_KEY).agg(F.max(value_col).alias(value_col))


def preaggregate_skewed_values(
    readings: DataFrame, slices: TimeSlices, value_col: str
) -> DataFrame:
    """Apply `max_per_timestamp` only if timestamp skew warrants the extra shuffle. Callers must handle duplicates."""
    return (
        max_per_timestamp(readings, value_col)
        if slices.piled
        else readings.select(*READING_KEY, value_col)
    )


def preaggregate_skewed_summaries(
    readings: DataFrame, slices: TimeSlices, measures: Sequence[str]
) -> DataFrame:
    """Return one summary per reading, or per detector and timestamp if duplicate timestamps cause skew."""
    if slices.piled:
        return readings.groupBy(*READING_KEY).agg(*build_aggregations(measures))
    return readings.select(*READING_KEY, *per_reading(measures))
