"""Create, append to and query the readings table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import to_utc_date, bucket_start_date
from loopwise.functions.measures import build_aggregations
from loopwise.operators.ranges import select_range
from loopwise.operators.series import time_extent_aggregates, get_latest_time
from loopwise.sources.store import Store
from loopwise.sources.tables import READINGS


def create_store(
    store: Store, history: DataFrame | None = None, chunk_days: int = 1
) -> None:
    """Reset the store to an empty readings table and load `history` if given.

    A row with a missing timestamp or id, or an id that is too long, fails the job and leaves the existing store intact.
    """
    with store.change() as change:
        change.clear()
        change.rechunk(READINGS, chunk_days)
        if history is not None:
            change.append(READINGS, history)


def append_readings(store: Store, readings: DataFrame) -> None:
    """Append readings without deduplication, validating them as in `create_store`."""
    store.append(READINGS, readings)


def read_readings(
    store: Store, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the stored readings from `start` to `end` inclusive, pruning chunks outside that range."""
    start_date = (
        bucket_start_date(to_utc_date(start), store.manifest().chunk_width(READINGS))
        if start
        else date.min
    )
    end_date = to_utc_date(end) if end else date.max
    days = [day for day in store.days(READINGS) if start_date <= day <= end_date]
    return select_range(store.read(READINGS, days), start=start, end=end)


def get_latest_timestamp(store: Store) -> datetime | None:
    """Return the timestamp of the latest stored reading, scanning only the last date partition."""
    return get_latest_time(store.read(READINGS, store.days(READINGS)[-1:]))


def get_chunk_stats(store: Store) -> DataFrame:
    """Return the row count, detector count, time range and vehicle total per chunk, keyed by its start `day`."""
    detector_stats = (
        store.read(READINGS)
        .groupBy("day", "detector_id")
        .agg(
            *build_aggregations(["records", "total_vehicles"]),
            *time_extent_aggregates()
        )
    )
    return detector_stats.groupBy("day").agg(
        F.sum("records").alias("row_count"),
        F.count("*").alias("detector_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("total_vehicles").alias("total_vehicles"),
    )
