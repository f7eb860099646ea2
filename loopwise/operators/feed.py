"""Lateness and deduplication rules for the feed, where readings may be late, duplicated or corrected."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import HOUR, to_micros, micros_between
from loopwise.operators.series import SERIES_KEY

ARRIVAL_ORDER = ("received_at", "arrival_id")


def is_late(allowed_lateness: timedelta = HOUR) -> Column:
    """Return whether a row arrived strictly more than `allowed_lateness` after its reading time."""
    return micros_between("reading_time", "received_at") > to_micros(allowed_lateness)


def get_latest_arrivals(feed: DataFrame) -> DataFrame:
    """Deduplicate by detector and reading time, keeping the row that arrived last."""
    return _max_row_per_key(feed, ["reading_time", *SERIES_KEY], ARRIVAL_ORDER)


def newest_arrivals(feed: DataFrame) -> DataFrame:
    """Return each detector's row with the latest reading time, breaking ties by latest arrival."""
    return _max_row_per_key(feed, SERIES_KEY, ["reading_time", *ARRIVAL_ORDER])


def _max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    row_struct = F.struct(*order_cols, *df.drop(*keys, *order_cols).columns)
    return (
        df.groupBy(*keys)
        .agg(F.max(row_struct).alias("row"))
        .select(*keys, "row.*")
        .select(*df.columns)
    )
