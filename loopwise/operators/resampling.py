"""Resample irregular time series onto a regular grid, and backtest the fill methods."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    ceil_to,
    to_micros,
    micros_between,
    sequence_or_null,
    time_bucket,
)
from loopwise.functions.numbers import interpolate_linear, elapsed_fraction
from loopwise.operators.rollups import compute_mean_flows
from loopwise.operators.series import SERIES_KEY, max_per_timestamp
from loopwise.plans.slices import plan_time_slices, with_adjacent

_CELLS_PER_SLICE = 10_000


def resample(
    readings: DataFrame,
    step: timedelta = 10 * SECOND,
    max_gap: timedelta = MINUTE,
    value: str = "speed",
) -> DataFrame:
    """Resample a metric at each multiple of `step` that falls on a reading or between two at most `max_gap` apart.

    Values between readings are linearly interpolated and flagged as `interpolated`. Duplicate timestamps
    use the maximum value. Only the first and last readings between two grid points affect the result,
    so the rest are dropped before the shuffle.
    """
    time_micros = F.unix_micros("reading_time")
    # Each cell ends on a grid point, inclusive. Negating the time lets max() select the earliest reading.
    cells = (
        readings.groupBy(ceil_to(time_micros, to_micros(step)), *SERIES_KEY)
        .agg(
            F.min("reading_time").alias("first_time"),
            F.max(F.struct(-time_micros, value))[value].alias("first_value"),
            F.max("reading_time").alias("last_time"),
            F.max(F.struct(time_micros, value))[value].alias("last_value"),
        )
        .select(*SERIES_KEY, "first_time", "first_value", "last_time", "last_value")
    )
    time_slice = time_bucket(step * _CELLS_PER_SLICE, "first_time")
    with_next = with_adjacent(
        cells, SERIES_KEY, [time_slice], cells.drop(*SERIES_KEY).columns, ["following"]
    )

    start = F.col("last_time")
    end = F.col("following.first_time")
    within_max_gap = micros_between(start, end) <= to_micros(max_gap)
    grid_end = F.when(within_max_gap, F.unix_micros(end) - 1).otherwise(
        F.unix_micros(start)
    )
    grid = F.explode(
        sequence_or_null(
            ceil_to(F.unix_micros(start), to_micros(step)), grid_end, to_micros(step)
        )
    )
    grid_time = F.timestamp_micros("grid")
    interpolated = interpolate_linear(
        F.col("last_value"),
        F.col("following.first_value"),
        elapsed_fraction(start, grid_time, end),
    )
    return with_next.withColumn("grid", grid).select(
        *SERIES_KEY,
        grid_time.alias("grid_time"),
        F.when(grid_time == start, F.col("last_value"))
        .otherwise(interpolated)
        .alias(value),
        (grid_time != start).alias("interpolated"),
    )


def fill_empty_buckets(readings: DataFrame, width: timedelta = HOUR) -> DataFrame:
    """Return the mean flow of every `bucket` from a detector's first `observed` bucket to its last.

    Empty buckets are forward-filled in `carried_flow` and linearly interpolated between
    the surrounding observed buckets in `linear_flow`.
    """
    observed = compute_mean_flows(readings, width)
    time_slice = time_bucket(width * _CELLS_PER_SLICE, "bucket")
    start = F.col("bucket")
    end = F.col("following.bucket")
    grid_end = F.coalesce(F.unix_micros(end) - 1, F.unix_micros(start))
    bucket = F.timestamp_micros("grid")
    interpolated = interpolate_linear(
        F.col("flow"), F.col("following.flow"), elapsed_fraction(start, bucket, end)
    )
    return (
        with_adjacent(
            observed, SERIES_KEY, [time_slice], ["bucket", "flow"], ["following"]
        )
        .withColumn(
            "grid",
            F.explode(
                sequence_or_null(F.unix_micros(start), grid_end, to_micros(width))
            ),
        )
        .select(
            *SERIES_KEY,
            bucket.alias("bucket"),
            (bucket == start).alias("observed"),
            F.col("flow").alias("carried_flow"),
            F.when(bucket == start, F.col("flow"))
            .otherwise(interpolated)
            .alias("linear_flow"),
        )
    )


def backtest_fills(readings: DataFrame, value: str = "speed") -> DataFrame:
    """Compute each detector's leave-one-out mean absolute error for linear, midpoint and forward fill."""
    slices = plan_time_slices(readings)
    sliced = slices.cut(max_per_timestamp(readings, value))
    with_neighbours = with_adjacent(
        sliced,
        SERIES_KEY,
        slices.parts,
        ["reading_time", value],
        ["previous", "following"],
    )
    prev_val = F.col("previous")[value]
    next_val = F.col("following")[value]
    fraction = elapsed_fraction(
        "previous.reading_time", "reading_time", "following.reading_time"
    )
    estimates = {
        "linear": interpolate_linear(prev_val, next_val, fraction),
        "midpoint": (prev_val + next_val) / 2,
        "carry": prev_val,
    }
    errors = [
        F.avg(F.abs(estimate - F.col(value))).alias(f"{name}_mae")
        for name, estimate in estimates.items()
    ]
    interior_points = with_neighbours.filter(
        prev_val.isNotNull() & next_val.isNotNull()
    )
    return interior_points.groupBy(*SERIES_KEY).agg(
        F.count(value).alias("tested_points"), *errors
    )
