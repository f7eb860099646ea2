"""Window computations over a series: moving statistics, running totals and exponential smoothing."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import FIVE_MINUTES, floor_to, to_micros, time_bucket
from loopwise.functions.measures import MEAN_FLOW, MEASURES, avg_flow
from loopwise.operators.rollups import compute_mean_flows
from loopwise.operators.series import (
    READING_KEY,
    SERIES_KEY,
    preaggregate_skewed_summaries,
)
from loopwise.plans.slices import RunningAggregate, plan_time_slices, with_running
from loopwise.plans.workspace import saved

_SUM_MEASURES = ("records", *MEAN_FLOW)
# Within a slice, weights decay by at most this many orders of magnitude, well within the range of a double.
_SAFE_EXPONENT = 100
# A weight that decays by this many orders of magnitude underflows to 0 as a double.
_UNDERFLOW_EXPONENT = 324


def compute_moving_flow(
    readings: DataFrame, width: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Compute the row count and mean and peak flow over a trailing window of `width` at each timestamp of a series.

    Both window bounds are inclusive. Time is split into blocks of that width, so a window is a prefix
    (head) of its own block plus a suffix (tail) of the previous one. Both are running aggregates, so
    the cost does not depend on the number of readings per window.
    """
    measures = (*_SUM_MEASURES, "max_flow")
    slices = plan_time_slices(readings)
    in_tail = F.col("in_tail")
    position = F.col("position")
    exploded = (
        preaggregate_skewed_summaries(readings, slices, measures)
        .withColumn("in_tail", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "position",
            F.unix_micros("reading_time")
            + F.when(in_tail, to_micros(width)).otherwise(0),
        )
        .withColumn("block", floor_to(position, to_micros(width)))
    )
    aggregates = {
        "reading_time": RunningAggregate(F.max, F.when(~in_tail, F.col("reading_time")))
    }
    for name in measures:
        aggregates[f"head_{name}"] = RunningAggregate(
            MEASURES[name].combine, F.when(~in_tail, F.col(name))
        )
        aggregates[f"tail_{name}"] = RunningAggregate(
            MEASURES[name].combine, F.when(in_tail, F.col(name)), backward=True
        )
    slice_cols = []
    if slices.narrowest < width:
        exploded = exploded.withColumn("time", F.timestamp_micros(position))
        slices = plan_time_slices(exploded, time="time")
        exploded = slices.cut(exploded, "time")
        slice_cols = slices.parts
    return (
        with_running(
            exploded,
            ["block", *SERIES_KEY],
            slice_cols,
            position,
            aggregates,
            once=True,
        )
        .filter(F.unix_micros("reading_time") == position)
        .withColumns(
            {
                name: F.zeroifnull(f"head_{name}") + F.zeroifnull(f"tail_{name}")
                for name in _SUM_MEASURES
            }
        )
        .select(
            *READING_KEY,
            "records",
            avg_flow(),
            F.greatest("head_max_flow", "tail_max_flow").alias("max_flow"),
        )
    )


def compute_cumulative_count(readings: DataFrame) -> DataFrame:
    """Compute the `vehicles` that entered at each timestamp of a series, and their running total."""
    slices = plan_time_slices(readings)
    counts = slices.cut(preaggregate_skewed_summaries(readings, slices, ["vehicles"]))
    vehicles = F.col("vehicles")
    cumulative = F.col("cumulative_vehicles")
    aggregates = {
        "cumulative_vehicles": RunningAggregate(F.sum, vehicles),
        "earlier": RunningAggregate(F.sum, vehicles, inclusive=False),
    }
    running_totals = with_running(
        counts,
        SERIES_KEY,
        slices.parts,
        F.unix_micros("reading_time"),
        aggregates,
        once=True,
    )
    return running_totals.select(
        *READING_KEY,
        (cumulative - F.zeroifnull("earlier")).alias("vehicles"),
        cumulative,
    )


def smoothed_flow(
    readings: DataFrame, width: timedelta = FIVE_MINUTES, weight: float = 0.25
) -> DataFrame:
    """Compute each bucket's mean flow and its exponential moving average, giving the latest bucket `weight`.

    Each series is initialised with its first value, and empty buckets are skipped. The recurrence is
    linear, so each slice is smoothed independently from zero, and the decayed contribution of earlier
    slices is added afterwards.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the weight must lie between 0 and 1, not {weight}")
    log10_decay_rate = -math.log10(1 - weight)
    buckets_per_slice = min(int(_SAFE_EXPONENT / log10_decay_rate), 1_000)
    slice_key = ["slice", *SERIES_KEY]
    slice_window = (
        Window.partitionBy(*slice_key)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    decay = F.col("decay")
    locally_smoothed = saved(
        compute_mean_flows(readings, width)
        .withColumn("slice", time_bucket(width * buckets_per_slice, "bucket"))
        .withColumn("decay", F.pow(1 - weight, F.row_number().over(slice_window)))
        .withColumn(
            "gain", decay * F.sum(weight * F.col("flow") / decay).over(slice_window)
        )
    )
    slice_summaries = locally_smoothed.groupBy(*slice_key).agg(
        F.count("*").alias("steps"),
        F.min_by("flow", "bucket").alias("first_flow"),
        F.struct(
            F.min(decay).alias("decay"), F.max_by("gain", "bucket").alias("gain")
        ).alias("effect"),
    )
    initial_levels = _compute_initial_levels(
        slice_summaries, math.ceil(_UNDERFLOW_EXPONENT / log10_decay_rate)
    )
    return locally_smoothed.join(initial_levels, slice_key).select(
        *SERIES_KEY,
        "bucket",
        F.col("flow").alias("avg_flow"),
        (decay * F.col("level") + F.col("gain")).alias("smoothed_flow"),
    )


def _compute_initial_levels(slice_summaries: DataFrame, lookback: int) -> DataFrame:
    """Compute the smoothed `level` before each slice. Values more than `lookback` steps back have zero weight."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("slice")
    lookback_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy("steps")
        .rangeBetween(-lookback, Window.currentRow)
    )
    final_level = F.aggregate(
        "effects",
        F.col("first_flow"),
        lambda level, effect: level * effect.decay + effect.gain,
    )
    return (
        slice_summaries.withColumns(
            {
                "steps": F.sum("steps").over(series_window),
                "first_flow": F.first("first_flow").over(series_window),
            }
        )
        .withColumn("effects", F.collect_list("effect").over(lookback_window))
        .select(
            "slice",
            *SERIES_KEY,
            F.coalesce(F.lag(final_level).over(series_window), "first_flow").alias(
                "level"
            ),
        )
    )
