"""Hourly, daily and weekly traffic aggregates per detector."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    SECOND,
    floor_to,
    hour_of_day,
    to_micros,
    seconds_to_micros,
    sequence_or_null,
    time_bucket,
    utc_day,
    weekday,
)
from loopwise.functions.measures import build_aggregations
from loopwise.functions.traffic import has_speed, gap_threshold_seconds
from loopwise.operators.rollups import compute_mean_flows, summarise
from loopwise.operators.series import SERIES_KEY, preaggregate_skewed_values
from loopwise.plans.skew import Lookup
from loopwise.plans.slices import plan_time_slices, with_adjacent


def hour_start() -> Column:
    """Return the reading time truncated to the UTC hour."""
    return time_bucket(HOUR).alias("hour_start")


def compute_weighted_speeds(readings: DataFrame) -> DataFrame:
    """Compute hourly mean speed and vehicle length, weighted by vehicle count.

    `harmonic_speed` is the space-mean speed, which is the appropriate mean for travel times.
    """
    vehicles = F.col("n_veh_contrib")
    length = F.col("veh_length")
    length_weight = F.when(length > 0, vehicles)
    return (
        readings.filter((vehicles > 0) & has_speed())
        .groupBy(*SERIES_KEY, hour_start())
        .agg(
            F.sum(vehicles).alias("vehicles"),
            (F.sum(vehicles * F.col("speed")) / F.sum(vehicles)).alias("mean_speed"),
            (F.sum(vehicles) / F.sum(vehicles / F.col("speed"))).alias(
                "harmonic_speed"
            ),
            (F.sum(length_weight * length) / F.sum(length_weight)).alias("mean_length"),
        )
    )


def compute_time_weighted_occupancy(
    readings: DataFrame, detectors: DataFrame
) -> DataFrame:
    """Compute hourly occupancy, weighting each reading by the time until the next one, capped at the gap threshold."""
    non_null = readings.filter(F.col("occupancy").isNotNull())
    slices = plan_time_slices(non_null)
    # Among readings with the same timestamp, the maximum sorts last, so the others get zero weight.
    sliced = slices.cut(preaggregate_skewed_values(non_null, slices, "occupancy"))
    with_next = with_adjacent(
        sliced, SERIES_KEY, slices.parts, ["reading_time", "occupancy"], ["following"]
    )
    since = F.col("since")
    until = F.col("until")
    hour = F.col("hour")
    max_duration_micros = seconds_to_micros(gap_threshold_seconds())
    overlap_micros = F.least(until, hour + to_micros(HOUR)) - F.greatest(since, hour)
    return (
        Lookup(detectors.select(*SERIES_KEY, "period_seconds"))
        .onto(with_next, "left", skewed_like=non_null)
        .withColumn("since", F.unix_micros("reading_time"))
        .withColumn(
            "until",
            F.least(
                F.unix_micros("following.reading_time"), since + max_duration_micros
            ),
        )
        .filter(since < until)
        .withColumn(
            "hour",
            F.explode(
                sequence_or_null(
                    floor_to(since, to_micros(HOUR)), until - 1, to_micros(HOUR)
                )
            ),
        )
        .groupBy(*SERIES_KEY, F.timestamp_micros(hour).alias("hour_start"))
        .agg(
            (F.sum(overlap_micros) / to_micros(SECOND)).alias("covered_seconds"),
            (F.sum(overlap_micros * F.col("occupancy")) / F.sum(overlap_micros)).alias(
                "avg_occupancy"
            ),
        )
    )


def find_peak_periods(readings: DataFrame, duration: timedelta = HOUR) -> DataFrame:
    """Find each detector's busiest period per day. Periods start on five-minute boundaries and are truncated at midnight."""
    day_key = ["day", *SERIES_KEY]
    forward_window = (
        Window.partitionBy(*day_key)
        .orderBy(F.unix_micros("bucket"))
        .rangeBetween(0, to_micros(duration) - 1)
    )
    return (
        summarise(readings, FIVE_MINUTES, ["vehicles"])
        .withColumn("day", utc_day("bucket"))
        .withColumn("period_vehicles", F.sum("vehicles").over(forward_window))
        .groupBy(*day_key)
        .agg(
            F.min(F.struct(-F.col("period_vehicles"), "bucket"))["bucket"].alias(
                "peak_start"
            ),
            F.max("period_vehicles").alias("peak_vehicles"),
            F.sum("vehicles").alias("day_vehicles"),
        )
        .select(*SERIES_KEY, "day", "peak_start", "peak_vehicles", "day_vehicles")
    )


def build_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute each detector's mean, minimum and maximum hourly flow by weekday and hour, weighting all dates equally."""
    return (
        compute_mean_flows(readings, HOUR)
        .groupBy(
            *SERIES_KEY,
            weekday("bucket").alias("weekday"),
            hour_of_day("bucket").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("days_observed"),
            F.avg("flow").alias("usual_flow"),
            F.min("flow").alias("low_flow"),
            F.max("flow").alias("high_flow"),
        )
    )


def find_busiest_detectors(readings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` detectors by vehicle count, with their share of the daily total."""
    totals = readings.groupBy(utc_day().alias("day"), *SERIES_KEY).agg(
        *build_aggregations(["vehicles"])
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("vehicles"), *SERIES_KEY)
    )
    # Join the daily total after ranking so that Spark can apply the limit before the shuffle.
    return (
        totals.withColumn("day_rank", rank)
        .filter(F.col("day_rank") <= top_n)
        .join(totals.groupBy("day").agg(F.sum("vehicles").alias("day_vehicles")), "day")
        .select(
            "day",
            "day_rank",
            *SERIES_KEY,
            F.col("vehicles").alias("total_vehicles"),
            F.try_divide("vehicles", "day_vehicles").alias("day_share"),
        )
    )


def downsample_for_chart(readings: DataFrame) -> DataFrame:
    """Downsample to each hour's first, last, minimum and maximum speed (M4 aggregation) for line charts."""
    time = F.col("reading_time")
    speed = F.col("speed")
    aggregates = {
        "first_time": F.min(time),
        "first_speed": F.max(F.struct(-F.unix_micros(time), speed))["speed"],
        "last_time": F.max(time),
        "last_speed": F.max(F.struct(time, speed))["speed"],
        "min_time": F.min(F.struct(speed, time))["reading_time"],
        "min_speed": F.min(speed),
        "max_time": F.min(F.struct(-speed, time))["reading_time"],
        "max_speed": F.max(speed),
    }
    by_hour = readings.filter(has_speed()).groupBy(hour_start(), *SERIES_KEY)
    return by_hour.agg(
        *[column.alias(name) for name, column in aggregates.items()]
    ).select(*SERIES_KEY, "hour_start", *aggregates)
