"""Detector availability and outages, relative to each detector's reporting period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    DAY,
    distant_future,
    distant_past,
    to_micros,
    seconds_between,
    utc_day,
    floor_div,
)
from loopwise.functions.measures import build_aggregations, merge
from loopwise.functions.traffic import GAP_THRESHOLD, gap_threshold_seconds
from loopwise.operators.register import get_reporting_periods
from loopwise.operators.rollups import downsample
from loopwise.operators.series import READING_KEY, SERIES_KEY, get_time_bounds
from loopwise.plans.blocks import (
    BLOCK_KEY,
    explode_point_to_blocks,
    explode_range_to_blocks,
)
from loopwise.plans.skew import Lookup
from loopwise.plans.slices import (
    RunningAggregate,
    merge_consecutive_spans,
    plan_time_slices,
    with_adjacent,
    with_running,
)
from loopwise.plans.workspace import saved

_RUN_MEASURES = ("records", "total_vehicles")
_LANE_KEY = ("lane_id",)


def find_contiguous_spans(readings: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the `start` and `end` of the readings in each time bucket, using buckets too short to contain a gap.

    This yields at most 8,640 spans per detector per day, regardless of reporting frequency.
    """
    bounds = [F.min("reading_time").alias("start"), F.max("reading_time").alias("end")]
    return downsample(readings, GAP_THRESHOLD, [*bounds, *aggregates]).drop("bucket")


def split_into_runs(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Sessionise each series into runs using the detector's gap threshold, and number the runs in time order."""
    spans = Lookup(detectors.select(*SERIES_KEY, "period_seconds")).onto(
        find_contiguous_spans(readings, *build_aggregations(_RUN_MEASURES)),
        "left",
        skewed_like=readings,
    )
    merged = merge_consecutive_spans(
        spans,
        SERIES_KEY,
        [utc_day("start")],
        continues=lambda previous: seconds_between(previous["end"], "start")
        <= gap_threshold_seconds(),
        aggregates=[
            *merge(_RUN_MEASURES),
            F.max("period_seconds").alias("period_seconds"),
        ],
    )
    running_count = {"run_number": RunningAggregate(F.sum, F.lit(1))}
    numbered = with_running(
        saved(merged),
        SERIES_KEY,
        [F.unix_date(utc_day("start"))],
        F.unix_micros("start"),
        running_count,
    )
    return numbered.select(
        *SERIES_KEY,
        "run_number",
        F.col("start").alias("run_start"),
        F.col("end").alias("run_end"),
        *_RUN_MEASURES,
    )


def compute_availability(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Compute the fraction of reporting slots with a reading, per registered detector and day in the data's date range."""
    periods = get_reporting_periods(detectors)
    period = F.col("period_micros")
    slot = floor_div(
        F.pmod(F.unix_micros("reading_time"), F.lit(to_micros(DAY))), period
    )
    filled_slots = (
        Lookup(periods)
        .onto(readings.select(*READING_KEY))
        # Packing slots into 64-bit bitmaps shuffles far less data than a distinct count would.
        .groupBy(*SERIES_KEY, utc_day().alias("day"), floor_div(slot, 64))
        .agg(
            F.bit_or(
                F.call_function(
                    "shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int")
                )
            ).alias("marks")
        )
        .groupBy(*SERIES_KEY, "day")
        .agg(F.sum(F.bit_count("marks")).alias("filled_slots"))
    )
    first_day, last_day = (
        F.lit(time and time.date()).cast("date") for time in get_time_bounds(readings)
    )
    expected_slots = periods.select(
        *SERIES_KEY,
        F.explode(F.sequence(first_day, last_day)).alias("day"),
        (floor_div(to_micros(DAY) - 1, period) + 1).alias("expected_slots"),
    )
    return (
        expected_slots.join(filled_slots, [*SERIES_KEY, "day"], "left")
        .fillna({"filled_slots": 0})
        .withColumn("availability", F.col("filled_slots") / F.col("expected_slots"))
    )


def compute_neighbour_coverage(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """For each gap above a detector's threshold, count the other detectors on its lane and how many reported during it.

    A gap with active neighbours indicates a single-detector fault; a gap with none indicates a lane
    outage. To avoid joining gaps to neighbours, each detector with readings contributes an all-time
    interval of weight +1 and an interval of weight -1 for each period of inactivity. Each gap then
    sums the weights of the intervals that enclose it.
    """
    periods = saved(_build_weighted_periods(readings, detectors))
    gap_key = [*SERIES_KEY, "start", "end"]
    active_counts = _sum_enclosing_weights(
        periods.filter(F.col("neighbours") > 0)
    ).withColumnRenamed("weight", "active")
    return (
        periods.filter("is_gap")
        .join(active_counts, gap_key, "left")
        .select(
            *SERIES_KEY,
            F.col("start").alias("gap_start"),
            F.col("end").alias("gap_end"),
            F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
            F.coalesce("active", F.lit(0)).alias("active_neighbours"),
        )
    )


def _build_weighted_periods(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Return each detector's gaps, plus its other weighted periods that are long enough to enclose a gap on its lane."""
    lane_stats = detectors.groupBy(*_LANE_KEY).agg(
        (F.count("*") - 1).alias("neighbours"),
        F.min(gap_threshold_seconds()).alias("shortest_gap"),
    )
    detector_lookup = Lookup(
        detectors.join(lane_stats, list(_LANE_KEY)).drop("lane_pos")
    )
    past, future = distant_past(), distant_future()

    def build_period(start: Column, end: Column, weight: int) -> Column:
        return F.struct(
            start.alias("start"), end.alias("end"), F.lit(weight).alias("weight")
        )

    preceding_gap = build_period(F.coalesce("previous.end", past), F.col("start"), -1)
    last_span_periods = F.array(
        preceding_gap,
        build_period(F.col("end"), future, -1),
        build_period(past, future, 1),
    )
    periods = with_adjacent(
        find_contiguous_spans(readings),
        SERIES_KEY,
        [utc_day("start")],
        ["start", "end"],
        ["previous", "following"],
    ).select(
        *SERIES_KEY,
        F.inline(
            F.when(F.col("following").isNull(), last_span_periods).otherwise(
                F.array(preceding_gap)
            )
        ),
    )
    duration = seconds_between("start", "end")
    return (
        detector_lookup.onto(periods, "left", skewed_like=readings)
        .withColumn(
            "is_gap",
            (F.col("start") > past)
            & (F.col("end") < future)
            & (duration > gap_threshold_seconds()),
        )
        .filter(
            F.col("is_gap")
            | ((F.col("neighbours") > 0) & (duration > F.col("shortest_gap")))
        )
        .select(
            *_LANE_KEY, *SERIES_KEY, "start", "end", "weight", "is_gap", "neighbours"
        )
    )


def _sum_enclosing_weights(periods: DataFrame) -> DataFrame:
    """For each gap, sum the `weight` of the periods on its lane that enclose it, bounds inclusive."""
    slices = plan_time_slices(periods, _LANE_KEY, "end")
    numbered = saved(slices.cut(_with_gap_numbers(periods), "end"))
    gaps = numbered.filter("is_gap").withColumns(
        {"number": F.col("after") + 1, "weight": F.lit(0)}
    )
    # A shared block guarantees that the period contains the gap's start. A reverse running sum handles the end bound.
    block_rows = explode_range_to_blocks(numbered, "after", "through").unionByName(
        explode_point_to_blocks(gaps, "number"), allowMissingColumns=True
    )
    reverse_running_sum = {
        "weight": RunningAggregate(F.sum, F.col("weight"), backward=True)
    }
    return (
        with_running(
            block_rows,
            [*_LANE_KEY, *BLOCK_KEY],
            slices.parts,
            F.unix_micros("end"),
            reverse_running_sum,
        )
        .filter(F.col("number").isNotNull())
        .groupBy(*SERIES_KEY, "start", "end")
        .agg(F.sum("weight").alias("weight"))
    )


def _with_gap_numbers(periods: DataFrame) -> DataFrame:
    """Add the number of gaps on the lane that begin before each period's start (`after`) and end (`through`)."""
    endpoints = periods.withColumn("mark", F.explode(F.array("start", "end")))
    slices = plan_time_slices(endpoints, _LANE_KEY, "mark")
    is_gap_start = F.col("is_gap") & (F.col("mark") == F.col("start"))
    running_count = {
        "begun": RunningAggregate(F.sum, is_gap_start.cast("bigint"), inclusive=False)
    }
    prior_gap_count = F.coalesce("begun", F.lit(0))
    return (
        with_running(
            slices.cut(endpoints, "mark"),
            _LANE_KEY,
            slices.parts,
            F.unix_micros("mark"),
            running_count,
        )
        .groupBy(*periods.columns)
        .agg(
            F.min(prior_gap_count).alias("after"),
            F.max(prior_gap_count).alias("through"),
        )
    )
