"""As-of joins and linear interpolation of readings at target timestamps.

A probe is a row with a `detector_id` and a `target_time`. There is no limit on the distance to a match.
If several readings share the nearest timestamp, the one with the greatest values is selected.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loopwise.functions.clock import micros_between, seconds_between, shift_timestamp
from loopwise.functions.numbers import interpolate_linear, elapsed_fraction
from loopwise.functions.traffic import GAP_THRESHOLD
from loopwise.operators.ranges import asked_about
from loopwise.operators.series import READING_KEY, SERIES_KEY, get_series_extent
from loopwise.plans.skew import Lookup
from loopwise.plans.slices import (
    RunningAggregate,
    TimeSlices,
    preaggregate_and_slice,
    with_running,
)
from loopwise.plans.workspace import saved
from loopwise.session import (
    small_split_settings,
    get_task_count_for_rows,
    using_settings,
)

Side = Literal["before", "after"]

START_OFFSET = timedelta(seconds=150)
_SIDES: tuple[Side, ...] = ("before", "after")
_TARGET_KEY = (*SERIES_KEY, "target_time")
_SLICE_KEY = ("slice", *SERIES_KEY)


def asof_join(
    readings: DataFrame,
    probes: DataFrame,
    value_cols: Sequence[str],
    side: Side = "before",
) -> DataFrame:
    """Join each probe to the nearest reading on the given `side` of its target time, including exact matches.

    Adds `matched_time`, the `value_cols` and `distance_seconds`, which are null for unmatched probes.
    """
    match = F.col(side)
    return _with_nearest(readings, probes, value_cols, [side]).select(
        *probes.columns,
        match["time"].alias("matched_time"),
        *[match[name].alias(name) for name in value_cols],
        F.abs(seconds_between(match["time"], "target_time")).alias("distance_seconds"),
    )


def interpolate(
    readings: DataFrame, probes: DataFrame, value: str = "speed"
) -> DataFrame:
    """Add both neighbouring readings and the linearly interpolated value to each probe.

    An exact match returns that reading's value and a `ratio` of 0. Values are never extrapolated.
    """
    return _with_nearest(readings, probes, [value], _SIDES).select(
        *probes.columns, *_estimate(value)
    )


def build_start_probes(
    readings: DataFrame, offset: timedelta = START_OFFSET
) -> DataFrame:
    """Build one probe per detector, `offset` after its first reading, including the extent of its series."""
    return get_series_extent(readings).withColumn(
        "target_time", shift_timestamp("first_time", offset)
    )


def interpolate_from_start(
    readings: DataFrame,
    offset: timedelta = START_OFFSET,
    value: str = "speed",
    ends: DataFrame | None = None,
    gaps: DataFrame | None = None,
) -> DataFrame:
    """Interpolate at `offset` after each detector's first reading, like `interpolate` with `build_start_probes`.

    With a single probe per detector, the neighbours can be found by aggregation, so no series is sorted.
    This takes three scans. Passing the output of `get_daily_endpoints` as `ends` saves one, and passing
    all `gaps` longer than `GAP_THRESHOLD` saves another.
    """
    probes = saved(build_start_probes(readings if ends is None else ends, offset))
    targets = Lookup(probes.select(*_TARGET_KEY))
    bounds = (
        _with_exact_bounds(readings, probes, targets)
        if gaps is None
        else _with_bounds_from_gaps(gaps, probes, targets)
    )
    return _with_values(readings, bounds, targets.rows, [value], _SIDES).select(
        *probes.columns, *_estimate(value)
    )


def _with_nearest(
    readings: DataFrame,
    probes: DataFrame,
    value_cols: Sequence[str],
    sides: Sequence[Side],
) -> DataFrame:
    """Add the nearest reading on each side by sorting probes and readings together, then forward or backward filling.

    Both inputs are shuffled once. Only probes with no match in their own time slice are shuffled again.
    """
    spark = readings.sparkSession
    probes = saved(probes)
    has_target = F.col("detector_id").isNotNull() & F.col("target_time").isNotNull()
    timeline = _build_timeline(readings, probes.filter(has_target), value_cols)
    row_count = timeline.count()
    timeline, slices = preaggregate_and_slice(
        timeline, _deduplicate_timeline, SERIES_KEY, "time"
    )
    with using_settings(spark, small_split_settings(spark, row_count)):
        timeline = slices.cut(timeline, "time").repartition(
            get_task_count_for_rows(spark, row_count), *_SLICE_KEY
        )
        timeline = saved(
            _nearest_within_slices(_select_candidate_matches(timeline, sides), sides)
        )
    matches = _nearest_across_slices(timeline, slices, sides)
    match_cols = [_flatten_match(side, value_cols) for side in sides]
    result = matches.filter(F.col("probe").isNotNull()).select("probe.*", *match_cols)
    if slices.piled:
        shared_matches = matches.filter(F.col("probe").isNull()).select(
            *SERIES_KEY, F.col("time").alias("target_time"), *match_cols
        )
        result = result.unionByName(
            Lookup(saved(shared_matches), _TARGET_KEY).onto(probes)
        )
    return result.unionByName(probes.filter(~has_target), allowMissingColumns=True)


def _build_timeline(
    readings: DataFrame, probes: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Union readings and targets into one table with `time`, `is_target` and a `reading` or `probe` struct."""
    probed_detectors = Lookup(saved(probes.select(*SERIES_KEY).distinct()))
    # Filtering out detectors with no probes is only worthwhile if it needs no extra shuffle.
    if probed_detectors.is_small:
        readings = asked_about(readings, probed_detectors.table)
    reading_rows = readings.filter(F.col("reading_time").isNotNull()).select(
        *SERIES_KEY,
        F.col("reading_time").alias("time"),
        F.struct(*value_cols).alias("reading"),
    )
    target_rows = probes.select(
        *SERIES_KEY,
        F.col("target_time").alias("time"),
        F.lit(True).alias("is_target"),
        F.struct("*").alias("probe"),
    )
    return reading_rows.withColumn("is_target", F.lit(False)).unionByName(
        target_rows, allowMissingColumns=True
    )


def _deduplicate_timeline(timeline: DataFrame) -> DataFrame:
    """Keep the greatest reading and one target per detector and timestamp.

    The target's `probe` is null because the row represents all probes with that key.
    """
    deduplicated = timeline.groupBy(*SERIES_KEY, "time", "is_target").agg(
        F.max("reading").alias("reading")
    )
    return deduplicated.withColumn(
        "probe", F.lit(None).cast(timeline.schema["probe"].dataType)
    )


def _asof_window(side: Side) -> WindowSpec:
    time_order = F.asc("time") if side == "before" else F.desc("time")
    return Window.partitionBy(*_SLICE_KEY).orderBy(time_order, "is_target", "reading")


def _select_candidate_matches(timeline: DataFrame, sides: Sequence[Side]) -> DataFrame:
    """Keep the targets and, in each side's sort order, the last reading before a target or slice boundary.

    Ties are sorted by value, so each candidate is the greatest reading at its timestamp.
    """
    timeline = timeline.withColumn("needed", F.col("is_target"))
    for side in sides:
        window = _asof_window(side)
        timeline = timeline.withColumn(
            "needed", F.col("needed") | F.lead("is_target", default=True).over(window)
        )
    return timeline.filter("needed").select(
        *_SLICE_KEY, "time", "is_target", "reading", "probe"
    )


def _nearest_within_slices(timeline: DataFrame, sides: Sequence[Side]) -> DataFrame:
    """Return the targets and slice boundary rows, with the nearest reading on each side within the slice."""
    match = F.when(~F.col("is_target"), F.struct("time", "reading"))
    timeline = timeline.withColumn("needed", F.col("is_target"))
    # The input is already sorted for the last side, so process that side first.
    for side in reversed(sides):
        window = _asof_window(side)
        nearest = F.last(match, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        is_slice_end = F.lead("time").over(window).isNull()
        timeline = timeline.withColumns(
            {side: nearest, "needed": F.col("needed") | is_slice_end}
        )
    return timeline.filter("needed").drop("needed", "reading")


def _nearest_across_slices(
    timeline: DataFrame, slices: TimeSlices, sides: Sequence[Side]
) -> DataFrame:
    """Return the targets, filling any unmatched side with the nearest reading from other slices."""
    agg_funcs = {"before": F.max, "after": F.min}
    slice_endpoints = timeline.groupBy(*_SLICE_KEY).agg(
        *[agg_funcs[side](side).alias(side) for side in sides]
    )
    fallback_aggs = {
        f"further_{side}": RunningAggregate(
            agg_funcs[side], F.col(side), backward=side == "after", inclusive=False
        )
        for side in sides
    }
    fallbacks = with_running(
        slice_endpoints, SERIES_KEY, slices.summary_parts, F.col("slice"), fallback_aggs
    ).drop(*sides)
    targets = timeline.filter("is_target")
    is_missing_match = reduce(or_, [F.col(side).isNull() for side in sides])
    filled_targets = (
        targets.filter(is_missing_match)
        .join(fallbacks, list(_SLICE_KEY), "left")
        .withColumns({side: F.coalesce(side, f"further_{side}") for side in sides})
    )
    return targets.filter(~is_missing_match).unionByName(
        filled_targets.drop(*fallback_aggs)
    )


def _flatten_match(side: Side, value_cols: Sequence[str]) -> Column:
    match = F.col(side)
    return F.struct(
        *[match["reading"][name].alias(name) for name in value_cols],
        match["time"].alias("time"),
    ).alias(side)


def _with_exact_bounds(
    readings: DataFrame, probes: DataFrame, targets: Lookup
) -> DataFrame:
    """Add the timestamps of the neighbouring readings, `before` and `after`, to each detector's probe."""
    time = F.col("reading_time")
    target = F.col("target_time")
    bound_aggs = [
        F.max(F.when(time <= target, time)).alias("before"),
        F.min(F.when(time >= target, time)).alias("after"),
    ]
    return (
        targets.onto(readings.select(*READING_KEY))
        .groupBy(*SERIES_KEY)
        .agg(*bound_aggs)
        .join(probes, list(SERIES_KEY))
    )


def _with_bounds_from_gaps(
    gaps: DataFrame, probes: DataFrame, targets: Lookup
) -> DataFrame:
    """Add `before` and `after` time bounds that enclose the neighbouring readings of each detector's probe.

    A neighbour is at most `GAP_THRESHOLD` away, unless the target lies in a gap or outside the series.
    """
    target = F.col("target_time")
    enclosing_gaps = (
        targets.onto(gaps.select(*SERIES_KEY, "prev_time", "curr_time"))
        .filter((F.col("prev_time") < target) & (target < F.col("curr_time")))
        .drop("target_time")
    )
    before = F.coalesce(
        "prev_time", F.least("last_time", shift_timestamp(target, -GAP_THRESHOLD))
    ).alias("before")
    after = F.coalesce(
        "curr_time", F.greatest("first_time", shift_timestamp(target, GAP_THRESHOLD))
    ).alias("after")
    return (
        probes.dropna(subset=SERIES_KEY)
        .join(enclosing_gaps, list(SERIES_KEY), "left")
        .select(*probes.columns, before, after)
    )


def _with_values(
    readings: DataFrame,
    bounds: DataFrame,
    count: int,
    value_cols: Sequence[str],
    sides: Sequence[Side],
) -> DataFrame:
    """Replace each bound of the `count` targets with a struct of the nearest reading's `value_cols` and `time`."""
    bounds = saved(bounds)
    time = F.col("reading_time")
    target = F.col("target_time")
    side_conditions = {"before": time <= target, "after": time >= target}
    match = F.struct(
        -F.abs(micros_between(time, target)), *value_cols, time.alias("time")
    )
    nearest = (
        Lookup(bounds.select(*_TARGET_KEY, *sides), at_most=count)
        .onto(readings.select(*READING_KEY, *value_cols))
        .filter(time.between(F.least(target, *sides), F.greatest(target, *sides)))
        .groupBy(*SERIES_KEY)
        .agg(
            *[F.max(F.when(side_conditions[side], match)).alias(side) for side in sides]
        )
    )
    return bounds.drop(*sides).join(nearest, list(SERIES_KEY), "left")


def _estimate(value: str) -> list[Column]:
    ratio = elapsed_fraction("before.time", "target_time", "after.time")
    return [
        *[
            F.col(side)[name].alias(f"{side}_{name}")
            for side in _SIDES
            for name in ("time", value)
        ],
        ratio.alias("ratio"),
        interpolate_linear(F.col("before")[value], F.col("after")[value], ratio).alias(
            f"{value}_estimate"
        ),
    ]
