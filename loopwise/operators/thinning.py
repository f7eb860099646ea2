"""Lossy compression of speed series: keep only the points that linear interpolation cannot reconstruct."""

import sys
from collections.abc import Iterable, Iterator
from enum import IntEnum
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import DAY, to_micros, utc_day
from loopwise.functions.numbers import interpolate_linear, elapsed_fraction
from loopwise.functions.traffic import has_speed
from loopwise.operators.series import READING_KEY, SERIES_KEY, max_per_timestamp
from loopwise.plans.slices import plan_time_slices, with_adjacent
from loopwise.plans.workspace import PersistFn, saved, scratch

_DAY_SERIES_KEY = (*SERIES_KEY, "day")
_SLICE_KEY = ("slice", *_DAY_SERIES_KEY)
_SIDES = ("previous", "following")
_THINNED_SCHEMA = "detector_id string, reading_time timestamp, speed double, day date, slice bigint, role tinyint"

# Serialise this module with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PointRole(IntEnum):
    """Status of a point after its slice has been thinned."""

    DROPPED = 0
    NEEDED = 1  # retained as long as its neighbours are
    UNTESTED = 2  # retained, but possibly redundant
    ANCHOR = 3  # retained regardless of its neighbours
    FINAL = 4  # retained, and so are its neighbours


def thin_speeds(
    readings: DataFrame, tolerance: float = 1.0, slice_points: int = 250_000
) -> DataFrame:
    """Select points per detector and day from which all speeds can be interpolated to within `tolerance`.

    Each day's first and last points are retained, and no other retained point is redundant. A day with
    more than `slice_points` points is thinned in clock-aligned slices, then the slice boundaries are
    resolved. The result for a day depends only on that day's points and on the arguments.
    """
    speeds = readings.filter(has_speed()).select(*READING_KEY, "speed")
    slices = plan_time_slices(speeds, group_rows=slice_points)
    if slices.piled or slices.narrowest < DAY:
        # Deduplicate and replan: duplicate readings add no points, so they must not affect slice boundaries.
        speeds = saved(max_per_timestamp(speeds))
        slices = plan_time_slices(speeds, group_rows=slice_points)
    thinned = (
        slices.cut(speeds)
        .withColumns(
            {"day": utc_day(), "whole_day": F.col("slice_width") == to_micros(DAY)}
        )
        .select(*speeds.columns, "day", "slice", "whole_day")
        .repartition(*_SLICE_KEY)
        .sortWithinPartitions(*_SLICE_KEY, "reading_time", F.desc("speed"))
        .mapInArrow(
            lambda batches: (
                _thin_slices(batch, tolerance) for batch in _rebatch_by_slice(batches)
            ),
            _THINNED_SCHEMA,
        )
    )
    if slices.narrowest < DAY:
        thinned = saved(thinned)
        is_final = F.col("role") == PointRole.FINAL
        with scratch(readings.sparkSession) as persist:
            resolved = saved(
                _resolve_slice_boundaries(
                    persist(_with_slices_numbered(thinned.filter(~is_final))),
                    tolerance,
                    persist,
                )
            )
        thinned = thinned.filter(is_final).unionByName(resolved)
    return thinned.select(*READING_KEY, "speed")


def _differs_from_previous(batch: pa.RecordBatch, columns: Iterable[str]) -> np.ndarray:
    changes = [
        pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(zero_copy_only=False)
        for name in columns
    ]
    return np.r_[True, np.any(changes, axis=0)]


def _rebatch_by_slice(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no slice is split across batches."""
    buffer = []
    for batch in batches:
        last_start = np.flatnonzero(_differs_from_previous(batch, _SLICE_KEY))[-1]
        if last_start:
            yield pa.concat_batches([*buffer, batch[:last_start]])
            buffer = []
        buffer.append(batch[last_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _thin_slices(batch: pa.RecordBatch, tolerance: float) -> pa.RecordBatch:
    """Thin all slices in a batch. Return retained points, plus dropped points needed to resolve slice boundaries."""
    batch = batch.filter(_differs_from_previous(batch, READING_KEY))
    times = batch["reading_time"].cast(pa.int64()).to_numpy()
    speeds = batch["speed"].to_numpy()
    is_start = _differs_from_previous(batch, _SLICE_KEY)
    is_endpoint = is_start | np.roll(is_start, -1)
    is_anchor = ~is_endpoint & _is_anchor(times, speeds, tolerance)

    roles = np.full(len(batch), PointRole.DROPPED, np.int8)
    roles[_select_required_points(times, speeds, is_endpoint, tolerance)] = (
        PointRole.NEEDED
    )
    roles[is_anchor], roles[is_endpoint] = PointRole.ANCHOR, PointRole.UNTESTED
    # Changes at a slice boundary cannot propagate past the nearest anchor.
    is_breakpoint = is_endpoint | is_anchor
    between_anchors = (
        is_anchor[is_breakpoint] & np.roll(is_anchor[is_breakpoint], -1)
    )[np.cumsum(is_breakpoint) - 1]
    is_final = batch["whole_day"].to_numpy(zero_copy_only=False) | (
        between_anchors & np.roll(between_anchors, 1)
    )
    output_mask = (roles != PointRole.DROPPED) | ~is_final
    roles[is_final] = PointRole.FINAL
    return (
        batch.drop_columns("whole_day")
        .append_column("role", pa.array(roles))
        .filter(output_mask)
    )


def _interpolation_errors(
    times: np.ndarray, values: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each point's absolute error when interpolated between the points at its `left` and `right` indices."""
    fraction = (times - times[left]) / np.maximum(times[right] - times[left], 1)
    return np.abs(values[left] + (values[right] - values[left]) * fraction - values)


def _select_required_points(
    times: np.ndarray, values: np.ndarray, is_pinned: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the indices to retain, dropping at odd then even offsets from pinned points until convergence."""
    retained = np.arange(len(times))
    parity, unchanged_passes = 1, 0
    while unchanged_passes < 2:
        positions = np.arange(len(retained))
        offsets = positions - np.maximum.accumulate(positions * is_pinned[retained])
        keep_mask = is_pinned[retained] | (offsets % 2 != parity)
        knots = retained[keep_mask]
        lengths = np.diff(knots, append=len(times))
        errors = _interpolation_errors(
            times, values, knots.repeat(lengths), np.roll(knots, -1).repeat(lengths)
        )
        keep_mask |= (np.maximum.reduceat(errors, knots) > tolerance)[
            np.cumsum(keep_mask) - 1
        ]
        unchanged_passes = unchanged_passes + 1 if keep_mask.all() else 0
        retained, parity = retained[keep_mask], 1 - parity
    return retained


def _is_anchor(times: np.ndarray, values: np.ndarray, tolerance: float) -> np.ndarray:
    """Flag points so far from the line between their neighbours that no line fits all three within `tolerance`."""
    indices = np.arange(len(times))
    return (
        _interpolation_errors(times, values, np.roll(indices, 1), np.roll(indices, -1))
        > 2 * tolerance
    )


def _with_slices_numbered(df: DataFrame) -> DataFrame:
    """Replace each `slice` with its sequence number within the day, so that slice ranges are easy to enumerate."""
    slice_number = F.row_number().over(
        Window.partitionBy(*_DAY_SERIES_KEY).orderBy("slice")
    )
    numbered_slices = (
        df.select(*_SLICE_KEY).distinct().withColumn("number", slice_number)
    )
    return (
        df.join(numbered_slices, list(_SLICE_KEY))
        .drop("slice")
        .withColumnRenamed("number", "slice")
    )


def _resolve_slice_boundaries(
    boundary_points: DataFrame, tolerance: float, persist: PersistFn
) -> DataFrame:
    """Iteratively drop redundant boundary points and retest their neighbours until no untested points remain."""
    role = F.col("role")
    retained = boundary_points.filter(role != PointRole.DROPPED)
    for iteration in count():
        with_neighbours = with_adjacent(
            retained,
            _DAY_SERIES_KEY,
            [F.col("slice")],
            ["reading_time", "speed", "role", "slice"],
            _SIDES,
        )
        is_day_endpoint = F.col("previous").isNull() | F.col("following").isNull()
        with_neighbours = persist(
            with_neighbours.withColumn(
                "role", F.when(is_day_endpoint, PointRole.ANCHOR).otherwise(role)
            )
        )
        if with_neighbours.filter(role == PointRole.UNTESTED).isEmpty():
            return with_neighbours.drop(*_SIDES)
        is_candidate = _is_drop_candidate(iteration)
        role_changes = _drop_redundant_points(
            with_neighbours.filter(is_candidate), boundary_points, tolerance
        )
        next_role = F.coalesce(
            F.when(role == PointRole.ANCHOR, role),
            "change",
            F.when(is_candidate, PointRole.NEEDED),
            role,
        )
        retained = (
            with_neighbours.join(role_changes, list(READING_KEY), "left")
            .withColumn("role", next_role)
            .filter(role != PointRole.DROPPED)
            .select(*boundary_points.columns)
        )


def _is_drop_candidate(iteration: int) -> Column:
    """Flag a non-adjacent subset of untested points, since adjacent points cannot be dropped independently."""

    def hash_rank(time_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), time_col)

    previous_ok, following_ok = (
        (F.col(side)["role"] != PointRole.UNTESTED)
        | (hash_rank("reading_time") < hash_rank(f"{side}.reading_time"))
        for side in _SIDES
    )
    return (F.col("role") == PointRole.UNTESTED) & previous_ok & following_ok


def _drop_redundant_points(
    candidates: DataFrame, all_points: DataFrame, tolerance: float
) -> DataFrame:
    """Return each role `change`: DROPPED for candidates that interpolation can replace, UNTESTED for their neighbours."""
    start = "previous.reading_time"
    end = "following.reading_time"
    interpolated = interpolate_linear(
        F.col("previous.speed"),
        F.col("following.speed"),
        elapsed_fraction(start, "reading_time", end),
    )
    spanned_slices = F.explode(F.sequence("previous.slice", "following.slice")).alias(
        "slice"
    )
    role_change = F.when(
        F.col("reading_time") == F.col("tried"), PointRole.DROPPED
    ).otherwise(PointRole.UNTESTED)
    return (
        candidates.select(
            *_DAY_SERIES_KEY,
            F.col("reading_time").alias("tried"),
            *_SIDES,
            spanned_slices,
        )
        .join(all_points, list(_SLICE_KEY))
        .filter(F.col("reading_time").between(F.col(start), F.col(end)))
        .groupBy(*SERIES_KEY, "tried", *_SIDES)
        .agg(F.max(F.abs(interpolated - F.col("speed"))).alias("error"))
        .filter(F.col("error") <= tolerance)
        .withColumn("reading_time", F.explode(F.array("tried", start, end)))
        .groupBy(*READING_KEY)
        .agg(F.min(role_change).alias("change"))
    )
