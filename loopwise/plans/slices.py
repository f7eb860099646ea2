"""Window operations on series that are too large for a single task.

A window over an entire series runs in one task, so this module partitions each series into consecutive
slices. Each slice is aggregated to one summary row, a window over the summaries computes the context
each slice needs from the others, and that context is added to the slice as an extra row. A regular
window within the slice then gives the same result as a window over the entire series.

`parts` always means partition expressions that are non-decreasing along the series. They are ordered
from coarse to fine, and the last one identifies the slice. The summary rows form a series too, which the
coarser expressions partition recursively. If `parts` is empty, each series must fit the group row limit.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MICROSECOND,
    SECOND,
    floor_to,
    to_micros,
)
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import saved
from loopwise.session import GROUP_ROWS

# Time bucket (cell) widths. Each evenly divides the previous one. Widths in the same tuple are counted in one scan.
_WIDTHS_BY_SCAN = (
    (DAY, HOUR),
    (FIVE_MINUTES, 10 * SECOND, SECOND),
    (50_000 * MICROSECOND, 2_000 * MICROSECOND, 100 * MICROSECOND),
)
_WIDTHS = [to_micros(width) for width in (*chain(*_WIDTHS_BY_SCAN), 10 * MICROSECOND)]


@dataclass(frozen=True)
class TimeSlices:
    """A partitioning of each series by day, subdividing only the oversized (`overfull`) cells at each width.

    `piled` means that too many rows share a timestamp for time slicing to separate them. The slices
    then fit the group row limit only after the rows have been aggregated per timestamp.
    """

    keys: Sequence[str]
    overfull: Sequence[Lookup]
    group_rows: int
    piled: bool

    @property
    def narrowest(self) -> timedelta:
        """The width of the finest slices."""
        return _WIDTHS[len(self.overfull)] * MICROSECOND

    @property
    def parts(self) -> list[Column]:
        """Partition expressions for sliced rows: enough coarser cells to keep summaries within the limit, then the slice."""
        slice_counts = self._pieces
        parent_parts = [
            floor_to(F.col("slice"), _WIDTHS[level])
            for level in range(len(slice_counts))
            if level == 0 or sum(slice_counts[level - 1 :]) > self.group_rows
        ]
        return [*parent_parts, F.col("slice")]

    @property
    def summary_parts(self) -> list[Column]:
        """Partition expressions for a table with one row per slice. Empty if the sub-day slice count is within the limit."""
        return self.parts[:-1] if sum(self._pieces) > self.group_rows else []

    @property
    def _pieces(self) -> list[int]:
        return [
            cells.rows * _WIDTHS[level] // _WIDTHS[level + 1]
            for level, cells in enumerate(self.overfull)
        ]

    def cut(self, rows: DataFrame, time: Column | str = "reading_time") -> DataFrame:
        """Assign each row to a slice, adding its start (`slice`) and `slice_width`, both in microseconds."""
        position = F.unix_micros(time)
        width = F.col("slice_width")
        sliced_df = rows.withColumn("slice_width", F.lit(_WIDTHS[0]))
        for cells, (parent_width, child_width) in zip(
            self.overfull, pairwise(_WIDTHS), strict=False
        ):
            cell_id = _cell_id(self.keys, position, parent_width)
            sliced_df = cells.onto(
                sliced_df.withColumn("_cell", cell_id),
                "left",
                skewed_like=rows.withColumn("_cell", cell_id),
            )
            sliced_df = sliced_df.withColumn(
                "slice_width",
                F.when(F.col("_width") == width, child_width).otherwise(width),
            )
            sliced_df = sliced_df.drop("_cell", "_width")
        return sliced_df.withColumn("slice", floor_to(position, width))


def plan_time_slices(
    rows: DataFrame,
    keys: Sequence[str] = ("detector_id",),
    time: str = "reading_time",
    group_rows: int | None = None,
) -> TimeSlices:
    """Plan slices of at most `group_rows` rows based on each series' row density.

    Days within the limit are not split, even if the series has a burst on another day. Planning takes
    one count over the key and time columns, plus another if any hour is oversized.
    """
    max_rows = group_rows or GROUP_ROWS.of(rows.sparkSession)
    timestamps = _select_time_positions(rows, keys, time)
    oversized_cells = _find_oversized_cells(
        timestamps, keys, max_rows, _WIDTHS_BY_SCAN[:-1]
    )
    needs_preaggregation = _WIDTHS[len(oversized_cells)] < to_micros(SECOND)
    if needs_preaggregation:
        oversized_cells = _find_oversized_cells(
            timestamps.distinct(), keys, max_rows, _WIDTHS_BY_SCAN
        )
    return TimeSlices(keys, oversized_cells, max_rows, needs_preaggregation)


def preaggregate_and_slice(
    rows: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    time: str,
) -> tuple[DataFrame, TimeSlices]:
    """Aggregate oversized one-second cells per timestamp with `aggregate_fn`, and return the rows and their slices.

    All other rows pass through unchanged, so one stuck clock does not force a shuffle of the whole table.
    The slices fit the group row limit, and `piled` is set if any rows were aggregated.
    """
    max_rows = GROUP_ROWS.of(rows.sparkSession)
    oversized_cells = _find_oversized_cells(
        _select_time_positions(rows, keys, time), keys, max_rows, _WIDTHS_BY_SCAN[:-1]
    )
    needs_preaggregation = _WIDTHS[len(oversized_cells)] < to_micros(SECOND)
    if needs_preaggregation:
        by_second = rows.withColumn(
            "_cell", _cell_id(keys, F.unix_micros(time), to_micros(SECOND))
        )
        skewed_df, regular_df = (
            oversized_cells[-1].onto(by_second, how).drop("_cell")
            for how in ("left_semi", "left_anti")
        )
        rows = regular_df.unionByName(saved(aggregate_fn(skewed_df)))
        oversized_cells = _find_oversized_cells(
            _select_time_positions(rows, keys, time), keys, max_rows, _WIDTHS_BY_SCAN
        )
    return rows, TimeSlices(keys, oversized_cells, max_rows, needs_preaggregation)


def _select_time_positions(
    rows: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    return rows.select(*keys, F.unix_micros(time).alias("_position"))


def _cell_id(keys: Sequence[str], position: Column, width: Column | int) -> Column:
    return F.xxhash64(*keys, floor_to(position, width))


def _find_oversized_cells(
    timestamps: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    widths_by_scan: Sequence[Sequence[timedelta]],
) -> list[Lookup]:
    """Return one lookup per width of the cells exceeding `max_rows`, down to the finest width that has any."""
    position = F.col("_position")
    width = F.col("_width")
    levels: list[Lookup] = []
    for scan_widths in widths_by_scan:
        widths = [to_micros(duration) for duration in scan_widths]
        if levels:
            parent_id = _cell_id(keys, position, _WIDTHS[len(levels) - 1])
            timestamps = (
                levels[-1]
                .onto(timestamps.withColumn("_cell", parent_id), "left_semi")
                .drop("_cell")
            )
        cells = (
            timestamps.groupBy(*keys, floor_to(position, widths[-1]).alias("_position"))
            .count()
            .withColumn("_width", F.explode(F.lit(widths)))
            .groupBy(_cell_id(keys, position, width).alias("_cell"), width)
            .agg(F.sum("count").alias("count"))
            .filter(F.col("count") > max_rows)
        )
        cells = saved(cells.drop("count"))
        cell_counts = dict(cells.groupBy(width).count().collect())
        levels += [
            Lookup(cells.filter(width == w), ["_cell"], cell_counts[w])
            for w in widths
            if w in cell_counts
        ]
        if widths[-1] not in cell_counts:
            break
    return levels


def _with_parts(
    rows: DataFrame, parts: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    parts_by_name = {f"_part{level}": part for level, part in enumerate(parts)}
    return rows.withColumns(parts_by_name), list(parts_by_name)


def _summarise_levels(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    summaries = rows.groupBy(*levels, *keys).agg(*aggregates)
    # Checkpoint the summaries, since every coarser level reads them twice.
    return saved(summaries) if len(levels) > 1 else summaries


def with_adjacent(
    rows: DataFrame,
    keys: Sequence[str],
    parts: Sequence[Column],
    order_by: Sequence[str],
    sides: Sequence[str] = ("previous",),
) -> DataFrame:
    """Add each row's adjacent rows in the series (lag/lead), including across slice boundaries.

    Each series is sorted by the `order_by` columns, nulls first. Each of `sides`, "previous" or
    "following", becomes a struct of the adjacent row's `order_by` columns, or null if there is no such row.
    """
    offset_fns = {"previous": F.lag, "following": F.lead}
    boundary_fns = {"previous": F.max, "following": F.min}

    def add_adjacent(
        df: DataFrame, levels: Sequence[str], sort_cols: Sequence[str]
    ) -> DataFrame:
        sort_key = F.struct(*sort_cols)
        df = df.withColumn("_own", F.lit(True))
        if levels:
            boundaries = _summarise_levels(
                df,
                keys,
                levels,
                [boundary_fns[side](sort_key).alias(f"_{side}") for side in sides],
            )
            context_rows = F.inline(
                F.array_compact(F.array(*[F.col(side)[f"_{side}"] for side in sides]))
            )
            boundaries = add_adjacent(
                boundaries, levels[:-1], [f"_{side}" for side in sides]
            ).select(*levels, *keys, context_rows)
            df = df.unionByName(boundaries, allowMissingColumns=True)
        window = Window.partitionBy(*levels, *keys).orderBy(*sort_cols)
        return (
            df.withColumn("_point", sort_key)
            .withColumns(
                {side: offset_fns[side]("_point").over(window) for side in sides}
            )
            .filter("_own")
            .drop("_point", "_own")
        )

    sliced_df, part_cols = _with_parts(rows, parts)
    return add_adjacent(sliced_df, part_cols, order_by).drop(*part_cols)


class RunningAggregate(NamedTuple):
    """A running `F.sum`, `F.min` or `F.max` of `value` from the start of the series, or from the end if `backward`.

    All rows at the current row's position (its peers) are included if `inclusive`, and excluded otherwise.
    """

    combine: Callable[[Column | str], Column]
    value: Column
    backward: bool = False
    inclusive: bool = True


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    parts: Sequence[Column],
    position: Column,
    totals: Mapping[str, RunningAggregate],
    once: bool = False,
) -> DataFrame:
    """Add running aggregates ordered by `position`. Both `position` and `parts` must be non-null integers.

    With `once`, each series is deduplicated to one row per position.
    """

    def build_running_columns(
        levels: Sequence[str], order_col: str, include_peers: bool
    ) -> dict[str, Column]:
        return {
            name: agg.combine(name).over(
                Window.partitionBy(*levels, *keys)
                .orderBy(F.desc_nulls_first(order_col) if agg.backward else order_col)
                .rangeBetween(
                    Window.unboundedPreceding,
                    Window.currentRow if include_peers and agg.inclusive else -1,
                )
            )
            for name, agg in totals.items()
        }

    def add_carry_rows(df: DataFrame, levels: Sequence[str]) -> DataFrame:
        """Add a row per slice with the totals carried over from other slices. Its null position sorts first either way."""
        if not levels:
            return df
        *parent_levels, level = levels
        summaries = _summarise_levels(
            df,
            keys,
            levels,
            [agg.combine(name).alias(name) for name, agg in totals.items()],
        )
        carry_rows = add_carry_rows(summaries, parent_levels).withColumns(
            build_running_columns(parent_levels, level, False)
        )
        return df.unionByName(
            carry_rows.filter(F.col(level).isNotNull()), allowMissingColumns=True
        )

    sliced_df, part_cols = _with_parts(rows, parts)
    sliced_df = sliced_df.withColumns(
        {"_position": position, **{name: agg.value for name, agg in totals.items()}}
    )
    curr_pos = F.col("_position")
    prev_pos = F.lag("_position").over(
        Window.partitionBy(*part_cols, *keys).orderBy("_position")
    )
    is_output_row = ~curr_pos.eqNullSafe(prev_pos) if once else curr_pos.isNotNull()
    return (
        add_carry_rows(sliced_df, part_cols)
        .withColumns(
            {
                "_wanted": is_output_row,
                **build_running_columns(part_cols, "_position", include_peers=True),
            }
        )
        .filter("_wanted")
        .drop(*part_cols, "_position", "_wanted")
    )


def merge_consecutive_spans(
    spans: DataFrame,
    keys: Sequence[str],
    parts: Sequence[Column],
    continues: Callable[[Column], Column],
    aggregates: Sequence[Column],
    keep: Column | None = None,
) -> DataFrame:
    """Merge consecutive spans of a series into maximal runs (gaps and islands).

    Spans have a `start` and an `end` and must not overlap. `continues` receives the previous span as
    a struct and returns whether the current span belongs to the same run. `aggregates` merge the
    other columns and must preserve their names. Only runs that satisfy `keep` are returned.

    Runs are first built within each slice. Only the first and last run of a slice can extend into
    another slice, so only those are grouped together at the next coarser level.
    """
    keep = F.lit(True) if keep is None else keep
    prev_span = F.col("_previous")
    interior_key = F.col("_apart")
    runs, part_cols = _with_parts(
        spans.withColumn("_apart", F.lit(None).cast("bigint")), parts
    )
    for depth in range(len(part_cols), -1, -1):
        group_cols = [*part_cols[:depth], "_apart", *keys]
        window = Window.partitionBy(*group_cols).orderBy("start")
        continues_run = continues(prev_span)
        if depth < len(part_cols):
            continues_run &= interior_key.isNull() & (
                prev_span[part_cols[depth]] != F.col(part_cols[depth])
            )
        span_struct = F.struct(*runs.drop(*group_cols).columns)
        is_boundary = F.bool_or(prev_span.isNull() | F.col("_next").isNull()).alias(
            "_at_edge"
        )
        runs = (
            runs.withColumns(
                {
                    "_previous": F.lag(span_struct).over(window),
                    "_next": F.lead("start").over(window),
                }
            )
            .withColumn("_opens", F.when(continues_run, 0).otherwise(1))
            .withColumn(
                "_stretch",
                F.sum("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .groupBy(*group_cols, "_stretch")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                *aggregates,
                is_boundary,
            )
        )
        if depth:
            runs = runs.withColumn(
                "_apart",
                F.coalesce(
                    interior_key, F.when(~F.col("_at_edge"), F.xxhash64(*group_cols))
                ),
            )
            runs = runs.filter(interior_key.isNull() | keep)
    return runs.filter(keep).drop("_apart", "_stretch", "_at_edge")
