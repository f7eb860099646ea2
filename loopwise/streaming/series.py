"""Streaming tables that depend on event-time order and must be revised when a reading arrives late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    seconds_between,
    shift_timestamp,
    time_bucket,
    utc_day,
)
from loopwise.functions.traffic import GAP_THRESHOLD, has_speed
from loopwise.operators.feed import ARRIVAL_ORDER, get_latest_arrivals
from loopwise.operators.outages import find_contiguous_spans
from loopwise.operators.resampling import resample
from loopwise.operators.series import READING_KEY, SERIES_KEY
from loopwise.plans.skew import Lookup
from loopwise.plans.slices import RunningAggregate, with_running
from loopwise.plans.workspace import cached, saved
from loopwise.schemas import ARRIVAL
from loopwise.sources.store import Change, Store, Table
from loopwise.streaming.runner import StreamingJob
from loopwise.streaming.tables import read_covering_ranges, with_revisions, revision


def _merge_extents(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*SERIES_KEY).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )


_GAP_SCHEMA = {
    "detector_id": "string",
    "prev_time": "timestamp",
    "curr_time": "timestamp",
    "gap_seconds": "double",
}
_EXTENT_SCHEMA = {"detector_id": "string", "start": "timestamp", "end": "timestamp"}
_GRID_POINT_SCHEMA = {
    "detector_id": "string",
    "grid_time": "timestamp",
    "speed": "double",
}
LIVE_GAPS = with_revisions(Table("live_gaps", _GAP_SCHEMA, time="curr_time"))
LIVE_EXTENTS = Table("live_extents", _EXTENT_SCHEMA, merge=_merge_extents)
LIVE_SPEEDS = with_revisions(Table("live_speeds", _GRID_POINT_SCHEMA, time="grid_time"))
SPEED_ARRIVALS = Table(
    "speed_arrivals",
    {name: ARRIVAL[name] for name in (*READING_KEY, *ARRIVAL_ORDER, "speed")},
    time="reading_time",
)

GRID_STEP = MINUTE
MAX_INTERPOLATION_GAP = FIVE_MINUTES


def live_gaps() -> StreamingJob:
    """Build a job that maintains all reporting gaps in `LIVE_GAPS`.

    A late reading shortens, splits or removes the gap it falls in. Readings are not retained:
    each detector's time extent and gaps are the only state needed.
    """

    def update(change: Change, batch: DataFrame) -> None:
        store = change.store
        with cached(find_contiguous_spans(batch)) as spans:
            reported_hours = spans.groupBy(*SERIES_KEY).agg(
                F.collect_set(time_bucket(HOUR, "start")).alias("hours")
            )
            hours_lookup = Lookup(reported_hours, at_most=spans.count())
            coverage = hours_lookup.onto(
                store.read(LIVE_EXTENTS), "left_semi"
            ).unionByName(spans)
            affected_gaps = _find_affected_gaps(store, spans, hours_lookup)
            gap_changes = revision(
                LIVE_GAPS, affected_gaps, _find_remaining_gaps(coverage, affected_gaps)
            )
            change.append_all(
                [(LIVE_GAPS, gap_changes), (LIVE_EXTENTS, _merge_extents(spans))]
            )

    return StreamingJob("gaps", update, [LIVE_GAPS, LIVE_EXTENTS])


def _find_affected_gaps(
    store: Store, spans: DataFrame, hours_lookup: Lookup
) -> DataFrame:
    """Return the stored gaps that overlap any of the `hours` in which their detector has new readings."""
    overlaps = F.exists(
        "hours",
        lambda hour: hour.between(time_bucket(HOUR, "prev_time"), F.col("curr_time")),
    )
    candidates = hours_lookup.onto(
        read_covering_ranges(store, LIVE_GAPS, spans, "start", "end", since="prev_time")
    )
    return saved(candidates.filter(overlaps).drop("hours"))


def _find_remaining_gaps(coverage: DataFrame, known_gaps: DataFrame) -> DataFrame:
    """Find the gaps left after subtracting `known_gaps` from the extents and adding the new spans, using a sweep line."""

    def to_boundary_events(
        periods: DataFrame, increment_at: str, decrement_at: str
    ) -> DataFrame:
        return periods.select(
            *SERIES_KEY,
            F.stack(F.lit(2), increment_at, F.lit(1), decrement_at, F.lit(-1)).alias(
                "curr_time", "step"
            )
        )

    timeline = to_boundary_events(coverage, "start", "end").unionByName(
        to_boundary_events(known_gaps, "curr_time", "prev_time")
    )
    running_aggs = {
        "layers": RunningAggregate(F.sum, F.col("step"), inclusive=False),
        "prev_time": RunningAggregate(F.max, F.col("curr_time"), inclusive=False),
    }
    day = F.unix_date(utc_day("curr_time"))
    position = F.unix_micros("curr_time")
    return (
        with_running(timeline, SERIES_KEY, [day], position, running_aggs, once=True)
        .filter(
            (F.col("layers") == 0)
            & (micros_between("prev_time", "curr_time") > to_micros(GAP_THRESHOLD))
        )
        .withColumn("gap_seconds", seconds_between("prev_time", "curr_time"))
    )


def live_speeds() -> StreamingJob:
    """Build a job that maintains per-minute speeds in `LIVE_SPEEDS`, interpolated from each reading's latest version.

    An arrival only affects nearby grid points, so only those hours are recomputed for its detector,
    from the log of received speeds.
    """

    def update(change: Change, batch: DataFrame) -> None:
        store = change.store
        new_arrivals = change.append(SPEED_ARRIVALS, batch)
        with cached(
            new_arrivals.select(*SERIES_KEY, _explode_affected_hours()).distinct()
        ) as affected_hours:
            hours_lookup = Lookup(affected_hours, [*SERIES_KEY, "hour"])
            bounds = shift_timestamp("hour", -MAX_INTERPOLATION_GAP), shift_timestamp(
                "hour", HOUR + MAX_INTERPOLATION_GAP
            )
            arrivals = read_covering_ranges(
                store, SPEED_ARRIVALS, affected_hours, *bounds
            ).unionByName(new_arrivals)
            nearby_arrivals = hours_lookup.onto(
                arrivals.select("*", _explode_affected_hours()), "left_semi"
            ).drop("hour", "day")
            speeds = saved(
                get_latest_arrivals(nearby_arrivals)
                .filter(has_speed())
                .select(*READING_KEY, "speed")
            )
            grid = resample(speeds, GRID_STEP, MAX_INTERPOLATION_GAP)

            stored_grid = read_covering_ranges(
                store,
                LIVE_SPEEDS,
                affected_hours,
                "hour",
                shift_timestamp("hour", HOUR),
            )
            old, new = (
                hours_lookup.onto(
                    df.withColumn("hour", time_bucket(HOUR, "grid_time")),
                    "left_semi",
                    skewed_like=affected_hours,
                )
                for df in (stored_grid, grid)
            )
            change.append(LIVE_SPEEDS, revision(LIVE_SPEEDS, old, new))

    return StreamingJob("speeds", update, [SPEED_ARRIVALS, LIVE_SPEEDS])


def _explode_affected_hours() -> Column:
    """Explode a reading into one row per `hour` in which it can affect an interpolated value."""
    boundary_hours = [
        time_bucket(HOUR, shift_timestamp("reading_time", offset))
        for offset in (-MAX_INTERPOLATION_GAP, MAX_INTERPOLATION_GAP)
    ]
    return F.explode(F.array_distinct(F.array(*boundary_hours))).alias("hour")
