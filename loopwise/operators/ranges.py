"""Flow statistics over time ranges: a single range for all detectors, or a batch of range queries."""

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    HOUR,
    MICROSECOND,
    distant_future,
    distant_past,
    timestamp_lit,
    shift_timestamp,
)
from loopwise.functions.measures import FLOW_STATS, flow_stats_columns, merge
from loopwise.operators.series import (
    READING_KEY,
    SERIES_KEY,
    get_latest_time,
    preaggregate_skewed_summaries,
)
from loopwise.plans.blocks import (
    BLOCK_KEY,
    explode_point_to_blocks,
    explode_range_to_blocks,
)
from loopwise.plans.skew import Lookup
from loopwise.plans.slices import RunningAggregate, plan_time_slices, with_running
from loopwise.plans.workspace import saved

RECENT_WINDOW = 4 * HOUR
# Maximum number of IDs in a filter that is pushed down and checked against Parquet statistics.
_MAX_PUSHDOWN_IDS = 50


def select_range(
    readings: DataFrame,
    detector_ids: Collection[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Filter readings by detector ID and the inclusive range `start` to `end`. Filters set to None are skipped."""
    if detector_ids is not None:
        readings = readings.filter(F.col("detector_id").isin(list(detector_ids)))
    if start is not None:
        readings = readings.filter(F.col("reading_time") >= timestamp_lit(start))
    if end is not None:
        readings = readings.filter(F.col("reading_time") <= timestamp_lit(end))
    return readings.select(*columns) if columns else readings


def get_pushdown_ids(questions: DataFrame) -> list[str] | None:
    """Return the distinct detector IDs in `questions`, or None if there are too many for predicate pushdown."""
    id_rows = _distinct_detector_ids(questions).take(_MAX_PUSHDOWN_IDS + 1)
    return (
        [row.detector_id for row in id_rows]
        if len(id_rows) <= _MAX_PUSHDOWN_IDS
        else None
    )


def build_detector_lookup(questions: DataFrame) -> Lookup:
    """Build a lookup of the detector IDs in `questions`, materialised and counted once for reuse across scans."""
    return Lookup(saved(_distinct_detector_ids(questions)))


def asked_about(readings: DataFrame, questions: DataFrame | Lookup) -> DataFrame:
    """Filter readings to the detectors in `questions`, using predicate pushdown when there are few enough.

    `questions` may also be a lookup returned by `build_detector_lookup`.
    """
    detector_lookup = (
        questions
        if isinstance(questions, Lookup)
        else Lookup(_distinct_detector_ids(questions))
    )
    if detector_lookup.rows <= _MAX_PUSHDOWN_IDS:
        return select_range(readings, get_pushdown_ids(detector_lookup.table))
    return detector_lookup.onto(readings, "left_semi").select(*readings.columns)


def _distinct_detector_ids(questions: DataFrame) -> DataFrame:
    return questions.select(*SERIES_KEY).dropna().distinct()


def select_trailing_window(
    readings: DataFrame, duration: timedelta = RECENT_WINDOW
) -> DataFrame:
    """Return the readings within `duration` of the latest timestamp in the whole table."""
    latest = get_latest_time(readings)
    return (
        readings if latest is None else select_range(readings, start=latest - duration)
    )


def compute_range_stats(
    readings: DataFrame,
    value: str = "flow",
    peak_cols: Sequence[str] = ("speed", "occupancy"),
) -> DataFrame:
    """Compute each detector's row count, the mean, minimum and maximum of a metric, and its peak reading.

    The peak is the reading with the highest value, reported as `peak_time` and the metrics in `peak_cols`.
    Ties are broken by earliest time, then by the highest of those metrics. Nulls rank last.
    """
    negated_time = -F.unix_micros("reading_time")
    stats = readings.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("records"),
        F.avg(value).alias(f"avg_{value}"),
        F.max(value).alias(f"max_{value}"),
        F.min(value).alias(f"min_{value}"),
        F.max(
            F.struct(
                value, negated_time, *peak_cols, F.col("reading_time").alias("time")
            )
        ).alias("peak"),
    )
    return stats.withColumns(
        {f"peak_{name}": F.col("peak")[name] for name in ("time", *peak_cols)}
    ).drop("peak")


def compute_request_stats(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute flow statistics for each request's detector from `range_start` to `range_end`, inclusive.

    A null bound means unbounded. The bounds of all requests split each series into segments, and each
    reading is aggregated once, into its segment. Each request then merges a logarithmic number of
    segment blocks, so long and overlapping requests on a high-volume detector stay cheap.
    """
    start_inclusive = F.coalesce("range_start", distant_past())
    end_exclusive = F.coalesce(
        shift_timestamp("range_end", MICROSECOND), distant_future()
    )
    valid_requests = requests.filter(
        F.col("detector_id").isNotNull() & (start_inclusive < end_exclusive)
    )
    bounds = valid_requests.select(
        "request_id",
        *SERIES_KEY,
        F.explode(F.array(start_inclusive, end_exclusive)).alias("cut"),
    )
    segments = saved(
        _summarise_segments(
            asked_about(readings, requests),
            bounds.select(*SERIES_KEY, "cut").distinct(),
        )
    )
    segment_ranges = (
        bounds.join(
            segments.select("detector_id", "cut", "segment"), ["detector_id", "cut"]
        )
        .groupBy("request_id", "detector_id")
        .agg(
            (F.min("segment") - 1).alias("after"),
            (F.max("segment") - 1).alias("through"),
        )
    )
    blocks = (
        explode_point_to_blocks(segments, "segment")
        .groupBy(*SERIES_KEY, *BLOCK_KEY)
        .agg(*merge(FLOW_STATS))
    )
    request_stats = (
        explode_range_to_blocks(segment_ranges, "after", "through")
        .join(blocks, [*SERIES_KEY, *BLOCK_KEY])
        # Add an empty summary per request so that requests matching no readings still get a row.
        .unionByName(
            requests.select("request_id", F.lit(0).alias("records")),
            allowMissingColumns=True,
        )
        .groupBy("request_id")
        .agg(*merge(FLOW_STATS))
    )
    return request_stats.select("request_id", *flow_stats_columns())


def _summarise_segments(readings: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Number each detector's segment boundaries from 1, and aggregate the readings from each boundary up to the next."""
    slices = plan_time_slices(readings.select(*READING_KEY).union(boundaries))
    timeline = preaggregate_skewed_summaries(readings, slices, FLOW_STATS).unionByName(
        boundaries, allowMissingColumns=True
    )
    time = F.coalesce("cut", "reading_time")
    running_count = {
        "segment": RunningAggregate(F.sum, F.col("cut").isNotNull().cast("bigint"))
    }
    return (
        with_running(
            slices.cut(timeline, time),
            SERIES_KEY,
            slices.parts,
            F.unix_micros(time),
            running_count,
        )
        .filter(F.col("segment") > 0)
        .groupBy(*SERIES_KEY, "segment")
        .agg(F.max("cut").alias("cut"), *merge(FLOW_STATS))
    )
