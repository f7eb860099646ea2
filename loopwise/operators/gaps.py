"""Time deltas between consecutive readings, gap detection and gap filling.

Each series is ordered by time, then by the selected metric, nulls first.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    FIVE_MINUTES,
    to_micros,
    micros_between,
    seconds_between,
    floor_div,
)
from loopwise.functions.traffic import GAP_THRESHOLD
from loopwise.operators.register import get_reporting_periods
from loopwise.operators.series import READING_KEY, SERIES_KEY
from loopwise.plans.skew import Lookup, replicate_rows
from loopwise.plans.slices import TimeSlices, plan_time_slices, with_adjacent

LONGEST_GAPS_LIMIT = 5


def with_previous(readings: DataFrame, value: str = "speed") -> DataFrame:
    """Add the previous row's time and value to each row, along with the `gap_seconds` between them."""
    point_cols = ["reading_time", value]
    slices = plan_time_slices(readings)
    if slices.piled:
        # Time slicing cannot split duplicates, so count them. Every copy after the first has an identical predecessor.
        deduped = readings.groupBy(*readings.columns).agg(F.count("*").alias("_copies"))
        duplicates = replicate_rows(
            deduped, F.col("_copies") - 1, "_copy", spread=True
        ).withColumn("previous", F.struct(*point_cols))
        first_copies = with_adjacent(
            slices.cut(deduped), SERIES_KEY, slices.parts, point_cols
        )
        with_prev = first_copies.unionByName(duplicates, allowMissingColumns=True)
    else:
        with_prev = with_adjacent(
            slices.cut(readings), SERIES_KEY, slices.parts, point_cols
        )
    return with_prev.select(
        *readings.columns,
        F.col("previous.reading_time").alias("prev_time"),
        F.col("previous")[value].alias(f"prev_{value}"),
        seconds_between("previous.reading_time", "reading_time").alias("gap_seconds"),
    )


def find_gaps(
    readings: DataFrame,
    threshold: timedelta = GAP_THRESHOLD,
    value: str = "speed",
    slices: TimeSlices | None = None,
) -> DataFrame:
    """Return one row per pair of consecutive readings strictly more than `threshold` apart.

    Readings are shuffled once, by time slice. A window finds gaps within each slice, and each slice's
    first and last readings give the gaps across slice boundaries. If `slices` is not provided,
    planning them takes an extra scan.
    """
    slices = slices or plan_time_slices(readings)
    points = readings.select("reading_time", *SERIES_KEY, value)
    if slices.piled:
        # Wrap the value in a struct so that nulls sort lowest instead of being ignored.
        extremes = F.array(F.min(F.struct(value)), F.max(F.struct(value))).alias(
            "extremes"
        )
        points = (
            points.groupBy(*READING_KEY)
            .agg(extremes)
            .select(*READING_KEY, F.inline("extremes"))
        )
    point_cols = ["reading_time", value]
    partition_cols = ["slice", *SERIES_KEY]
    sliced = (
        slices.cut(points)
        .select(*partition_cols, *point_cols)
        .repartition(*partition_cols)
    )

    window = Window.partitionBy(*partition_cols).orderBy(*point_cols)
    within_slices = sliced.select(
        *SERIES_KEY, *[F.lag(name).over(window) for name in point_cols], *point_cols
    )
    bounds = sliced.groupBy(*partition_cols).agg(
        F.min(F.struct(*point_cols)).alias("first"),
        F.max(F.struct(*point_cols)).alias("last"),
    )
    across_slices = with_adjacent(
        bounds, SERIES_KEY, slices.parts[:-1], ["last"]
    ).select(*SERIES_KEY, "previous.last.*", "first.*")
    return (
        within_slices.union(across_slices)
        .toDF(*SERIES_KEY, "prev_time", f"prev_{value}", "curr_time", f"curr_{value}")
        .filter(_gap_micros() > to_micros(threshold))
        .select(*SERIES_KEY, "prev_time", "curr_time", f"prev_{value}", f"curr_{value}")
        .withColumn("gap_seconds", seconds_between("prev_time", "curr_time"))
    )


def suggest_fill(gaps: DataFrame, value: str = "speed") -> DataFrame:
    """Add a fill value for each gap: the mean of the readings on either side."""
    return gaps.withColumn(
        f"fill_{value}", (F.col(f"prev_{value}") + F.col(f"curr_{value}")) / 2
    )


def longest_gaps(gaps: DataFrame, top_n: int = LONGEST_GAPS_LIMIT) -> DataFrame:
    """Return each detector's `top_n` longest gaps with their `gap_rank`, breaking ties by earliest start.

    Spark applies the limit in each task before the shuffle, so this scales to any number of gaps per detector.
    """
    window = Window.partitionBy(*SERIES_KEY).orderBy(F.desc("gap_seconds"), "prev_time")
    ranked = gaps.withColumn("gap_rank", F.row_number().over(window)).filter(
        F.col("gap_rank") <= top_n
    )
    return ranked.select(*SERIES_KEY, "gap_rank", *gaps.drop(*SERIES_KEY).columns)


def fill_gaps(
    readings: DataFrame, detectors: DataFrame, max_gap: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Generate the missing readings in gaps of at most `max_gap`, one per reporting period, with an imputed speed."""
    short_gaps = suggest_fill(find_gaps(readings)).filter(
        _gap_micros() <= to_micros(max_gap)
    )
    gaps_with_period = Lookup(get_reporting_periods(detectors)).onto(
        short_gaps, skewed_like=readings
    )
    period = F.col("period_micros")
    return replicate_rows(
        gaps_with_period, floor_div(_gap_micros() - 1, period), "periods"
    ).select(
        *SERIES_KEY,
        F.timestamp_micros(
            F.unix_micros("prev_time") + F.col("periods") * period
        ).alias("fill_time"),
        F.col("prev_time").alias("gap_start"),
        "fill_speed",
    )


def _gap_micros() -> Column:
    return micros_between("prev_time", "curr_time")
