"""Data quality checks for readings: duplicates, invalid values, stuck detectors, outliers and arrival latency."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import seconds_between, utc_day
from loopwise.functions.traffic import has_speed
from loopwise.operators.series import (
    READING_KEY,
    SERIES_KEY,
    time_extent_aggregates,
    preaggregate_skewed_values,
)
from loopwise.plans.quantiles import percentile_rank, values_at_ranks, with_medians
from loopwise.plans.skew import Lookup
from loopwise.plans.slices import (
    RunningAggregate,
    merge_consecutive_spans,
    plan_time_slices,
    with_adjacent,
    with_running,
)
from loopwise.plans.workspace import saved
from loopwise.schemas import METRICS, NO_VEHICLE, READING
from loopwise.session import get_task_count_for_rows

# Tie-break order for readings with the same timestamp: the greatest by these metrics is kept.
_DEDUP_ORDER = (
    "speed",
    "flow",
    "occupancy",
    "veh_length",
    "n_veh_contrib",
    "n_veh_entered",
)
# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_SCALE_FACTOR = 0.6745


def deduplicate(readings: DataFrame) -> DataFrame:
    """Return one reading per detector and timestamp, with counts of its `copies` and distinct `versions`.

    Readings are range-partitioned by day and detector in one shuffle, so the result can be written without repartitioning.
    """
    if plan_time_slices(readings).piled:
        counted = readings.groupBy(*READING).agg(F.count("*").alias("copies"))
    else:
        counted = readings.select(*READING, F.lit(1).alias("copies"))
    return (
        counted.withColumn("day", utc_day())
        .repartitionByRange(
            get_task_count_for_rows(readings.sparkSession, readings.count()),
            "day",
            *READING_KEY,
        )
        .groupBy("day", *READING)
        .agg(F.sum("copies").alias("copies"))
        .groupBy("day", *READING_KEY)
        .agg(
            F.max(F.struct(*_DEDUP_ORDER)).alias("kept"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
        .select("*", "kept.*")
        .select(*READING, "copies", "versions")
    )


def find_time_shifted_duplicates(
    readings: DataFrame, min_distinct_speeds: int = 3
) -> DataFrame:
    """Find parts of a detector's day that appear to have been reloaded with a different start time.

    Each reading with a measured speed is paired with the detector's next reading that has the same six
    metrics. Isolated pairs occur by chance, but pairs with at least `min_distinct_speeds` distinct speeds
    and the same `shift_seconds` rarely do. Reported times refer to the earlier copy, so a run that was
    loaded three times produces two rows.
    """
    match_key = [*SERIES_KEY, *METRICS]
    with_speed = readings.filter(has_speed()).select(*READING)
    slices = plan_time_slices(with_speed)
    return (
        with_adjacent(
            slices.cut(with_speed.distinct()),
            match_key,
            slices.parts,
            ["reading_time"],
            ["following"],
        )
        .filter(F.col("following").isNotNull())
        .withColumns(
            {
                "day": utc_day(),
                "shift_seconds": seconds_between(
                    "reading_time", "following.reading_time"
                ),
            }
        )
        .groupBy(*SERIES_KEY, "day", "shift_seconds")
        .agg(
            F.count("*").alias("twins"),
            F.count_distinct("speed").alias("speeds"),
            *time_extent_aggregates(),
        )
        .filter(F.col("speeds") >= min_distinct_speeds)
        .drop("speeds")
    )


def find_misspelt_ids(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """Find unregistered IDs that match exactly one `registered_id` after trimming spaces and lowercasing."""
    normalised_id = F.lower(F.trim("detector_id")).alias("spelling")
    registered = (
        detectors.groupBy(normalised_id)
        .agg(
            F.min("detector_id").alias("registered_id"),
            F.count("*").alias("candidates"),
        )
        .filter(F.col("candidates") == 1)
    )
    return (
        readings.groupBy(*SERIES_KEY)
        .agg(normalised_id, F.count("*").alias("records"), *time_extent_aggregates())
        .join(registered, "spelling")
        .filter(F.col("detector_id") != F.col("registered_id"))
        .select(*SERIES_KEY, "registered_id", "records", "first_time", "last_time")
    )


def audit_readings(readings: DataFrame, detectors: DataFrame) -> DataFrame:
    """For each detector in either table, report whether it is registered and how many readings each quality check flags."""
    checks = {
        "null_rows": reduce(or_, [F.col(name).isNull() for name in METRICS]),
        "zero_rows": reduce(and_, [F.col(name) == 0 for name in METRICS]),
        "no_vehicle_rows": F.col("speed") == NO_VEHICLE,
        "impossible_rows": reduce(
            or_,
            [
                *[
                    F.col(name) < 0
                    for name in ("n_veh_contrib", "n_veh_entered", "flow")
                ],
                *[
                    (F.col(name) < 0) & (F.col(name) != NO_VEHICLE)
                    for name in ("speed", "veh_length")
                ],
                ~F.col("occupancy").between(0, 100),
            ],
        ),
    }
    counts = readings.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("records"),
        *[F.count_if(condition).alias(name) for name, condition in checks.items()],
    )
    registered = detectors.select(*SERIES_KEY, F.lit(True).alias("registered"))
    return registered.join(counts, list(SERIES_KEY), "full").fillna(0).fillna(False)


def find_stuck_periods(readings: DataFrame, min_points: int = 10) -> DataFrame:
    """Find periods in which a detector measured an identical speed for at least `min_points` consecutive timestamps."""
    slices = plan_time_slices(readings)
    next_time = F.lead("reading_time").over(
        Window.partitionBy("slice", *SERIES_KEY).orderBy("reading_time", "speed")
    )
    max_speed_per_timestamp = (
        slices.cut(preaggregate_skewed_values(readings, slices, "speed"))
        .repartition(
            get_task_count_for_rows(readings.sparkSession, readings.count()),
            "slice",
            *SERIES_KEY,
        )
        .withColumn("is_outdone", next_time.eqNullSafe(F.col("reading_time")))
        .filter(~F.col("is_outdone"))
    )
    spans = max_speed_per_timestamp.select(
        *SERIES_KEY,
        "slice",
        F.col("reading_time").alias("start"),
        F.col("reading_time").alias("end"),
        F.lit(1).cast("bigint").alias("points"),
        F.when(has_speed(), F.col("speed")).alias("speed"),
    )
    stuck_periods = merge_consecutive_spans(
        spans,
        SERIES_KEY,
        slices.parts,
        continues=lambda previous: previous["speed"].eqNullSafe(F.col("speed")),
        aggregates=[F.sum("points").alias("points"), F.max("speed").alias("speed")],
        keep=has_speed() & (F.col("points") >= min_points),
    )
    return stuck_periods.withColumnsRenamed(
        {"start": "spell_start", "end": "spell_end"}
    )


def find_outliers(readings: DataFrame, max_score: float = 3.5) -> DataFrame:
    """Find readings whose speed is an outlier relative to the detector's daily median.

    `score` is the modified z-score: the distance from the median in median absolute deviations (MAD),
    scaled to be comparable to standard deviations. A day on which most speeds are equal has no outliers.
    """
    speeds = readings.filter(has_speed()).select(
        *READING_KEY, "speed", utc_day().alias("day")
    )
    deviation = F.col("speed") - F.col("median_speed")
    return (
        with_medians(
            speeds,
            [*SERIES_KEY, "day"],
            {"median_speed": F.col("speed"), "spread": F.abs(deviation)},
        )
        .select(
            *READING_KEY,
            "speed",
            "median_speed",
            F.try_divide(_MAD_SCALE_FACTOR * deviation, "spread").alias("score"),
        )
        .filter(F.abs("score") > max_score)
    )


def compute_arrival_latency(feed: DataFrame) -> DataFrame:
    """Compute arrival latency statistics and the number of out-of-order readings per detector."""
    delay = seconds_between("reading_time", "received_at")
    delay_percentiles = values_at_ranks(
        feed,
        SERIES_KEY,
        delay,
        {"median_delay": percentile_rank(50), "p95_delay": percentile_rank(95)},
    )
    batch_key = [*SERIES_KEY, "received_at"]
    batches = saved(feed.groupBy(*batch_key).agg(F.max("reading_time").alias("newest")))
    slices = plan_time_slices(batches, time="received_at")
    prior_high_watermarks = with_running(
        slices.cut(batches, "received_at"),
        SERIES_KEY,
        slices.parts,
        F.unix_micros("received_at"),
        {"newest": RunningAggregate(F.max, F.col("newest"), inclusive=False)},
    )
    return (
        Lookup(
            prior_high_watermarks.select(*batch_key, "newest"),
            batch_key,
            at_most=batches.count(),
        )
        .onto(feed.select("arrival_id", *batch_key, "reading_time"), "left")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("arrivals"),
            F.max(delay).alias("max_delay"),
            F.count_if(F.col("newest") > F.col("reading_time")).alias("out_of_order"),
        )
        .join(delay_percentiles, list(SERIES_KEY))
        .select(
            *SERIES_KEY,
            "arrivals",
            "median_delay",
            "p95_delay",
            "max_delay",
            "out_of_order",
        )
    )
