"""Approximate aggregations using fixed-size sketches, which need a single pass and minimal shuffle."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MINUTE,
    SECOND,
    shift_timestamp,
    time_bucket,
)
from loopwise.functions.traffic import has_speed
from loopwise.operators.profiles import hour_start
from loopwise.operators.rollups import reduction_percent
from loopwise.operators.series import SERIES_KEY

ROLLUP_WIDTHS = (10 * SECOND, MINUTE, FIVE_MINUTES, HOUR, DAY)
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 500
# With 2 ** 14 registers, a distinct count has a standard error of 0.8 percent.
_LOG_REGISTERS = 14
_MERGE_GROUPS = 512


def estimate_speed_percentiles(
    readings: DataFrame, percents: Sequence[int] = (15, 50, 85)
) -> DataFrame:
    """Return the number of `measured` speeds and their approximate percentiles per detector."""
    quantiles = [percent / 100 for percent in percents]
    return (
        readings.filter(has_speed())
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("measured"),
            F.percentile_approx("speed", quantiles, _PERCENTILE_ACCURACY).alias(
                "speeds"
            ),
        )
        .select(
            *SERIES_KEY,
            "measured",
            *[F.col("speeds")[i].alias(f"p{p}_speed") for i, p in enumerate(percents)],
        )
    )


def estimate_rollup_row_counts(
    readings: DataFrame, widths: Sequence[timedelta] = ROLLUP_WIDTHS
) -> DataFrame:
    """Estimate the rollup row count for each bucket width."""
    sketch_cols = {width: f"sketch_{i}" for i, width in enumerate(widths)}
    # Merge in two stages so that no single task receives every partition's sketches.
    partial_sketches = readings.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        *[
            _distinct_sketch(*SERIES_KEY, time_bucket(width)).alias(name)
            for width, name in sketch_cols.items()
        ],
    )
    estimates = [
        F.struct(
            F.lit(width // SECOND).alias("width_seconds"),
            F.zeroifnull(F.sum("rows")).alias("total_rows"),
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias("estimated_groups"),
        )
        for width, name in sketch_cols.items()
    ]
    sizes = partial_sketches.agg(F.array(*estimates).alias("sizes")).select(
        F.inline("sizes")
    )
    return sizes.select("*", reduction_percent(F.col("estimated_groups")))


def hourly_sketches(readings: DataFrame) -> DataFrame:
    """Return the number of `records` and a mergeable HyperLogLog sketch of `detectors` per hour."""
    return (
        readings.groupBy(hour_start(), *SERIES_KEY)
        .agg(F.count("*").alias("records"))
        .groupBy("hour_start")
        .agg(
            F.sum("records").alias("records"),
            _distinct_sketch(*SERIES_KEY).alias("detectors"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge `hourly_sketches` results into one row per hour."""
    aggregates = [
        F.sum("records").alias("records"),
        F.hll_union_agg("detectors").alias("detectors"),
    ]
    return sketches.groupBy("hour_start").agg(*aggregates)


def count_active_detectors(sketches: DataFrame, hours: int = 4) -> DataFrame:
    """Count readings and estimate distinct detectors over the `hours` ending with each hour of `hourly_sketches`."""
    window_ends = F.array(
        *[shift_timestamp("hour_start", offset * HOUR) for offset in range(hours)]
    )
    return (
        sketches.withColumn("last_hour", F.explode(window_ends))
        .groupBy("last_hour")
        .agg(
            F.max("hour_start").alias("hour_start"),
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("detectors")).alias(
                "active_detectors"
            ),
        )
        .filter(F.col("hour_start") == F.col("last_hour"))
        .drop("last_hour")
    )


def _distinct_sketch(*columns: Column | str) -> Column:
    """Build an HLL sketch. Hashing first supports composite keys and counts empty strings, which it would skip."""
    return F.hll_sketch_agg(F.xxhash64(*columns), _LOG_REGISTERS)
