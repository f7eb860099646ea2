"""Per-detector speed baselines: sigma-clipped statistics, speed-occupancy regression and level shift detection."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import utc_day
from loopwise.functions.traffic import has_speed
from loopwise.operators.series import SERIES_KEY
from loopwise.plans.quantiles import compute_medians
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import saved

# Absolute tolerance for floating-point comparisons.
_TOLERANCE = 1e-6


def compute_sigma_clipped_baseline(
    readings: DataFrame, num_stddevs: float = 3.0, max_iterations: int = 5
) -> DataFrame:
    """Compute each detector's speed mean and standard deviation, iteratively removing outliers beyond `num_stddevs`.

    The retained speeds always form a single range, so only its bounds are carried between iterations.
    The min and max show in advance whether an iteration would remove anything, so detectors that
    have converged are excluded from later iterations.
    """
    speeds = readings.filter(has_speed()).select(*SERIES_KEY, "speed")
    max_deviation = num_stddevs * F.col("stddev_speed") + _TOLERANCE
    lower_bound = F.col("mean_speed") - max_deviation
    upper_bound = F.col("mean_speed") + max_deviation
    has_outliers = (F.col("least") < lower_bound) | (F.col("greatest") > upper_bound)

    stats = saved(_aggregate_speed_stats(speeds, F.col("speed"), 0))
    converged_stats = []
    for iteration in range(1, max_iterations + 1):
        bound_cols = [
            F.greatest(lower_bound, "least").alias("low"),
            F.least(upper_bound, "greatest").alias("high"),
        ]
        bounds_lookup = Lookup(
            stats.filter(has_outliers).select(*SERIES_KEY, *bound_cols)
        )
        if not bounds_lookup.rows:
            break
        converged_stats.append(stats.filter(~has_outliers))
        inlier_speed = F.when(
            F.col("speed").between(F.col("low"), F.col("high")), F.col("speed")
        )
        stats = saved(
            _aggregate_speed_stats(bounds_lookup.onto(speeds), inlier_speed, iteration)
        )
    return reduce(DataFrame.unionByName, converged_stats, stats).drop(
        "least", "greatest"
    )


def _aggregate_speed_stats(
    speeds: DataFrame, inlier_speed: Column, iteration: int
) -> DataFrame:
    return speeds.groupBy(*SERIES_KEY).agg(
        F.count(inlier_speed).alias("kept"),
        F.count_if(inlier_speed.isNull()).alias("removed"),
        F.lit(iteration).alias("rounds"),
        F.avg(inlier_speed).alias("mean_speed"),
        F.when(F.min(inlier_speed) < F.max(inlier_speed), F.stddev_pop(inlier_speed))
        .otherwise(0.0)
        .alias("stddev_speed"),
        F.min(inlier_speed).alias("least"),
        F.max(inlier_speed).alias("greatest"),
    )


def fit_speed_occupancy_regression(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of speed on occupancy for each detector with at least two distinct occupancies."""
    speed_varies = F.min("speed") < F.max("speed")
    return (
        readings.filter(has_speed() & F.col("occupancy").between(0, 100))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("points"),
            F.when(speed_varies, F.regr_intercept("speed", "occupancy"))
            .otherwise(F.min("speed"))
            .alias("intercept"),
            F.when(speed_varies, F.regr_slope("speed", "occupancy"))
            .otherwise(0.0)
            .alias("slope"),
            F.when(speed_varies, F.regr_r2("speed", "occupancy")).alias("r_squared"),
            (F.min("occupancy") < F.max("occupancy")).alias("determined"),
        )
        .filter("determined")
        .drop("determined")
    )


def detect_level_shifts(readings: DataFrame, min_days: int = 3) -> DataFrame:
    """Find the best single change point in each detector's daily median speeds.

    Both segments must have at least `min_days` days. The split with the lowest sum of squared errors
    is chosen, with ties broken by the earliest day. Window partitions hold one row per day.
    """
    speeds = readings.filter(has_speed()).withColumn("day", utc_day())
    detector_window = Window.partitionBy(*SERIES_KEY)
    before_window = detector_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = detector_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before_stats, after_stats = (
        F.struct(
            *[
                agg_func("speed").over(window).alias(agg_func.__name__)
                for agg_func in (F.count, F.avg, F.var_pop)
            ]
        )
        for window in (before_window, after_window)
    )
    squared_error = sum(
        F.col(segment)["count"] * F.col(segment)["var_pop"]
        for segment in ("before", "after")
    )
    return (
        compute_medians(speeds, [*SERIES_KEY, "day"], F.col("speed"), "speed")
        .select(
            *SERIES_KEY, "day", before_stats.alias("before"), after_stats.alias("after")
        )
        .filter(F.least("before.count", "after.count") >= min_days)
        .withColumn(
            "excess", squared_error - F.min(squared_error).over(detector_window)
        )
        .filter(F.col("excess") <= _TOLERANCE)
        .groupBy(*SERIES_KEY)
        .agg(F.min(F.struct("day", "before", "after")).alias("split"))
        .select(
            *SERIES_KEY,
            (F.col("split.before.count") + F.col("split.after.count")).alias(
                "days_observed"
            ),
            F.col("split.day").alias("shift_day"),
            F.col("split.before.avg").alias("speed_before"),
            F.col("split.after.avg").alias("speed_after"),
        )
    )
