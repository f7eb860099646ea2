"""Anomaly detection that distinguishes traffic incidents from rush hours and detector faults.

Each detector's flow, speed and occupancy are converted to z-scores against the same time on other
days, so recurring congestion is not flagged. The model then learns how the z-scores of two
neighbouring detectors normally covary, and scores each 15-minute period on the section between
them by its Mahalanobis distance. A single faulty detector is also anomalous, so a period is
flagged only if both ends are consistent with an incident: a queue upstream, and either the same
queue or reduced flow downstream.
"""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    MINUTE,
    hour_of_day,
    is_weekend,
    shift_timestamp,
    utc_day,
)
from loopwise.functions.traffic import has_speed
from loopwise.operators.register import explode_section_ends
from loopwise.operators.rollups import downsample
from loopwise.operators.series import SERIES_KEY
from loopwise.plans.slices import (
    RunningAggregate,
    merge_consecutive_spans,
    with_running,
)
from loopwise.plans.workspace import saved

# The longest reporting interval of any detector.
PERIOD = 15 * MINUTE

_SECTION_KEY = ("edge_id", "lane_id", "upstream_id", "downstream_id")
_SECTION_ENDS = ("up", "down")
# Prior standard deviations of the log-transformed metrics, for detectors with little history.
_PRIOR_STDDEVS = {"flow": 0.25, "speed": 0.1, "occupancy": 0.25}
# Weight of the priors, in periods of detector history.
_PRIOR_PERIODS = 2
# At or above this occupancy, a missing speed means a vehicle is stopped on the detector.
_STANDSTILL_OCCUPANCY = 50
# Number of standard deviations beyond which a metric is considered anomalous.
_Z_SCORE_THRESHOLD = 2.0
# 99th percentile of the Mahalanobis distance for six normally distributed metrics.
_ANOMALY_DISTANCE_THRESHOLD = 4.1


def find_incidents(
    readings: DataFrame, sections: DataFrame, placements: DataFrame
) -> DataFrame:
    """Return one row per section and contiguous suspected incident period, with its `incident_rank`.

    The `score` sums the Mahalanobis distances of the period's 15-minute buckets, so it grows with
    both severity and duration. The `pattern` is 'blockage' if traffic was obstructed inside the
    section, and 'slowdown' if it was slow at both ends.
    """
    states = saved(
        _build_section_states(_compute_z_scores(readings, placements), sections)
    )
    has_upstream_queue = (F.col("up.speed") < -_Z_SCORE_THRESHOLD) & (
        F.col("up.occupancy") > _Z_SCORE_THRESHOLD / 2
    )
    is_slow_downstream = F.col("down.speed") < -_Z_SCORE_THRESHOLD
    has_low_outflow = F.col("down.flow") < -_Z_SCORE_THRESHOLD
    anomalies = (
        states.withColumn("score", _fit_mahalanobis_distance(states))
        .filter(
            has_upstream_queue
            & (is_slow_downstream | has_low_outflow)
            & (F.col("score") > _ANOMALY_DISTANCE_THRESHOLD)
        )
        .select(
            *_SECTION_KEY,
            F.col("bucket").alias("start"),
            shift_timestamp("bucket", PERIOD).alias("end"),
            "score",
            (~is_slow_downstream).alias("blocked"),
            F.struct("up.measured_speed", "up.usual_speed").alias("worst"),
        )
    )
    incidents = merge_consecutive_spans(
        anomalies,
        _SECTION_KEY,
        [utc_day("start")],
        continues=lambda previous: previous["end"] == F.col("start"),
        aggregates=[
            F.sum("score").alias("score"),
            F.max("blocked").alias("blocked"),
            F.min("worst").alias("worst"),
        ],
    )
    return _with_incident_rank(saved(incidents)).select(
        "incident_rank",
        *_SECTION_KEY,
        F.col("start").alias("period_start"),
        F.col("end").alias("period_end"),
        F.when(F.col("blocked"), "blockage").otherwise("slowdown").alias("pattern"),
        F.col("worst.measured_speed").alias("min_speed"),
        "worst.usual_speed",
        "score",
    )


def _compute_z_scores(readings: DataFrame, placements: DataFrame) -> DataFrame:
    """Compute a `state` struct with each metric's z-score, per detector and period.

    The baseline is the same hour on other days of the same type (weekday or weekend). With few such days
    it shrinks towards a prior: the detector's overall mean for flow and occupancy, and the speed limit
    for speed. Window partitions hold one row per period.

    Speed is missing when no vehicle passes, and is treated as 0 if the detector is occupied. On an empty
    road it gets a z-score of 0 and does not contribute to the baseline.
    """
    mean_aggs = [
        F.avg(F.when(F.col("flow") >= 0, F.col("flow"))).alias("flow"),
        F.avg(F.when(has_speed(), F.col("speed"))).alias("speed"),
        F.avg(F.when(F.col("occupancy").between(0, 100), F.col("occupancy"))).alias(
            "occupancy"
        ),
    ]
    detector_window = Window.partitionBy(*SERIES_KEY)
    periods = (
        downsample(readings, PERIOD, mean_aggs)
        .dropna(subset=["flow", "occupancy"])
        .withColumn(
            "speed",
            F.coalesce(
                "speed", F.when(F.col("occupancy") >= _STANDSTILL_OCCUPANCY, 0.0)
            ),
        )
        .join(placements, list(SERIES_KEY))
        .withColumns({metric: F.log1p(metric) for metric in _PRIOR_STDDEVS})
        .withColumns(
            {
                "weekend": is_weekend("bucket"),
                "hour": hour_of_day("bucket"),
                "day": utc_day("bucket"),
            }
        )
        .withColumns(
            {
                f"prior_{metric}": F.avg(metric).over(detector_window)
                for metric in ("flow", "occupancy")
            }
        )
        .withColumn("prior_speed", F.log1p("speed_limit"))
    )
    seasonal_window = Window.partitionBy(*SERIES_KEY, "weekend", "hour").orderBy("day")
    all_days_window = seasonal_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_day_window = seasonal_window.rangeBetween(Window.currentRow, Window.currentRow)

    def sum_over_other_days(value: Column) -> Column:
        return F.zeroifnull(F.sum(value).over(all_days_window)) - F.zeroifnull(
            F.sum(value).over(same_day_window)
        )

    baseline_cols = {}
    for metric, prior_stddev in _PRIOR_STDDEVS.items():
        offset = F.col(metric) - F.col(f"prior_{metric}")
        total_weight = (
            sum_over_other_days(offset.isNotNull().cast("int")) + _PRIOR_PERIODS
        )
        mean_offset = sum_over_other_days(offset) / total_weight
        mean_square = (
            sum_over_other_days(offset * offset) + _PRIOR_PERIODS * prior_stddev**2
        ) / total_weight
        baseline_cols[f"usual_{metric}"] = F.col(f"prior_{metric}") + mean_offset
        baseline_cols[f"spread_{metric}"] = F.sqrt(
            mean_square - mean_offset * mean_offset
        )
    z_scores = {
        metric: (F.col(metric) - F.col(f"usual_{metric}")) / F.col(f"spread_{metric}")
        for metric in _PRIOR_STDDEVS
    }
    state = F.struct(
        *[F.zeroifnull(z_score).alias(metric) for metric, z_score in z_scores.items()],
        F.expm1("speed").alias("measured_speed"),
        F.expm1("usual_speed").alias("usual_speed"),
    )
    return periods.withColumns(baseline_cols).select(
        *SERIES_KEY, "edge_id", "lane_id", "bucket", state.alias("state")
    )


def _build_section_states(z_scores: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the `up` and `down` detector states for each section and period in which both ends reported."""
    is_upstream = F.col("is_upstream")
    state = F.col("state")
    return (
        z_scores.join(explode_section_ends(sections), list(SERIES_KEY))
        .groupBy("bucket", *_SECTION_KEY)
        .agg(
            F.max(F.when(is_upstream, state)).alias("up"),
            F.max(F.when(~is_upstream, state)).alias("down"),
        )
        .dropna(subset=list(_SECTION_ENDS))
    )


def _fit_mahalanobis_distance(states: DataFrame) -> Column:
    """Estimate the second-moment matrix of the six z-scores and return the Mahalanobis distance expression."""
    z_scores = [
        F.col(end)[metric] for end, metric in product(_SECTION_ENDS, _PRIOR_STDDEVS)
    ]
    dim = len(z_scores)
    row_count, *sums = states.agg(
        F.count("*"), *[F.sum(a * b) for a, b in product(z_scores, repeat=2)]
    ).first()
    # Regularise with a few uncorrelated pseudo-observations to keep the matrix invertible on small samples.
    moments = (
        np.reshape([total or 0.0 for total in sums], (dim, dim)) + dim * np.eye(dim)
    ) / (row_count + dim)
    whitening = np.linalg.inv(np.linalg.cholesky(moments))
    components = [
        sum(coef * value for coef, value in zip(row, z_scores, strict=True))
        for row in whitening.tolist()
    ]
    return F.sqrt(sum(F.pow(component, 2) for component in components))


def _with_incident_rank(incidents: DataFrame) -> DataFrame:
    """Add `incident_rank` by descending score, avoiding a single-partition window over all incidents."""
    running_aggs = {
        "higher": RunningAggregate(F.sum, F.lit(1), backward=True, inclusive=False)
    }
    score_bucket = F.floor(F.log2("score") * 100)
    quantised_score = F.floor(F.log2("score") * 100 * 2**30)
    with_counts = with_running(
        incidents, [], [score_bucket], quantised_score, running_aggs
    )
    return with_counts.withColumn("incident_rank", F.zeroifnull("higher") + 1)
