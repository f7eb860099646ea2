"""Speed imputation from a reading's other metrics.

The model starts from the physical relation speed = flow * vehicle length / occupancy and learns two
adjustments: a calibration gain per detector, and a correction factor for cases where the formula
gives an unusual speed, such as when a vehicle straddles two short intervals.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import HOUR, timestamp_lit, utc_day
from loopwise.functions.measures import build_aggregations, merge
from loopwise.functions.traffic import has_speed
from loopwise.models.holdout import Evaluation, evaluate, get_holdout_start
from loopwise.operators.series import READING_KEY, SERIES_KEY
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import saved

# Typical urban speed in m/s, used as a fallback when the training data has no speeds.
_DEFAULT_SPEED = 14.0
# Minimum number of readings with valid formula inputs needed to estimate a detector's daily gain.
_CALIBRATION_ROWS = 10
# Estimates are binned by their log2 ratio to the detector's mean, clamped to plus or minus this value.
_DOUBLINGS = 4
_BANDS_PER_DOUBLING = 8
_STRATUM_KEY = ("band", "balanced", "single")
_MEAN_SPEED_MEASURES = ("measured", "speed_sum")
_MEDIAN_ACCURACY = 100


@dataclass(frozen=True)
class SpeedModel:
    """Speed imputation model with a mean speed and gain per detector and a correction factor per stratum."""

    detectors: Lookup
    network_speed: float
    corrections: DataFrame

    @classmethod
    def fit(cls, readings: DataFrame) -> "SpeedModel":
        """Fit the model on the readings that have a measured speed."""
        labelled = readings.filter(has_speed())
        ratio = F.col("speed") / _physical_speed()
        daily_stats = labelled.groupBy(*SERIES_KEY, utc_day().alias("day")).agg(
            *build_aggregations(_MEAN_SPEED_MEASURES),
            F.when(F.count(ratio) >= _CALIBRATION_ROWS, _median(ratio)).alias("gain")
        )
        # Calibration drifts, so use the latest non-null daily gain.
        latest_gain = F.max_by(
            "gain", F.when(F.col("gain").isNotNull(), F.col("day"))
        ).alias("gain")
        detector_stats = saved(
            daily_stats.groupBy(*SERIES_KEY).agg(
                *merge(_MEAN_SPEED_MEASURES), latest_gain
            )
        )
        detector_count, mean_speed = detector_stats.agg(
            F.count("*"), F.sum("speed_sum") / F.sum("measured")
        ).first()
        detectors = Lookup(detector_stats, at_most=detector_count)
        network_speed = mean_speed or _DEFAULT_SPEED

        strata = _with_estimate(labelled, detectors, network_speed).groupBy(
            *_STRATUM_KEY
        )
        corrections = strata.agg(
            _median(F.col("speed") / F.col("estimate")).alias("correction")
        )
        return cls(detectors, network_speed, saved(corrections))

    def predict(self, readings: DataFrame) -> DataFrame:
        """Add a positive `predicted_speed` and the detector's training `mean_speed`. `speed` is not used."""
        # The corrections are safe to broadcast: there are at most a few hundred strata, regardless of data size.
        estimated = _with_estimate(readings, self.detectors, self.network_speed)
        with_corrections = estimated.join(
            F.broadcast(self.corrections), list(_STRATUM_KEY), "left"
        )
        predicted_speed = F.coalesce(
            F.col("estimate") * F.col("correction"), "mean_speed"
        )
        return with_corrections.select(
            *readings.columns, predicted_speed.alias("predicted_speed"), "mean_speed"
        )


def impute_speeds(
    readings: DataFrame, test_start: datetime | None = None
) -> Evaluation:
    """Fit on the readings before `test_start`, and predict for later readings with a null or measured speed.

    Only intervals in which a vehicle passed are included. The baseline is the detector's mean speed.
    """
    is_training = F.col("reading_time") < timestamp_lit(
        test_start or get_holdout_start(readings)
    )
    with_vehicles = readings.filter(F.col("n_veh_contrib") > 0)
    model = SpeedModel.fit(with_vehicles.filter(is_training))
    predictions = model.predict(
        with_vehicles.filter(~is_training & (F.col("speed").isNull() | has_speed()))
    )
    predictions = predictions.select(
        *READING_KEY,
        F.col("speed").alias("actual_speed"),
        "predicted_speed",
        "mean_speed"
    )
    return evaluate(predictions, "actual_speed", "predicted_speed", "mean_speed")


def _physical_speed() -> Column:
    """Compute speed in m/s as flow * vehicle length / occupancy, or null if any input is invalid."""
    flow = F.col("flow")
    length = F.col("veh_length")
    occupancy = F.col("occupancy")
    has_valid_inputs = (flow > 0) & (length > 0) & (occupancy > 0) & (occupancy <= 100)
    return F.when(
        has_valid_inputs, flow / HOUR.total_seconds() * length / (occupancy / 100)
    )


def _with_estimate(
    readings: DataFrame, detectors: Lookup, network_speed: float
) -> DataFrame:
    """Add the calibrated speed `estimate` and the `_STRATUM_KEY` columns."""
    mean_speed = F.col("mean_speed")
    log_ratio = F.col("doublings")
    clamped_log_ratio = F.when(
        F.abs(log_ratio) > _DOUBLINGS, F.signum(log_ratio) * _DOUBLINGS
    ).otherwise(log_ratio)
    return (
        detectors.onto(readings, "left")
        .withColumn(
            "mean_speed",
            F.coalesce(F.col("speed_sum") / F.col("measured"), F.lit(network_speed)),
        )
        .withColumn(
            "doublings",
            F.log2(_physical_speed() * F.coalesce("gain", F.lit(1.0)) / mean_speed),
        )
        .withColumns(
            {
                "estimate": mean_speed * F.pow(2.0, clamped_log_ratio),
                "band": F.floor(clamped_log_ratio * _BANDS_PER_DOUBLING),
                "balanced": F.col("n_veh_entered").eqNullSafe(F.col("n_veh_contrib")),
                "single": F.col("n_veh_contrib") == 1,
            }
        )
    )


def _median(value: Column) -> Column:
    return F.percentile_approx(value, 0.5, _MEDIAN_ACCURACY)
