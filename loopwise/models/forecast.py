"""One-hour-ahead forecasts of each detector's mean flow.

Three base forecasts are computed for every hour: the previous hour's flow, that flow scaled by the
detector's daily profile, and the detector's typical flow at this hour. A single linear regression
over all detectors learns the weights used to blend them.
"""

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    HOUR,
    hour_of_day,
    timestamp_lit,
    is_weekend,
    shift_timestamp,
)
from loopwise.models.holdout import Evaluation, evaluate, get_holdout_start
from loopwise.operators.rollups import compute_mean_flows
from loopwise.operators.series import SERIES_KEY
from loopwise.plans.workspace import saved

_FORECAST_COLUMNS = ("previous_flow", "carried_flow", "habitual_flow")
_TIME_OF_WEEK = ("weekend", "hour")
# Weight of the prior (the network-wide daily profile), in days of detector history.
_PRIOR_DAYS = 0.25
# Added to flows before division to keep ratios stable in low-traffic hours.
_DAMPING_FLOW = 20.0


def forecast_flows(
    readings: DataFrame, test_start: datetime | None = None
) -> Evaluation:
    """Fit on the hours before `test_start`, and forecast each later hour that follows an observed one.

    The baseline is the previous hour's flow.
    """
    is_training = shift_timestamp("bucket", HOUR) <= timestamp_lit(
        test_start or get_holdout_start(readings)
    )
    hourly_flows = compute_mean_flows(readings, HOUR).withColumns(
        {
            "weekend": is_weekend("bucket"),
            "hour": hour_of_day("bucket"),
            "seen": F.when(is_training, F.greatest("flow", F.lit(0.0))),
        }
    )
    examples = saved(_with_simple_forecasts(saved(hourly_flows)))
    weights = _fit_forecast_weights(examples.filter(is_training))
    blended_forecast = sum(
        weight * F.col(name)
        for name, weight in zip(_FORECAST_COLUMNS, weights, strict=True)
    )
    predictions = examples.filter(~is_training).select(
        *SERIES_KEY,
        F.col("bucket").alias("hour_start"),
        F.col("flow").alias("actual_flow"),
        "previous_flow",
        F.greatest(blended_forecast, F.lit(0.0)).alias("predicted_flow"),
    )
    return evaluate(predictions, "actual_flow", "predicted_flow", "previous_flow")


def _with_simple_forecasts(hourly_flows: DataFrame) -> DataFrame:
    """Add `_FORECAST_COLUMNS`, derived from the training flows (`seen`) and the previous hour's flow.

    Window partitions hold one row per hour, so their size depends on the time range, not the traffic volume.
    """
    network_means = hourly_flows.groupBy(*_TIME_OF_WEEK).agg(
        F.avg("seen").alias("network_flow")
    )
    network_flow = F.coalesce(
        "network_flow",
        F.avg("network_flow").over(Window.partitionBy("hour")),
        F.lit(0.0),
    )
    # Safe to broadcast: at most 48 rows (24 hours each for weekdays and weekends).
    network_profile = F.broadcast(
        network_means.select(
            *_TIME_OF_WEEK, (network_flow + _DAMPING_FLOW).alias("curve")
        )
    )

    detector_window = Window.partitionBy(*SERIES_KEY)
    flow_sum, day_count = _leave_one_out_sum_and_count(
        F.col("seen"), Window.partitionBy(*SERIES_KEY, *_TIME_OF_WEEK)
    )
    level = F.coalesce(
        F.try_divide(
            *_leave_one_out_sum_and_count(
                F.col("seen") / F.col("curve"), detector_window
            )
        ),
        F.lit(1.0),
    )
    expected_flow = (flow_sum + _PRIOR_DAYS * F.col("level") * F.col("curve")) / (
        day_count + _PRIOR_DAYS
    )
    history_weight = F.col("trust")
    return (
        hourly_flows.join(network_profile, list(_TIME_OF_WEEK))
        .withColumn("level", level)
        .withColumns({"usual": expected_flow, "trust": day_count / (day_count + 1)})
        .withColumn(
            "before",
            F.lag(F.struct("bucket", "flow", "usual")).over(
                detector_window.orderBy("bucket")
            ),
        )
        .filter(shift_timestamp("before.bucket", HOUR) == F.col("bucket"))
        .withColumn("previous_flow", F.col("before.flow"))
        .withColumn(
            "growth",
            (F.col("usual") + _DAMPING_FLOW) / (F.col("before.usual") + _DAMPING_FLOW),
        )
        .withColumn("carried_flow", F.col("previous_flow") * F.col("growth"))
        .withColumn(
            "habitual_flow",
            history_weight * F.col("usual")
            + (1 - history_weight) * F.col("carried_flow"),
        )
        .select(*SERIES_KEY, "bucket", "flow", *_FORECAST_COLUMNS)
    )


def _leave_one_out_sum_and_count(
    value: Column, window: WindowSpec
) -> tuple[Column, Column]:
    """Sum and count without the current row, as target leakage would make the regression overweight history."""
    others_sum = F.zeroifnull(F.sum(value).over(window)) - F.zeroifnull(value)
    return others_sum, F.count(value).over(window) - value.isNotNull().cast("int")


def _fit_forecast_weights(examples: DataFrame) -> list[float]:
    """Fit the weights of `_FORECAST_COLUMNS`, downweighting busy hours because variance grows with the count."""
    examples = examples.filter(F.col("flow") > 0)
    if examples.isEmpty():
        return [1.0, 0.0, 0.0]
    weighted_examples = examples.withColumn(
        "weight", 1 / (F.abs("habitual_flow") + _DAMPING_FLOW)
    )
    regression = LinearRegression(
        labelCol="flow", weightCol="weight", fitIntercept=False, solver="normal"
    )
    assembler = VectorAssembler(inputCols=list(_FORECAST_COLUMNS), outputCol="features")
    return (
        regression.fit(assembler.transform(weighted_examples))
        .coefficients.toArray()
        .tolist()
    )
