"""Model evaluation on a holdout set made up of the most recent days of data."""

import logging
from datetime import UTC, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import DAY, EPOCH
from loopwise.operators.series import get_latest_time
from loopwise.plans.workspace import saved

log = logging.getLogger(__name__)


class Evaluation(NamedTuple):
    """A model's test predictions, with its mean absolute error and that of a simple baseline."""

    predictions: DataFrame
    tested_rows: int
    model_error: float | None
    baseline_error: float | None


def get_holdout_start(readings: DataFrame, days: int = 3) -> datetime:
    """Return midnight at the start of the table's last `days` UTC dates."""
    last_day = (get_latest_time(readings) or EPOCH).date()
    return datetime.combine(last_day - (days - 1) * DAY, time.min, UTC)


def evaluate(
    predictions: DataFrame, actual_col: str, predicted_col: str, baseline_col: str
) -> Evaluation:
    """Compute and log the mean absolute error of the model and the baseline on rows with a non-null `actual_col`."""
    predictions = saved(predictions)
    mae_aggs = [
        F.avg(F.abs(F.col(column) - F.col(actual_col)))
        for column in (predicted_col, baseline_col)
    ]
    evaluation = Evaluation(
        predictions, *predictions.agg(F.count(actual_col), *mae_aggs).first()
    )
    log.info(
        "%s on %d rows: mean absolute error %s, against %s for the baseline",
        predicted_col,
        *evaluation[1:]
    )
    return evaluation
