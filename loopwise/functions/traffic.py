"""Traffic domain rules shared across analyses."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

GAP_THRESHOLD = timedelta(seconds=10)


def has_speed() -> Column:
    """Return whether a reading has a measured speed rather than null, the default 0 or the no-vehicle sentinel."""
    return F.col("speed") > 0


def gap_threshold_seconds() -> Column:
    """Return the maximum seconds allowed between readings: the greater of `period_seconds` and `GAP_THRESHOLD`."""
    return F.greatest(F.col("period_seconds"), F.lit(GAP_THRESHOLD.total_seconds()))


def is_congested() -> Column:
    """Return whether more than half of the `measured` speeds in a period were `slow`."""
    return F.col("slow") * 2 > F.col("measured")
