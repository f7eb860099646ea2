"""Mergeable aggregates for partial and incremental aggregation.

Each measure is the sum, minimum or maximum of a per-reading value, so the same function both
aggregates readings and merges partial aggregates. Means are stored as a sum and a count and divided
at the end. This allows rolling hours up into days, merging late readings into a stored rollup, and
processing a high-volume series in slices.
"""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loopwise.schemas import Schema


class Measure(NamedTuple):
    """A measure's aggregate function, per-reading SQL expression and SQL type."""

    combine: Callable[[Column | str], Column]
    per_reading: str
    sql_type: str


MEASURES = {
    "records": Measure(F.sum, "1L", "bigint"),
    "flow_count": Measure(F.sum, "IF(flow IS NULL, 0L, 1L)", "bigint"),
    "flow_sum": Measure(F.sum, "flow", "double"),
    "min_flow": Measure(F.min, "flow", "double"),
    "max_flow": Measure(F.max, "flow", "double"),
    # Negate the flow so that the minimum struct is the earliest reading with the highest flow.
    "peak": Measure(
        F.min,
        "IF(flow IS NULL, NULL, struct(-flow AS negated_flow, reading_time AS time))",
        "struct<negated_flow: double, time: timestamp>",
    ),
    "total_vehicles": Measure(F.sum, "BIGINT(n_veh_entered)", "bigint"),
    "vehicles": Measure(F.sum, "coalesce(BIGINT(n_veh_entered), 0L)", "bigint"),
    "measured": Measure(F.sum, "IF(speed IS NULL, 0L, 1L)", "bigint"),
    "slow": Measure(F.sum, "IF(speed < speed_limit / 2, 1L, 0L)", "bigint"),
    "speed_sum": Measure(F.sum, "speed", "double"),
    "min_speed": Measure(F.min, "speed", "double"),
}

MEAN_FLOW = ("flow_count", "flow_sum")
ROLLUP = ("records", *MEAN_FLOW, "min_flow", "max_flow", "total_vehicles")
FLOW_STATS = ("records", *MEAN_FLOW, "min_flow", "max_flow", "peak")
CONGESTION = ("measured", "slow", "speed_sum", "min_speed")


def per_reading(names: Iterable[str]) -> list[Column]:
    """Return columns that convert each reading into a single-row partial aggregate."""
    return [F.expr(MEASURES[name].per_reading).alias(name) for name in names]


def build_aggregations(names: Iterable[str]) -> list[Column]:
    """Return expressions that aggregate raw readings into the given measures."""
    return [
        MEASURES[name].combine(F.expr(MEASURES[name].per_reading)).alias(name)
        for name in names
    ]


def merge(names: Iterable[str]) -> list[Column]:
    """Return expressions that merge partial aggregates of the given measures."""
    return [MEASURES[name].combine(name).alias(name) for name in names]


def get_summary_schema(names: Iterable[str]) -> Schema:
    """Return the schema for storing the given measures."""
    return {name: MEASURES[name].sql_type for name in names}


def avg_flow() -> Column:
    """Compute the mean flow from its sum and count, or null if there are no flow values."""
    return F.try_divide("flow_sum", "flow_count").alias("avg_flow")


def flow_stats_columns() -> list[Column | str]:
    """Return the output columns for a `FLOW_STATS` aggregate."""
    return [
        "records",
        avg_flow(),
        "max_flow",
        "min_flow",
        F.col("peak.time").alias("peak_time"),
    ]
