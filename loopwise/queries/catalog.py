"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loopwise.queries import (
    gaps,
    interpolation,
    loading,
    models,
    profiles,
    quality,
    ranges,
    roads,
    rollups,
    runs,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    loading,
    runs,
    ranges,
    interpolation,
    gaps,
    rollups,
    upkeep,
    quality,
    profiles,
    roads,
    streams,
    models,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in TOPICS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
