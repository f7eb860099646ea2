"""Detection of congestion episodes and congested areas.

A speed is slow if it is below half the lane's limit. A period is congested if most of the speeds
measured in it are slow.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import FIVE_MINUTES, shift_timestamp, utc_day
from loopwise.functions.measures import CONGESTION, build_aggregations, merge
from loopwise.functions.traffic import has_speed, is_congested
from loopwise.operators.profiles import hour_start
from loopwise.operators.rollups import summarise
from loopwise.operators.series import READING_KEY, SERIES_KEY
from loopwise.plans.graph import with_component
from loopwise.plans.skew import Lookup
from loopwise.plans.slices import merge_consecutive_spans
from loopwise.plans.workspace import saved


def join_speeds_to_placements(readings: DataFrame, placements: Lookup) -> DataFrame:
    """Join measured speeds to their lane's edge and speed limit, dropping detectors with no known lane."""
    return placements.onto(readings.filter(has_speed()).select(*READING_KEY, "speed"))


def find_congestion_episodes(
    readings: DataFrame, placements: DataFrame, min_buckets: int = 3
) -> DataFrame:
    """Find each detector's runs of at least `min_buckets` consecutive congested five-minute buckets."""
    congested_buckets = (
        summarise(
            join_speeds_to_placements(readings, Lookup(placements)),
            FIVE_MINUTES,
            CONGESTION,
        )
        .filter(is_congested())
        .withColumns(
            {
                "end": shift_timestamp("bucket", FIVE_MINUTES),
                "buckets": F.lit(1).cast("bigint"),
            }
        )
        .withColumnRenamed("bucket", "start")
    )
    return merge_consecutive_spans(
        congested_buckets,
        SERIES_KEY,
        [utc_day("start")],
        continues=lambda previous: previous["end"] == F.col("start"),
        aggregates=[*merge(CONGESTION), F.sum("buckets").alias("buckets")],
        keep=F.col("buckets") >= min_buckets,
    ).select(
        *SERIES_KEY,
        F.col("start").alias("episode_start"),
        F.col("end").alias("episode_end"),
        "buckets",
        "min_speed",
        (F.col("speed_sum") / F.col("measured")).alias("avg_speed"),
    )


def find_congested_areas(
    readings: DataFrame, placements: DataFrame, road_edges: DataFrame
) -> DataFrame:
    """Group each hour's congested edges into areas: connected components linked by shared junctions.

    An area is identified by its minimum edge id. Junctions are the graph's vertices, so the cost of a
    high-degree junction is linear in its number of edges.
    """
    congested_edges = (
        join_speeds_to_placements(readings, Lookup(placements))
        .groupBy(hour_start(), "edge_id")
        .agg(*build_aggregations(["measured", "slow"]))
        .filter(is_congested())
    )
    graph_edges = congested_edges.join(road_edges, "edge_id").select(
        "hour_start",
        "edge_id",
        F.struct("hour_start", F.col("from_junction").alias("junction")).alias("a"),
        F.struct("hour_start", F.col("to_junction").alias("junction")).alias("b"),
    )
    component_edges = saved(with_component(graph_edges).drop("a", "b"))
    areas = component_edges.groupBy("component").agg(
        F.min("edge_id").alias("area_id"), F.count("*").alias("area_edges")
    )
    return Lookup(saved(areas), ["component"]).onto(component_edges).drop("component")
