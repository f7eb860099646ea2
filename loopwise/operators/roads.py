"""Road-level metrics from detector readings: edge flows, sections between detectors, and speed imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import FIVE_MINUTES, floor_to, utc_day
from loopwise.functions.measures import build_aggregations
from loopwise.functions.traffic import has_speed
from loopwise.operators.profiles import hour_start
from loopwise.operators.register import explode_section_ends
from loopwise.operators.rollups import downsample
from loopwise.operators.series import READING_KEY, SERIES_KEY
from loopwise.plans.graph import find_nearest_targets
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import saved


def compute_edge_flows(readings: DataFrame, placements: DataFrame) -> DataFrame:
    """Compute hourly flow and speed per road edge.

    Detectors on the same lane count the same vehicles, so flows are averaged per lane, then summed across lanes.
    """
    vehicles = F.when(
        (F.col("n_veh_contrib") > 0) & has_speed(), F.col("n_veh_contrib")
    )
    by_detector = (
        readings.filter(F.col("flow").isNotNull())
        .groupBy(*SERIES_KEY, hour_start())
        .agg(
            F.avg("flow").alias("flow"),
            F.sum(vehicles).alias("vehicles"),
            F.sum(vehicles * F.col("speed")).alias("speed_sum"),
        )
    )
    by_lane = (
        by_detector.join(placements, list(SERIES_KEY))
        .groupBy("edge_id", "lane_id", "hour_start")
        .agg(
            F.count("*").alias("detectors"),
            F.avg("flow").alias("flow"),
            F.sum("vehicles").alias("vehicles"),
            F.sum("speed_sum").alias("speed_sum"),
        )
    )
    return by_lane.groupBy("edge_id", "hour_start").agg(
        F.count("*").alias("lane_count"),
        F.sum("detectors").alias("detector_count"),
        F.sum("flow").alias("edge_flow"),
        (F.sum("speed_sum") / F.sum("vehicles")).alias("mean_speed"),
    )


def compute_section_balance(readings: DataFrame, sections: DataFrame) -> DataFrame:
    """Compute vehicles in and out and travel time per section and five-minute bucket where both ends reported."""
    speed = F.avg(F.when(has_speed(), F.col("speed"))).alias("speed")
    buckets = downsample(
        readings, FIVE_MINUTES, [*build_aggregations(["vehicles"]), speed]
    )
    is_upstream = F.col("is_upstream")
    vehicles = F.col("vehicles")
    vehicles_in = F.sum(F.when(is_upstream, vehicles))
    vehicles_out = F.sum(F.when(~is_upstream, vehicles))
    return (
        buckets.join(explode_section_ends(sections), list(SERIES_KEY))
        .groupBy("upstream_id", "downstream_id", "bucket")
        .agg(
            vehicles_in.alias("vehicles_in"),
            vehicles_out.alias("vehicles_out"),
            (vehicles_in - vehicles_out).alias("imbalance"),
            F.when(F.count("speed") == 2, F.max("length") / F.avg("speed")).alias(
                "travel_seconds"
            ),
        )
        .filter(F.col("imbalance").isNotNull())
    )


def find_undercounts(
    readings: DataFrame,
    sections: DataFrame,
    max_share: float = 0.8,
    min_vehicles: int = 100,
) -> DataFrame:
    """Find the days on which one end of a section counted less than `max_share` of the other end's vehicles.

    The higher count must be at least `min_vehicles` to rule out random variation. Readings are deduplicated
    to the maximum count per timestamp, so duplicate rows cannot make a neighbour appear to undercount.
    """
    deduplicated = readings.groupBy(*READING_KEY).agg(
        *[F.max(name).alias(name) for name in ("n_veh_entered", "speed")]
    )
    endpoint_totals = [
        F.struct(F.sum(count_col).alias("vehicles"), F.col(id_col).alias("id"))
        for count_col, id_col in (
            ("vehicles_in", "upstream_id"),
            ("vehicles_out", "downstream_id"),
        )
    ]
    return (
        compute_section_balance(deduplicated, sections)
        .groupBy("upstream_id", "downstream_id", utc_day("bucket").alias("day"))
        .agg(
            F.least(*endpoint_totals).alias("fewer"),
            F.greatest(*endpoint_totals).alias("more"),
        )
        .select(
            F.col("fewer.id").alias("detector_id"),
            F.col("more.id").alias("neighbour_id"),
            "day",
            "fewer.vehicles",
            F.col("more.vehicles").alias("neighbour_vehicles"),
            F.try_divide("fewer.vehicles", "more.vehicles").alias("share"),
        )
        .filter(
            (F.col("neighbour_vehicles") >= min_vehicles) & (F.col("share") < max_share)
        )
    )


def estimate_travel_lags(
    readings: DataFrame, sections: DataFrame, max_lag: int = 120
) -> DataFrame:
    """Estimate the lag in seconds that best aligns each section's downstream and upstream counts.

    The `score` of a lag is the cross-correlation of the vehicle counts per second. The range join is
    binned into time blocks the size of the search window, so the cost is linear in the number of readings.
    """
    counts = (
        readings.filter(F.col("n_veh_entered") > 0)
        .groupBy(*SERIES_KEY, F.unix_seconds("reading_time").alias("second"))
        .agg(F.sum("n_veh_entered").alias("vehicles"))
    )
    sections = saved(sections)
    endpoint_lookup = Lookup(
        explode_section_ends(sections).select(*SERIES_KEY, "upstream_id", "is_upstream")
    )
    endpoint_counts = saved(
        endpoint_lookup.onto(counts, skewed_like=readings).drop(*SERIES_KEY)
    )
    second = F.col("second")
    block = floor_to(F.col("second"), max_lag + 1)
    departures = endpoint_counts.filter("is_upstream").select(
        "upstream_id",
        block.alias("block"),
        second.alias("left_at"),
        F.col("vehicles").alias("left"),
    )
    arrivals = endpoint_counts.filter(~F.col("is_upstream")).select(
        "upstream_id",
        F.explode(F.array(block, block - max_lag - 1)).alias("block"),
        "second",
        "vehicles",
    )
    lag = (second - F.col("left_at")).cast("int")
    return (
        departures.join(arrivals, ["block", "upstream_id"])
        .filter(lag.between(0, max_lag))
        .groupBy("upstream_id", lag.alias("lag_seconds"))
        .agg(F.sum(F.col("left") * F.col("vehicles")).alias("score"))
        .groupBy("upstream_id")
        .agg(
            F.max(F.struct("score", -F.col("lag_seconds"), "lag_seconds")).alias("best")
        )
        .join(sections, "upstream_id")
        .select(
            "upstream_id",
            "downstream_id",
            "best.lag_seconds",
            "best.score",
            F.try_divide("length", "best.lag_seconds").alias("implied_speed"),
        )
    )


def impute_edge_speeds(
    readings: DataFrame, placements: DataFrame, road_edges: DataFrame
) -> DataFrame:
    """Impute each road edge's speed as the mean speed of the nearest downstream edge with measurements.

    A measured edge is its own source, at 0 `hops`. An edge that cannot reach a measured edge gets nulls.
    """
    measured_edges = (
        readings.filter(has_speed())
        .groupBy(*SERIES_KEY)
        .agg(*build_aggregations(["measured", "speed_sum"]))
        .join(placements, list(SERIES_KEY))
        .groupBy("edge_id")
        .agg(
            F.struct(
                "edge_id", (F.sum("speed_sum") / F.sum("measured")).alias("speed")
            ).alias("own")
        )
    )
    edges = saved(road_edges.join(measured_edges, "edge_id", "left"))
    measurement = F.col("own")
    nearest_targets = find_nearest_targets(
        road_edges.select(
            F.col("from_junction").alias("a"), F.col("to_junction").alias("b")
        ),
        edges.filter(measurement.isNotNull()).select(
            F.col("from_junction").alias("node"), measurement.alias("target")
        ),
    )
    source = F.coalesce(measurement, "target")
    return (
        Lookup(nearest_targets, ["node"])
        .onto(edges.withColumnRenamed("to_junction", "node"), "left")
        .select(
            "edge_id",
            source["edge_id"].alias("source_edge_id"),
            F.when(measurement.isNotNull(), 0)
            .otherwise(F.col("hops") + 1)
            .alias("hops"),
            source["speed"].alias("speed"),
        )
    )
