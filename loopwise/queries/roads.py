"""Road network queries: edges, sections between detectors, and congestion."""

from pyspark.sql import DataFrame, SparkSession

from loopwise.operators.congestion import find_congested_areas, find_congestion_episodes
from loopwise.operators.ranges import select_trailing_window
from loopwise.operators.register import build_sections
from loopwise.operators.roads import (
    impute_edge_speeds,
    compute_edge_flows,
    compute_section_balance,
    estimate_travel_lags,
    find_undercounts,
)
from loopwise.queries.common import LATEST_TIME_SQL, READINGS_SQL, read_placements
from loopwise.sources.inputs import read_history, read_input

_READINGS_WITH_PLACEMENTS_SQL = """placed AS (
    SELECT *, speed < speed_limit / 2 AS slow
    FROM readings JOIN detectors USING (detector_id) JOIN lanes USING (lane_id))"""
_SECTIONS_SQL = """sections AS (
    SELECT detector_id AS upstream_id, lead(detector_id) OVER lane AS downstream_id,
           lead(lane_pos) OVER lane - lane_pos AS length
    FROM detectors WINDOW lane AS (PARTITION BY lane_id ORDER BY lane_pos, detector_id))"""


def road_edge_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly flow and mean speed per road edge, aggregated across its lanes."""
    return compute_edge_flows(
        read_history(spark, data_dir), read_placements(spark, data_dir)
    )


EDGE_FLOWS_SQL = f"""
WITH {READINGS_SQL}, {_READINGS_WITH_PLACEMENTS_SQL},
used AS (FROM placed WHERE flow IS NOT NULL),
by_detector AS (SELECT edge_id, hour_start, lane_id, detector_id, avg(flow) AS flow FROM used GROUP BY ALL),
by_lane AS (
    SELECT edge_id, hour_start, lane_id, count(*) AS detectors, avg(flow) AS flow FROM by_detector GROUP BY ALL),
speeds AS (
    SELECT edge_id, hour_start, sum(n_veh_contrib * speed) / sum(n_veh_contrib) AS mean_speed
    FROM used WHERE n_veh_contrib > 0 AND speed > 0 GROUP BY ALL)
SELECT edge_id, hour_start, count(*) AS lane_count, sum(detectors)::BIGINT AS detector_count, sum(flow) AS edge_flow,
       mean_speed
FROM by_lane LEFT JOIN speeds USING (edge_id, hour_start) GROUP BY ALL
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of at least 15 minutes in which most speeds at a detector were below half the speed limit."""
    return find_congestion_episodes(
        read_history(spark, data_dir), read_placements(spark, data_dir)
    )


CONGESTION_EPISODES_SQL = f"""
WITH {READINGS_SQL}, {_READINGS_WITH_PLACEMENTS_SQL},
congested AS (
    SELECT detector_id, bucket,
           bucket - INTERVAL 5 MINUTE * row_number() OVER (PARTITION BY detector_id ORDER BY bucket) AS episode
    FROM placed WHERE speed > 0 GROUP BY detector_id, bucket HAVING avg(slow::INT) > 0.5)
SELECT detector_id, min(bucket) AS episode_start, max(bucket) + INTERVAL 5 MINUTE AS episode_end,
       count(DISTINCT bucket) AS buckets, min(speed) AS min_speed, avg(speed) AS avg_speed
FROM congested JOIN readings USING (detector_id, bucket) WHERE speed > 0
GROUP BY detector_id, episode HAVING buckets >= 3
"""


def lane_section_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute vehicle inflow, outflow and travel time for each section between two detectors."""
    return compute_section_balance(
        read_history(spark, data_dir),
        build_sections(read_input(spark, data_dir, "detectors")),
    )


SECTION_BALANCE_SQL = f"""
WITH {READINGS_SQL}, {_SECTIONS_SQL},
buckets AS (
    SELECT detector_id, bucket, coalesce(sum(n_veh_entered), 0)::BIGINT AS vehicles,
           avg(speed) FILTER (speed > 0) AS speed
    FROM readings GROUP BY ALL)
SELECT upstream_id, downstream_id, u.bucket, u.vehicles AS vehicles_in, d.vehicles AS vehicles_out,
       u.vehicles - d.vehicles AS imbalance, length / ((u.speed + d.speed) / 2) AS travel_seconds
FROM sections
JOIN buckets u ON u.detector_id = upstream_id
JOIN buckets d ON d.detector_id = downstream_id AND d.bucket = u.bucket
"""


def undercounting_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a detector's vehicle count was below 80% of an adjacent detector's on the same lane."""
    return find_undercounts(
        read_history(spark, data_dir),
        build_sections(read_input(spark, data_dir, "detectors")),
    )


UNDERCOUNTS_SQL = f"""
WITH {READINGS_SQL}, {_SECTIONS_SQL},
instants AS (SELECT detector_id, bucket, reading_time, max(n_veh_entered) AS vehicles FROM readings GROUP BY ALL),
buckets AS (SELECT detector_id, bucket, coalesce(sum(vehicles), 0) AS vehicles FROM instants GROUP BY ALL),
days AS (
    SELECT upstream_id, downstream_id, u.bucket::DATE AS day, sum(u.vehicles)::BIGINT AS entering,
           sum(d.vehicles)::BIGINT AS leaving
    FROM sections
    JOIN buckets u ON u.detector_id = upstream_id
    JOIN buckets d ON d.detector_id = downstream_id AND d.bucket = u.bucket
    GROUP BY ALL),
ends (detector_id, neighbour_id, day, vehicles, neighbour_vehicles) AS (
    FROM days UNION ALL SELECT downstream_id, upstream_id, day, leaving, entering FROM days)
SELECT *, vehicles / neighbour_vehicles AS share FROM ends WHERE neighbour_vehicles >= 100 AND share < 0.8
"""


def section_travel_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each section's travel lag (up to two minutes) and implied speed by cross-correlating vehicle counts."""
    return estimate_travel_lags(
        read_history(spark, data_dir),
        build_sections(read_input(spark, data_dir, "detectors")),
    )


TRAVEL_LAGS_SQL = f"""
WITH {READINGS_SQL}, {_SECTIONS_SQL},
counts AS (
    SELECT detector_id, epoch(date_trunc('second', reading_time))::BIGINT AS at_second, sum(n_veh_entered) AS vehicles
    FROM readings WHERE n_veh_entered > 0 GROUP BY ALL),
departures AS (
    SELECT *, unnest(generate_series(0, 120)) AS delay FROM sections JOIN counts ON detector_id = upstream_id)
SELECT upstream_id, downstream_id, delay::INT AS lag_seconds, sum(u.vehicles * d.vehicles)::BIGINT AS score,
       length / nullif(delay, 0) AS implied_speed
FROM departures u JOIN counts d ON d.detector_id = downstream_id AND d.at_second = u.at_second + delay
GROUP BY upstream_id, downstream_id, length, delay
QUALIFY row_number() OVER (PARTITION BY upstream_id ORDER BY score DESC, delay) = 1
"""


def congested_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hour's congested road edges into connected components via shared junctions."""
    road_edges = read_input(spark, data_dir, "road_edges")
    return find_congested_areas(
        read_history(spark, data_dir), read_placements(spark, data_dir), road_edges
    )


CONGESTED_AREAS_SQL = f"""
WITH RECURSIVE {READINGS_SQL}, {_READINGS_WITH_PLACEMENTS_SQL},
congested AS (SELECT hour_start, edge_id FROM placed WHERE speed > 0 GROUP BY ALL HAVING avg(slow::INT) > 0.5),
ends AS MATERIALIZED (
    SELECT hour_start, edge_id, unnest([from_junction, to_junction]) AS junction
    FROM congested JOIN road_edges USING (edge_id)),
linked AS (
    SELECT hour_start, edge_id, edge_id AS other FROM ends
    UNION
    SELECT l.hour_start, l.edge_id, b.edge_id
    FROM linked l
    JOIN ends a ON a.hour_start = l.hour_start AND a.edge_id = l.other
    JOIN ends b ON b.hour_start = l.hour_start AND b.junction = a.junction)
SELECT hour_start, edge_id, min(other) AS area_id, count(*) AS area_edges FROM linked GROUP BY ALL
"""


def nearest_metered_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each road edge's speed from the nearest metered edge downstream, averaged over the last four hours."""
    recent_readings = select_trailing_window(read_history(spark, data_dir))
    return impute_edge_speeds(
        recent_readings,
        read_placements(spark, data_dir),
        read_input(spark, data_dir, "road_edges"),
    )


IMPUTED_EDGE_SPEEDS_SQL = f"""
WITH RECURSIVE {READINGS_SQL}, {_READINGS_WITH_PLACEMENTS_SQL},
metered AS (
    SELECT edge_id, avg(speed) AS speed FROM placed SEMI JOIN road_edges USING (edge_id)
    WHERE speed > 0 AND reading_time >= {LATEST_TIME_SQL} - INTERVAL 4 HOUR GROUP BY edge_id),
reached (edge_id, source_edge_id, hops) USING KEY (edge_id) AS (
    SELECT edge_id, edge_id, 0 FROM metered
    UNION ALL
    SELECT upstream.edge_id, min(r.source_edge_id), min(r.hops) + 1
    FROM reached r
    JOIN road_edges e ON e.edge_id = r.edge_id
    JOIN road_edges upstream ON upstream.to_junction = e.from_junction
    WHERE upstream.edge_id NOT IN (SELECT edge_id FROM recurring.reached)
    GROUP BY upstream.edge_id)
SELECT e.edge_id, source_edge_id, hops, speed
FROM road_edges e LEFT JOIN reached USING (edge_id) LEFT JOIN metered m ON m.edge_id = source_edge_id
"""
