"""Fixed schemas of the input tables, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MAX_ID_LENGTH = 50
# Sentinel that detectors report as the speed and vehicle length of an interval with no vehicles.
NO_VEHICLE = -1

METRICS: Schema = {
    "n_veh_contrib": "int",
    "flow": "double",
    "occupancy": "double",
    "speed": "double",
    "veh_length": "double",
    "n_veh_entered": "int",
}
READING: Schema = {"reading_time": "timestamp", "detector_id": "string", **METRICS}
ARRIVAL: Schema = {"arrival_id": "bigint", "received_at": "timestamp", **READING}

INPUT_TABLES: Mapping[str, Schema] = {
    "detector_readings": READING,
    "reading_feed": ARRIVAL,
    "detector_files": {
        "file_id": "bigint",
        "file_name": "string",
        "load_start": "timestamp",
        "xml_text": "string",
    },
    "speed_probes": {
        "probe_id": "bigint",
        "detector_id": "string",
        "target_time": "timestamp",
    },
    "range_requests": {
        "request_id": "bigint",
        "detector_id": "string",
        "range_start": "timestamp",
        "range_end": "timestamp",
    },
    "detectors": {
        "detector_id": "string",
        "lane_id": "string",
        "lane_pos": "double",
        "period_seconds": "double",
    },
    "lanes": {
        "lane_id": "string",
        "edge_id": "string",
        "lane_index": "int",
        "speed_limit": "double",
        "lane_length": "double",
        "shape": "string",
    },
    "road_edges": {
        "edge_id": "string",
        "from_junction": "string",
        "to_junction": "string",
        "road_priority": "int",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string that Spark readers accept."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())
