"""Shared helpers for the built-in queries: store setup and CTEs for the reference SQL."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loopwise.jobs.readings import create_store
from loopwise.operators.register import get_placements
from loopwise.plans.workspace import new_scratch_dir, scratch_folder
from loopwise.sources.inputs import read_history, read_input
from loopwise.sources.store import Store
from loopwise.sources.xml_folder import export_files


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store under the checkpoint directory."""
    return Store(spark, new_scratch_dir(spark, "store"))


def create_history_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store populated with the historical readings."""
    store = create_empty_store(spark)
    create_store(store, read_history(spark, data_dir))
    return store


@contextmanager
def xml_folder(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary directory with `detector_files` exported as XML files, and delete it on exit."""
    with scratch_folder(spark, "xml") as xml_dir:
        export_files(read_input(spark, data_dir, "detector_files"), xml_dir)
        yield xml_dir


def read_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lane, edge and speed limit of each registered detector."""
    return get_placements(
        read_input(spark, data_dir, "detectors"), read_input(spark, data_dir, "lanes")
    )


def utc_sql(*columns: str) -> str:
    """Build a select list that converts the given columns to naive UTC timestamps, regardless of the session time zone."""
    return f"* REPLACE ({', '.join(f'make_timestamp(epoch_us({name})) AS {name}' for name in columns)})"


_CALENDAR_SQL = """time_bucket(INTERVAL 5 MINUTE, reading_time) AS bucket,
           time_bucket(INTERVAL 1 HOUR, reading_time) AS hour_start, reading_time::DATE AS day"""

READINGS_SQL = f"""readings AS (
    SELECT *, {_CALENDAR_SQL}
    FROM (SELECT {utc_sql("reading_time")} FROM detector_readings))"""

FEED_SQL = f"""feed AS (
    SELECT *, {_CALENDAR_SQL}
    FROM (SELECT {utc_sql("reading_time", "received_at")} FROM reading_feed))"""

SPEED_POINTS_SQL = """points AS (
    SELECT detector_id, reading_time, max(speed) AS speed FROM readings WHERE speed > 0 GROUP BY ALL)"""

ROLLUP_COLUMNS_SQL = """count(*) AS records, avg(flow) AS avg_flow, max(flow) AS max_flow,
       sum(n_veh_entered)::BIGINT AS total_vehicles"""

FLOW_STATS_COLUMNS_SQL = """count(reading_time) AS records, avg(flow) AS avg_flow, max(flow) AS max_flow,
       min(flow) AS min_flow,
       first(reading_time ORDER BY flow DESC, reading_time) FILTER (flow IS NOT NULL) AS peak_time"""

LATEST_TIME_SQL = "(SELECT max(reading_time) FROM readings)"
