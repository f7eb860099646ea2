"""Queries for creating a store and ingesting detector XML files."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from loopwise.jobs.ingest import (
    load_files,
    load_folder,
    load_in_batches,
    reconcile_ledger,
    count_rows_since,
)
from loopwise.jobs.readings import get_chunk_stats
from loopwise.operators.records import find_duplicate_files
from loopwise.queries.common import (
    READINGS_SQL,
    create_empty_store,
    create_history_store,
    xml_folder,
)
from loopwise.sources.inputs import read_input
from loopwise.sources.store import Store
from loopwise.sources.tables import QUARANTINE, READINGS
from loopwise.sources.xml_scan import read_intervals


def create_readings_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store partitioned by day, load the historical readings, and return per-day statistics."""
    return get_chunk_stats(create_history_store(spark, data_dir)).drop("total_vehicles")


STORED_DAYS_SQL = f"""
WITH {READINGS_SQL}
SELECT day, count(*) AS row_count, count(DISTINCT detector_id) AS detector_count,
       min(reading_time) AS first_time, max(reading_time) AS last_time
FROM readings GROUP BY day
"""


def scan_interval_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all well-formed XML files as unvalidated strings, for inspecting raw detector output."""
    return read_intervals(read_input(spark, data_dir, "detector_files"))


def ingest_detector_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a directory of XML files into an empty store, atomically per file, and return the stored readings."""
    store = create_empty_store(spark)
    with xml_folder(spark, data_dir) as xml_dir:
        load_folder(store, xml_dir)
    return store.read(READINGS).drop("day")


def append_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the XML files to the historical readings, and count existing, loaded and total rows per detector."""
    store = create_history_store(spark, data_dir)
    initial_manifest = store.manifest()
    load_files(store, read_input(spark, data_dir, "detector_files"))
    return count_rows_since(store, initial_manifest)


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load after its first batch, restart it twice, and return each file's status and row count."""
    files = read_input(spark, data_dir, "detector_files")
    location = create_empty_store(spark).location
    with closing(
        load_in_batches(Store(spark, location), files, min_groups=2)
    ) as batches:
        next(batches, None)
    for _ in range(2):
        load_files(Store(spark, location), files)
    return reconcile_ledger(Store(spark, location))


def quarantine_bad_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid records, even from partially invalid files, and return the quarantined records with their reasons."""
    store = create_empty_store(spark)
    load_files(store, read_input(spark, data_dir, "detector_files"), salvage=True)
    return store.read(QUARANTINE).select("file_id", "begin_text", "id_text", "reason")


def repeated_file_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates of earlier files, which would reload the same readings with shifted timestamps."""
    return find_duplicate_files(read_input(spark, data_dir, "detector_files"))


DUPLICATE_FILES_SQL = """
SELECT file_id, first_value(file_id) OVER copies AS original_file_id,
       (epoch_us(load_start) - first_value(epoch_us(load_start)) OVER copies) / 1e6 AS shift_seconds
FROM detector_files WHERE xml_text <> ''
WINDOW copies AS (PARTITION BY xml_text ORDER BY load_start, file_id)
QUALIFY file_id <> original_file_id
"""
