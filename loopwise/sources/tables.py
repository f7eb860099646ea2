"""Definitions of the store tables maintained by the batch jobs."""

from collections.abc import Sequence
from dataclasses import replace

from loopwise.functions.measures import ROLLUP, get_summary_schema
from loopwise.schemas import MAX_ID_LENGTH, READING
from loopwise.sources.store import Table
from loopwise.sources.xml_scan import ATTRIBUTES

READINGS = Table(
    "readings",
    READING,
    time="reading_time",
    check=f"reading_time IS NOT NULL AND detector_id IS NOT NULL AND length(detector_id) <= {MAX_ID_LENGTH}",
)
# The same table with lineage columns: the file each row was loaded from, or the feed arrival it was
# merged from. These columns read as null for rows written without them.
TRACED_READINGS = replace(
    READINGS,
    columns={
        **READING,
        "file_id": "bigint",
        "merged": "struct<arrival: struct<received_at: timestamp, arrival_id: bigint>, origin: string>",
    },
)
CLEAN_READINGS = Table(
    "clean_readings",
    {**READING, "copies": "bigint", "versions": "bigint"},
    time="reading_time",
)

LOAD_LEDGER = Table(
    "load_ledger",
    {
        "file_id": "bigint",
        "file_name": "string",
        "status": "string",
        "records": "bigint",
        "invalid_records": "bigint",
        "loaded_rows": "bigint",
    },
    key="file_id",
)
QUARANTINE = Table(
    "quarantine",
    {
        "file_id": "bigint",
        "file_name": "string",
        "load_start": "timestamp",
        **dict.fromkeys(ATTRIBUTES.values(), "string"),
        "reason": "string",
    },
    key="file_id",
)
HOURLY_SKETCHES = Table(
    "hourly_sketches",
    {"hour_start": "timestamp", "records": "bigint", "detectors": "binary"},
    time="hour_start",
    key="hour_start",
)


def summary_table(name: str, measures: Sequence[str], **extra_columns: str) -> Table:
    """Define a table of mergeable aggregates per time bucket and detector."""
    columns = {
        "bucket": "timestamp",
        "detector_id": "string",
        **get_summary_schema(measures),
        **extra_columns,
    }
    return Table(name, columns, time="bucket")


FIVE_MINUTE_ROLLUP = summary_table("rollup_five_minutes", ROLLUP)
# Unlike the other rollups, this one replaces raw readings that are no longer stored.
ARCHIVE = summary_table("archive", ROLLUP)
