"""Helpers for building small test tables. Times are given as seconds after `START`."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loopwise.schemas import INPUT_TABLES, READING, Schema

START = datetime(2024, 1, 1, tzinfo=UTC)
HOUR = 3_600
DAY = 24 * HOUR

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def reading(detector_id: str | None, seconds: float, **metrics: float | None) -> dict:
    """Build a reading row. Omitted metrics become null in the table."""
    return {"detector_id": detector_id, "reading_time": at(seconds), **metrics}


def make_arrival(arrival_id: int, received_seconds: float, row: dict) -> dict:
    """Build a feed record by adding arrival metadata to a reading."""
    return {"arrival_id": arrival_id, "received_at": at(received_seconds), **row}


def make_arrow_table(rows: Iterable[dict | Sequence], schema: Schema) -> pa.Table:
    """Build an Arrow table from dicts keyed by column name or sequences in column order."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def table(
    spark: SparkSession, rows: Iterable[dict | Sequence], schema: Schema = READING
) -> DataFrame:
    """Create a DataFrame from the given rows."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def write_tables(folder: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    return [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison."""
    return Counter(collect_tuples(df, *columns))
