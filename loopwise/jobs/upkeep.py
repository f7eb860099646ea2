"""Compaction, retention and archiving of the readings table.

Each policy takes `now` as an argument and applies to a chunk only once the entire chunk is past the age threshold.
"""

import logging
import math
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import AbstractContextManager
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    FIVE_MINUTES,
    WEEK,
    to_utc_date,
    expand_bucket_dates,
    utc_day,
)
from loopwise.functions.measures import ROLLUP, avg_flow, merge, per_reading
from loopwise.jobs.summaries import drop_readings, refresh_grains, refresh_rollup
from loopwise.operators.rollups import coarsen, summarise
from loopwise.session import STEP_BYTES, get_default_task_count, using_settings
from loopwise.sources.store import Chunk, Store
from loopwise.sources.tables import ARCHIVE, READINGS, TRACED_READINGS

log = logging.getLogger(__name__)

COMPACTION_AGE = WEEK
ARCHIVE_AGE = WEEK
RETENTION = 2 * WEEK
# On-disk bytes sorted per task; the in-memory size is about ten times larger.
_BYTES_PER_TASK = 2**25


class RowCountMismatchError(RuntimeError):
    """Raised when a rewrite's input and output row counts differ. Nothing is committed."""


class CompactedDay(NamedTuple):
    """File counts and sizes for one day, before and after compaction."""

    day: date
    files_before: int
    files_after: int
    bytes_before: int
    bytes_after: int


class _DaySize(NamedTuple):
    day: date
    rows: int
    files: int
    bytes: int


def run_maintenance(
    store: Store,
    now: datetime,
    age: timedelta = COMPACTION_AGE,
    keep: timedelta = RETENTION,
) -> None:
    """Run periodic maintenance: refresh all rollups, drop expired chunks and compact the remaining old ones.

    The job is idempotent and safe to rerun after an interruption at any point.
    """
    refresh_rollup(store)
    refresh_grains(store)
    drop_older_than(store, now, keep)
    compact_older_than(store, now, age)


def find_days_older_than(store: Store, now: datetime, age: timedelta) -> list[date]:
    """Return the start dates of the stored chunks that ended at or before `now - age`."""
    cutoff = to_utc_date(now - age) - store.manifest().chunk_width(READINGS)
    return [day for day in store.days(READINGS) if day <= cutoff]


def find_uncompacted_days(store: Store) -> list[date]:
    """Return the days that have multiple chunks or an uncompacted chunk."""
    chunks = store.manifest().chunks_of(READINGS)
    chunks_per_day = Counter(chunk.day for chunk in chunks)
    return sorted(
        {
            chunk.day
            for chunk in chunks
            if chunks_per_day[chunk.day] > 1 or not chunk.compacted
        }
    )


def compact(
    store: Store, days: Collection[date] | None = None, days_per_step: int = 31
) -> list[CompactedDay]:
    """Rewrite days with high compression, clustered by detector and newest first. Compacted days are skipped.

    Each batch is validated and committed separately, so a restarted job resumes where it stopped. A
    batch has fewer than `days_per_step` days if their size would exceed the session's `STEP_BYTES`.
    """
    pending_days = [
        day for day in find_uncompacted_days(store) if days is None or day in days
    ]
    sizes = _get_day_sizes(store, store.manifest().chunks_of(READINGS, pending_days))
    compacted_days = []
    for sizes_before in _batch_days(sizes, days_per_step, STEP_BYTES.of(store.spark)):
        with store.change() as change, _scale_shuffle_partitions(store, sizes_before):
            batch_days = [size.day for size in sizes_before]
            change.compact(
                TRACED_READINGS, change.draft.chunks_of(READINGS, batch_days)
            )
            sizes_after = _get_day_sizes(store, change.written)
            if [(size.day, size.rows) for size in sizes_before] != [
                (size.day, size.rows) for size in sizes_after
            ]:
                raise RowCountMismatchError(
                    f"compacting from {sizes_before[0].day} would change the number of rows"
                )
        compacted_days += [
            CompactedDay(old.day, old.files, new.files, old.bytes, new.bytes)
            for old, new in zip(sizes_before, sizes_after, strict=True)
        ]
    log.info("compacted %d days", len(compacted_days))
    return compacted_days


def compact_older_than(
    store: Store, now: datetime, age: timedelta = COMPACTION_AGE
) -> list[CompactedDay]:
    """Compact the days older than `age`, leaving all other files untouched."""
    return compact(store, find_days_older_than(store, now, age))


def rechunk(store: Store, chunk_days: int) -> None:
    """Change the chunk width of the readings table and repartition its existing rows. Weeks start on Monday.

    The rewrite is atomic, so the store never has mixed chunk widths. Rerun it if interrupted.
    """
    sizes_before = _get_day_sizes(store, store.manifest().chunks_of(READINGS))
    with store.change() as change, _scale_shuffle_partitions(store, sizes_before):
        change.rechunk(TRACED_READINGS, chunk_days)
        if store.read_chunks(READINGS, change.draft.chunks_of(READINGS)).count() != sum(
            size.rows for size in sizes_before
        ):
            raise RowCountMismatchError(
                "changing the chunk width would change the number of rows"
            )


def drop_older_than(
    store: Store, now: datetime, keep: timedelta = RETENTION
) -> list[date]:
    """Drop expired days from the readings table and return them. Stored summaries still include their rows."""
    with store.change() as change:
        expired_days = find_days_older_than(store, now, keep)
        drop_readings(change, expired_days)
    log.info("dropped %d days", len(expired_days))
    return expired_days


def archive_older_than(
    store: Store, now: datetime, age: timedelta = ARCHIVE_AGE
) -> list[date]:
    """Atomically replace readings older than `age` with five-minute summaries and return the archived days.

    Late-arriving readings for an archived day are merged into its summaries on the next run.
    """
    with store.change() as change:
        chunk_starts = find_days_older_than(store, now, age)
        if days := expand_bucket_dates(
            chunk_starts, change.draft.chunk_width(READINGS)
        ):
            summaries = summarise(store.read(READINGS, chunk_starts))
            if change.draft.chunks_of(ARCHIVE, days):
                summaries = coarsen(
                    summaries.unionByName(store.read(ARCHIVE, days).drop("day")),
                    FIVE_MINUTES,
                )
            change.replace(ARCHIVE, summaries, days)
            drop_readings(change, chunk_starts)
    log.info("archived %d days", len(chunk_starts))
    return chunk_starts


def compute_daily_totals(store: Store) -> DataFrame:
    """Aggregate flow and vehicles per detector and day across the raw and archive tiers.

    The results exactly match those over the original readings. `tier` is 'raw' or 'rollup', or 'mixed'
    when an archived day has late-arriving readings that have not been archived yet.
    """
    manifest = store.manifest()
    raw, archived = (
        store.read_chunks(table, manifest.chunks_of(table))
        for table in (READINGS, ARCHIVE)
    )
    is_raw = F.col("bucket").isNull()
    return (
        raw.select("detector_id", utc_day().alias("day"), *per_reading(ROLLUP))
        .unionByName(archived, allowMissingColumns=True)
        .groupBy("detector_id", "day")
        .agg(
            F.when(F.every(is_raw), "raw")
            .when(F.some(is_raw), "mixed")
            .otherwise("rollup")
            .alias("tier"),
            F.count("*").alias("stored_rows"),
            *merge(ROLLUP),
        )
        .select(
            "detector_id",
            "day",
            "tier",
            "stored_rows",
            "records",
            avg_flow(),
            "max_flow",
            "total_vehicles",
        )
    )


def _batch_days(
    sizes: Sequence[_DaySize], max_days: int, max_bytes: int
) -> Iterator[list[_DaySize]]:
    batch: list[_DaySize] = []
    for size in sizes:
        if batch and (
            len(batch) == max_days
            or sum(day.bytes for day in batch) + size.bytes > max_bytes
        ):
            yield batch
            batch = []
        batch.append(size)
    if batch:
        yield batch


def _scale_shuffle_partitions(
    store: Store, sizes: Sequence[_DaySize]
) -> AbstractContextManager:
    """Temporarily scale the shuffle partition count to the input size. Spark still coalesces small partitions."""
    num_partitions = max(
        get_default_task_count(store.spark),
        math.ceil(sum(size.bytes for size in sizes) / _BYTES_PER_TASK),
    )
    return using_settings(store.spark, {"spark.sql.shuffle.partitions": num_partitions})


def _get_day_sizes(store: Store, chunks: Sequence[Chunk]) -> list[_DaySize]:
    """Return the chunks' row, file and byte counts per day, in date order, without scanning any readings."""
    row_counts = store.row_counts(READINGS, chunks)
    file_sizes = store.file_sizes(chunks)
    return [
        _DaySize(day, row_counts[day], len(file_sizes[day]), sum(file_sizes[day]))
        for day in sorted(row_counts)
    ]
