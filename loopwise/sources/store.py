"""The store: Parquet tables with atomic commits, partitioned into chunks of one or more days.

Spark writes each batch of rows to its own immutable folder, `<table>/write=<id>/day=<date>/`.
A small versioned JSON manifest lists the active chunks.
Committing the next manifest is the only step visible to readers, so a job that fails before then
leaves the store unchanged. Folders are never renamed, because object stores cannot do that atomically.

A store supports one writer at a time and any number of readers.
"""

import dataclasses
import json
import time
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    DAY,
    expand_bucket_dates,
    bucket_start_date,
    time_bucket,
    utc_day,
)
from loopwise.schemas import Schema, to_ddl
from loopwise.session import run_concurrently, using_settings
from loopwise.sources.folders import Folder, ManagedFolder

# Parquet has no usable min/max statistics for Spark's default timestamp encoding.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Only Spark's DataSource V2 Parquet reader can push a count down to the file footers.
_FOOTER_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_ROWS_PER_FILE = 20_000_000
_MANIFESTS = "_manifests"


class ConcurrentModificationError(RuntimeError):
    """Another writer committed to the store first. This transaction was not committed; rerun the job."""


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Rows are partitioned into chunks by the UTC date of the `time` column; without one, each write is a
    single chunk. Rows are sorted by `key`, then by `time` descending. A write fails if any row violates
    the SQL constraint `check`.

    If separate writes hold partial results, `merge` combines them on read and during compaction.
    `present` then transforms the merged rows into the output returned to readers.
    """

    name: str
    columns: Schema
    time: str | None = None
    key: str = "detector_id"
    check: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    present: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class Chunk:
    """One write's rows for the partition starting on `day`. `revision` is the store version that added them."""

    table: str
    write: str
    day: date | None
    revision: int
    compacted: bool = False

    @property
    def part(self) -> str:
        """The chunk's partition path, relative to its write folder."""
        return f"day={self.day}" if self.day else ""

    @property
    def folder(self) -> str:
        """The chunk's path, relative to the store root."""
        return f"{self.write}/{self.part}".rstrip("/")


@dataclass(frozen=True)
class Manifest:
    """A snapshot of one store version: its chunks and the last micro-batch committed by each stream.

    `generation` is the version at which the store was last cleared. `chunk_days` maps table names to
    their chunk width in days, which defaults to one.
    """

    version: int = 0
    generation: int = 0
    chunks: list[Chunk] = field(default_factory=list)
    last_batches: Mapping[str, int] = field(default_factory=dict)
    chunk_days: Mapping[str, int] = field(default_factory=dict)

    def chunk_width(self, table: Table) -> timedelta:
        """Return the time span of each chunk of a table."""
        return self.chunk_days.get(table.name, 1) * DAY

    def chunks_of(
        self, table: Table, days: Collection[date] | None = None
    ) -> list[Chunk]:
        """Return a table's chunks, optionally limited to those covering any of `days`."""
        starts = {bucket_start_date(day, self.chunk_width(table)) for day in days or ()}
        return [
            chunk
            for chunk in self.chunks
            if chunk.table == table.name and (days is None or chunk.day in starts)
        ]

    def to_json(self) -> str:
        """Serialize the manifest to JSON."""
        return json.dumps(asdict(self), default=date.isoformat)

    @classmethod
    def from_json(cls, text: str) -> "Manifest":
        """Deserialize a manifest from JSON."""
        fields = json.loads(text)
        chunks = [
            Chunk(**item | {"day": item["day"] and date.fromisoformat(item["day"])})
            for item in fields["chunks"]
        ]
        return cls(**fields | {"chunks": chunks})


class Store:
    """The tables stored at one location. A location with no data is treated as an empty store."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._root = Folder(spark, location)
        self.location = self._root.location
        self._last_seen = Manifest()
        self._own_writes: dict[str, ManagedFolder] = {}
        self._retired_at: dict[Chunk, float] = {}

    def manifest(self) -> Manifest:
        """Return the latest manifest. Versions are contiguous, so exponential search finds it in a few lookups."""

        def is_missing(offset: int) -> bool:
            return not self._root.is_file(_manifest_name(cached.version + offset))

        cached, upper_bound = self._last_seen, 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound > 1:
            latest = (
                cached.version
                + bisect_left(
                    range(upper_bound), True, lo=upper_bound // 2, key=is_missing
                )
                - 1
            )
            self._last_seen = Manifest.from_json(
                self._root.read_text(_manifest_name(latest))
            )
        return self._last_seen

    def days(self, table: Table) -> list[date]:
        """Return the distinct start dates of a table's chunks, in ascending order."""
        return sorted(
            {chunk.day for chunk in self.manifest().chunks_of(table) if chunk.day}
        )

    def days_touched(self, table: Table, rows: DataFrame) -> list[date]:
        """Return the start dates of the existing chunks whose time range covers any of `rows`."""
        stored_days = self.days(table)
        if not stored_days:
            return []
        day = _chunk_start(table, self.manifest().chunk_width(table))
        days_df = (
            rows.select(day.alias("day"))
            .filter(F.col("day").between(stored_days[0], stored_days[-1]))
            .distinct()
        )
        return sorted({row.day for row in days_df.collect()}.intersection(stored_days))

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read a table, pruning chunks outside `days`. Partitioned tables include the chunk start date as `day`."""
        manifest = self.manifest()
        chunks = manifest.chunks_of(table, days)
        df = self.read_chunks(table, chunks)
        if table.merge and len(chunks) > len({chunk.day for chunk in chunks}):
            df = table.merge(df)
            if table.time:
                df = df.withColumn(
                    "day", _chunk_start(table, manifest.chunk_width(table))
                )
        return table.present(df) if table.present else df

    def read_chunks(self, table: Table, chunks: Sequence[Chunk]) -> DataFrame:
        """Read the given chunks of a table."""
        columns = {**table.columns, "day": "date"} if table.time else table.columns
        if not chunks:
            return self.spark.sql(
                f"SELECT {', '.join(f'NULL::{t} AS {name}' for name, t in columns.items())} LIMIT 0"
            )
        return self._scan(table, chunks, columns).select(*columns)

    def row_counts(self, table: Table, chunks: Sequence[Chunk]) -> dict[date, int]:
        """Count rows per `day` in the given chunks of a time-partitioned table, reading only Parquet footers."""
        counts = Counter()
        if chunks:
            with using_settings(self.spark, _FOOTER_SETTINGS):
                df = self._scan(table, chunks, {**table.columns, "day": "date"})
                # Aggregate pushdown applies only when grouping by exactly the partition columns.
                for _, day, count in df.groupBy("write", "day").count().collect():
                    counts[day] += count
        return counts

    def file_sizes(self, chunks: Sequence[Chunk]) -> dict[date, list[int]]:
        """Return the size in bytes of each data file in the given chunks, grouped by `day`."""
        sizes = defaultdict(list)
        for chunk in chunks:
            sizes[chunk.day] += self._root.file_sizes(chunk.folder, ".parquet")
        return sizes

    def _scan(
        self, table: Table, chunks: Sequence[Chunk], columns: Schema
    ) -> DataFrame:
        reader = self.spark.read.schema(to_ddl({**columns, "write": "string"}))
        folders = [f"{self.location}/{chunk.folder}" for chunk in chunks]
        return reader.option("basePath", f"{self.location}/{table.name}").parquet(
            *folders
        )

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a multi-table transaction that commits atomically if the block exits without an error."""
        base = self.manifest()
        change = Change(self, dataclasses.replace(base, version=base.version + 1))
        try:
            yield change
            if dataclasses.replace(change.draft, version=base.version) != base:
                self._publish(change.draft)
        finally:
            unreferenced = {*base.chunks, *change.written}.difference(
                self.manifest().chunks
            )
            self._retired_at |= {
                chunk: time.monotonic()
                for chunk in unreferenced
                if chunk.write in self._own_writes
            }

    def _publish(self, manifest: Manifest) -> None:
        try:
            self._root.publish_text(
                _manifest_name(manifest.version), manifest.to_json()
            )
        except FileExistsError as error:
            raise ConcurrentModificationError(
                f"{self.location} was changed by another writer"
            ) from error
        self._last_seen = manifest

    def append(self, table: Table, rows: DataFrame, is_spread: bool = False) -> None:
        """Append rows to a table in a separate transaction. See `Change.append` for `is_spread`."""
        with self.change() as change:
            change.append(table, rows, is_spread)

    def write_chunks(
        self,
        table: Table,
        rows: DataFrame,
        draft: Manifest,
        compact: bool = False,
        is_spread: bool = False,
    ) -> list[Chunk]:
        """Stage rows in a new folder. They become visible to readers once a committed manifest lists the chunks."""
        folder = self._root.new_subfolder(f"{table.name}/write=")
        self._own_writes[folder.name] = folder
        prepared_df = _laid_out(
            table, rows, draft.chunk_width(table), compact, is_spread
        )
        writer = prepared_df.write.option("maxRecordsPerFile", _ROWS_PER_FILE)
        with using_settings(rows.sparkSession, PARQUET_SETTINGS):
            partition_columns = ["day"] if table.time else None
            writer.parquet(
                folder.location,
                partitionBy=partition_columns,
                compression="zstd" if compact else "snappy",
            )
        return [
            Chunk(table.name, folder.name, day, draft.version, compact)
            for day in self._days_in(folder.name)
        ]

    def _days_in(self, write: str) -> list[date | None]:
        names = self._root.names(write)
        if any(name.endswith(".parquet") for name in names):
            return [None]
        return [
            date.fromisoformat(name.removeprefix("day="))
            for name in names
            if name.startswith("day=")
        ]

    def sweep(self, grace: timedelta = timedelta(0)) -> None:
        """Delete chunks that this instance both wrote and made obsolete, after a `grace` period for active readers.

        Files from other runs are never deleted; `obsolete_folders` lists them.
        """
        expired = [
            chunk
            for chunk, ts in self._retired_at.items()
            if time.monotonic() - ts >= grace.total_seconds()
        ]
        for chunk in expired:
            self._own_writes[chunk.write].remove(chunk.part)
            del self._retired_at[chunk]
        writes_in_use = {
            chunk.write for chunk in (*self.manifest().chunks, *self._retired_at)
        }
        for empty_write in {chunk.write for chunk in expired} - writes_in_use:
            self._own_writes.pop(empty_write).remove()

    def retired_since(self, earlier: Manifest) -> dict[str, int]:
        """Return the size in bytes of each folder in `earlier` that still exists but is no longer referenced."""
        removed = {chunk.folder for chunk in earlier.chunks} - {
            chunk.folder for chunk in self.manifest().chunks
        }
        return {
            f"{self.location}/{name}": self._root.size(name)
            for name in sorted(removed)
            if self._root.names(name)
        }

    def obsolete_folders(self) -> list[str]:
        """List the folders of unreferenced chunks and uncommitted writes, safe to delete while no job is running."""
        chunks = self.manifest().chunks
        live_writes = {chunk.write for chunk in chunks}
        live_folders = {chunk.folder for chunk in chunks}
        obsolete = []
        for table in self._root.names(""):
            for write in (
                f"{table}/{name}"
                for name in self._root.names(table)
                if name.startswith("write=")
            ):
                paths = [
                    f"{write}/{name}"
                    for name in self._root.names(write)
                    if name.startswith("day=")
                ]
                obsolete += (
                    [path for path in paths if path not in live_folders]
                    if write in live_writes
                    else [write]
                )
        return [f"{self.location}/{folder}" for folder in obsolete]


class Change:
    """A transaction that stages the next store version. Reads through `store` still see the committed version."""

    def __init__(self, store: Store, draft: Manifest):
        self.store = store
        self.draft = draft
        self.written: list[Chunk] = []

    def append(
        self, table: Table, rows: DataFrame, is_spread: bool = False
    ) -> DataFrame:
        """Append rows to a table, and return the written rows for building downstream tables.

        Set `is_spread` to skip the shuffle when the input partitions are evenly sized and span few days each.
        """
        return self._add(
            table, self.store.write_chunks(table, rows, self.draft, is_spread=is_spread)
        )

    def append_all(self, batches: Sequence[tuple[Table, DataFrame]]) -> None:
        """Append rows to several tables concurrently."""
        writes = [
            partial(self.store.write_chunks, table, df, self.draft)
            for table, df in batches
        ]
        # Hold the settings until all writes finish, or the first to finish would reset them for the others.
        with ExitStack() as stack:
            for _, df in batches:
                stack.enter_context(using_settings(df.sparkSession, PARQUET_SETTINGS))
            written_chunks = run_concurrently(self.store.spark, writes)
        for (table, _), chunks in zip(batches, written_chunks, strict=True):
            self._add(table, chunks)

    def drop(self, table: Table, days: Collection[date] | None = None) -> None:
        """Drop the chunks covering `days`, or all of the table's chunks if `days` is None."""
        self._remove(self.draft.chunks_of(table, days))

    def replace(
        self, table: Table, rows: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Overwrite the chunks covering `days`, or the whole table if `days` is None, and return the written rows."""
        self.drop(table, days)
        return self.append(table, rows)

    def compact(self, table: Table, chunks: Sequence[Chunk]) -> DataFrame:
        """Rewrite chunks as one fully sorted, highly compressed chunk per partition, and return the written rows."""
        df = self.store.read_chunks(table, chunks)
        rewritten = self.store.write_chunks(
            table, table.merge(df) if table.merge else df, self.draft, compact=True
        )
        old_width, new_width = (
            manifest.chunk_width(table)
            for manifest in (self.store.manifest(), self.draft)
        )
        revisions = {}
        for chunk in sorted(chunks, key=lambda chunk: chunk.revision):
            starts = (
                [
                    bucket_start_date(day, new_width)
                    for day in expand_bucket_dates([chunk.day], old_width)
                ]
                if chunk.day
                else [None]
            )
            revisions |= dict.fromkeys(starts, chunk.revision)
        self._remove(chunks)
        return self._add(
            table,
            [
                dataclasses.replace(chunk, revision=revisions[chunk.day])
                for chunk in rewritten
            ],
        )

    def rechunk(self, table: Table, days: int) -> None:
        """Set a table's chunk width in days, and repartition its existing data to match."""
        if days < 1:
            raise ValueError(f"a chunk must span at least one day, not {days}")
        if self.draft.chunk_width(table) != days * DAY:
            self._amend(chunk_days={**self.draft.chunk_days, table.name: days})
            if chunks := self.draft.chunks_of(table):
                self.compact(table, chunks)

    def clear(self) -> None:
        """Reset the store, truncating all tables and discarding stream progress."""
        self.draft = Manifest(version=self.draft.version, generation=self.draft.version)

    def record_batch(self, stream: str, batch_id: int) -> None:
        """Record a stream's micro-batch ID in this transaction so that replays can be detected."""
        self._amend(last_batches={**self.draft.last_batches, stream: batch_id})

    def _amend(self, **fields: object) -> None:
        self.draft = dataclasses.replace(self.draft, **fields)

    def _remove(self, chunks: Sequence[Chunk]) -> None:
        removed = set(chunks)
        self._amend(
            chunks=[chunk for chunk in self.draft.chunks if chunk not in removed]
        )

    def _add(self, table: Table, chunks: Sequence[Chunk]) -> DataFrame:
        self.written += chunks
        self._amend(chunks=[*self.draft.chunks, *chunks])
        return self.store.read_chunks(table, chunks)


def _manifest_name(version: int) -> str:
    return f"{_MANIFESTS}/{version:012d}.json"


def _chunk_start(table: Table, width: timedelta) -> Column:
    return utc_day(time_bucket(width, table.time))


def _laid_out(
    table: Table, rows: DataFrame, width: timedelta, compact: bool, is_spread: bool
) -> DataFrame:
    """Cast, validate, repartition and sort rows for writing. Large days are split across multiple tasks."""
    rows = rows.selectExpr(
        *[f"{name}::{sql_type} AS {name}" for name, sql_type in table.columns.items()]
    )
    if table.check:
        message = F.concat(
            F.lit(f"table {table.name} requires {table.check}; refused "),
            F.to_json(F.struct("*")),
        )
        rows = rows.filter(
            F.when(F.expr(table.check), True).otherwise(F.raise_error(message))
        )
    if not table.time:
        return (rows if is_spread else rows.hint("rebalance")).sortWithinPartitions(
            table.key
        )
    rows = rows.withColumn("day", _chunk_start(table, width))
    sort_keys = ["day", table.key, F.desc(table.time)]
    if not compact:
        # Rebalancing splits large days into partitions of Spark's advisory size and coalesces small ones.
        return (
            rows if is_spread else rows.hint("rebalance", "day")
        ).sortWithinPartitions(*sort_keys)
    # Range partitioning produces non-overlapping files, at the cost of an extra pass to sample the bounds.
    # The row ID is a tiebreaker that lets even duplicates of one reading be split across partitions.
    partitioned_df = rows.withColumn(
        "_row", F.monotonically_increasing_id()
    ).repartitionByRange(*sort_keys, "_row")
    return partitioned_df.drop("_row").sortWithinPartitions(*sort_keys)
