"""Incremental refresh of the materialised rollups and sketches derived from the readings table.

Changed days are detected from the store's manifest, without scanning any data. A summary covers
every reading ever stored: when a day's readings are dropped, its summaries are saved to a snapshot
table, and late-arriving readings for that day are merged with the snapshot.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    WEEK,
    expand_bucket_dates,
    bucket_start_date,
    time_bucket,
)
from loopwise.functions.measures import ROLLUP
from loopwise.operators.rollups import BUCKET_KEY, coarsen, summarise
from loopwise.operators.sketches import hourly_sketches, merge_sketches
from loopwise.sources.store import Change, Manifest, Store, Table
from loopwise.sources.tables import (
    FIVE_MINUTE_ROLLUP,
    HOURLY_SKETCHES,
    READINGS,
    summary_table,
)

log = logging.getLogger(__name__)

GRAIN_TABLES = {
    grain: summary_table(f"rollup_by_{grain}", ROLLUP)
    for grain in ("hour", "day", "week")
}
GRAIN_WIDTHS = {"five_minutes": FIVE_MINUTES, "hour": HOUR, "day": DAY, "week": WEEK}


@dataclass(frozen=True)
class Summary:
    """A materialised aggregate: `derive` computes `table` from `source`, refreshed per `period`.

    If days can be dropped from the source, `merge` combines their saved aggregates with those of newer
    rows. It also rolls up a `finer` summary of the same source on days where that is in sync with it.
    """

    table: Table
    source: Table
    derive: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame] | None = None
    period: timedelta = DAY
    finer: "Summary | None" = None

    @property
    def of_dropped(self) -> Table:
        """The snapshot table holding the aggregates of rows dropped from the source."""
        return replace(self.table, name=f"{self.table.name}_of_dropped")

    def refresh(self, store: Store) -> list[date]:
        """Refresh the table and return the start dates of the recomputed periods."""
        with store.change() as change:
            return self.stage(change)

    def stage(self, change: Change) -> list[date]:
        """Stage the refresh in `change` and return the start dates of the recomputed periods."""
        store, draft = change.store, change.draft
        stale_periods = self._stale(draft)
        if days := expand_bucket_dates(stale_periods, self._width(draft)):
            preaggregated_days = (
                days & self.finer.mirrored_days(draft) if self.finer else set()
            )
            partial_dfs = [
                self.derive(
                    store.read_chunks(
                        self.source,
                        draft.chunks_of(self.source, days - preaggregated_days),
                    )
                )
            ]
            if preaggregated_days:
                partial_dfs.append(
                    store.read_chunks(
                        self.finer.table,
                        draft.chunks_of(self.finer.table, preaggregated_days),
                    ).drop("day")
                )
            if snapshot_chunks := draft.chunks_of(self.of_dropped, days):
                partial_dfs.append(
                    store.read_chunks(self.of_dropped, snapshot_chunks).drop("day")
                )
            summary_df = (
                self.merge(reduce(DataFrame.unionByName, partial_dfs))
                if len(partial_dfs) > 1
                else partial_dfs[0]
            )
            change.replace(self.table, summary_df, days)
            log.info("refreshed %d periods of %s", len(stale_periods), self.table.name)
        return sorted(stale_periods)

    def mirrored_days(self, manifest: Manifest) -> set[date]:
        """Return the days on which the table is in sync with the source, with no newer or dropped source rows."""
        width = self._width(manifest)
        source_periods = {
            bucket_start_date(chunk.day, width)
            for chunk in manifest.chunks_of(self.source)
        }
        dropped_periods = {
            bucket_start_date(chunk.day, width)
            for chunk in manifest.chunks_of(self.of_dropped)
        }
        return expand_bucket_dates(
            source_periods - dropped_periods - self._stale(manifest), width
        )

    def _width(self, manifest: Manifest) -> timedelta:
        return max(self.period, manifest.chunk_width(self.source))

    def _stale(self, manifest: Manifest) -> set[date]:
        last_refresh_revision = max(
            (chunk.revision for chunk in manifest.chunks_of(self.table)), default=0
        )
        width = self._width(manifest)
        return {
            bucket_start_date(chunk.day, width)
            for chunk in manifest.chunks_of(self.source)
            if chunk.revision > last_refresh_revision
        }


def _define_rollup(
    table: Table, width: timedelta, finer: Summary | None = None
) -> Summary:
    return Summary(
        table,
        READINGS,
        partial(summarise, width=width),
        partial(coarsen, width=width),
        finer=finer,
    )


_FIVE_MINUTE_SUMMARY = _define_rollup(FIVE_MINUTE_ROLLUP, FIVE_MINUTES)
_HOURLY_SUMMARY = _define_rollup(GRAIN_TABLES["hour"], HOUR, finer=_FIVE_MINUTE_SUMMARY)
_DAILY_SUMMARY = Summary(
    GRAIN_TABLES["day"], GRAIN_TABLES["hour"], partial(coarsen, width=DAY)
)
_WEEKLY_SUMMARY = Summary(
    GRAIN_TABLES["week"], GRAIN_TABLES["day"], partial(coarsen, width=WEEK), period=WEEK
)
_SKETCH_SUMMARY = Summary(HOURLY_SKETCHES, READINGS, hourly_sketches, merge_sketches)
_ALL_SUMMARIES = (
    _FIVE_MINUTE_SUMMARY,
    _HOURLY_SUMMARY,
    _DAILY_SUMMARY,
    _WEEKLY_SUMMARY,
    _SKETCH_SUMMARY,
)


def refresh_rollup(store: Store) -> list[date]:
    """Refresh the five-minute rollup and return the recomputed days."""
    return _FIVE_MINUTE_SUMMARY.refresh(store)


def refresh_sketches(store: Store) -> list[date]:
    """Refresh the hourly sketches of active detectors and return the recomputed days."""
    return _SKETCH_SUMMARY.refresh(store)


def refresh_grains(store: Store) -> None:
    """Refresh the hourly, daily and weekly rollups, aggregating each from the next finer grain."""
    for summary in (_HOURLY_SUMMARY, _DAILY_SUMMARY, _WEEKLY_SUMMARY):
        summary.refresh(store)


def build_grains(store: Store, readings: DataFrame) -> None:
    """Fully rebuild the hourly, daily and weekly rollups from readings held outside the store."""
    with store.change() as change:
        for table in (*GRAIN_TABLES.values(), _HOURLY_SUMMARY.of_dropped):
            change.drop(table)
        change.append(GRAIN_TABLES["hour"], summarise(readings, HOUR))
    for summary in (_DAILY_SUMMARY, _WEEKLY_SUMMARY):
        summary.refresh(store)


def drop_readings(change: Change, chunk_starts: Collection[date]) -> None:
    """Drop chunks from the readings table, first refreshing every materialised summary to include their rows."""
    days = expand_bucket_dates(chunk_starts, change.draft.chunk_width(READINGS))
    materialised = [
        summary
        for summary in _ALL_SUMMARIES
        if days and change.draft.chunks_of(summary.table)
    ]
    for summary in materialised:
        summary.stage(change)
        if summary.source == READINGS:
            snapshot = change.store.read_chunks(
                summary.table, change.draft.chunks_of(summary.table, days)
            )
            change.replace(summary.of_dropped, snapshot, days)
    change.drop(READINGS, days)


def read_grains(
    store: Store, grains: Collection[str] = tuple(GRAIN_TABLES)
) -> DataFrame:
    """Union the stored rollups for `grains` (keys of `GRAIN_WIDTHS`), labelled with a `grain` column."""
    tables = {"five_minutes": FIVE_MINUTE_ROLLUP, **GRAIN_TABLES}
    return reduce(
        DataFrame.unionByName,
        [
            store.read(tables[grain]).withColumn("grain", F.lit(grain))
            for grain in grains
        ],
    )


def read_grains_with_raw_counts(store: Store) -> DataFrame:
    """Read the rollups of every grain, adding `raw_rows`: the number of raw readings still stored for each row.

    Readings are scanned only for days where the five-minute rollup cannot supply that count.
    """
    manifest = store.manifest()
    synced_days = _FIVE_MINUTE_SUMMARY.mirrored_days(manifest)
    unsynced_days = (
        expand_bucket_dates(store.days(READINGS), manifest.chunk_width(READINGS))
        - synced_days
    )
    raw_counts = (
        _explode_by_grain(
            summarise(store.read(READINGS, unsynced_days), measures=["records"]),
            GRAIN_WIDTHS,
        )
        .unionByName(
            _explode_by_grain(store.read(FIVE_MINUTE_ROLLUP, synced_days), GRAIN_TABLES)
        )
        .groupBy("grain", *BUCKET_KEY)
        .agg(F.sum("records").alias("raw_rows"))
    )
    rollups = read_grains(store, GRAIN_WIDTHS)
    day = F.col("day")
    # For these rows, either all or none of the raw readings are still stored, so the join can be skipped.
    is_count_known = (F.col("grain") == "five_minutes") & ~day.isin(unsynced_days)
    known_count = F.when(day.isin(synced_days), F.col("records")).otherwise(0)
    joined = (
        rollups.filter(~is_count_known)
        .join(raw_counts, ["grain", *BUCKET_KEY], "left")
        .fillna(0, "raw_rows")
    )
    return joined.unionByName(
        rollups.filter(is_count_known).withColumn("raw_rows", known_count)
    )


def _explode_by_grain(summaries: DataFrame, grains: Collection[str]) -> DataFrame:
    """Explode each five-minute summary into one row per `grain`, with the enclosing `bucket` and its own `records`."""
    buckets = [
        F.struct(
            F.lit(grain).alias("grain"),
            time_bucket(GRAIN_WIDTHS[grain], "bucket").alias("bucket"),
        )
        for grain in grains
    ]
    return summaries.select(F.inline(F.array(*buckets)), "detector_id", "records")
