"""Streaming jobs that ingest incoming files and readings into the readings table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import HOUR
from loopwise.jobs.ingest import stage_files
from loopwise.operators.feed import is_late
from loopwise.operators.series import READING_KEY
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import cached
from loopwise.schemas import ARRIVAL, READING
from loopwise.sources.store import Change, Store, Table
from loopwise.sources.tables import LOAD_LEDGER, QUARANTINE, READINGS, TRACED_READINGS
from loopwise.sources.xml_folder import list_empty_files
from loopwise.streaming.runner import StreamingJob
from loopwise.streaming.tables import read_covering_ranges

LATE_ARRIVALS = Table("late_arrivals", ARRIVAL, time="reading_time")
REJECTED_ARRIVALS = Table("refused_arrivals", ARRIVAL)


def file_ingest_job(folder: str | None = None, salvage: bool = False) -> StreamingJob:
    """Build a job that ingests XML files. Rejected files are recorded in the ledger and do not stop the stream.

    Spark's file stream emits no row for a zero-byte file, so the job lists those directly from `folder`.
    """

    def update(change: Change, files: DataFrame) -> None:
        stage_files(
            change,
            (
                files.unionByName(list_empty_files(files.sparkSession, folder))
                if folder
                else files
            ),
            salvage,
        )

    return StreamingJob("files", update, [TRACED_READINGS, LOAD_LEDGER, QUARANTINE])


def timely_intake(allowed: timedelta = HOUR) -> StreamingJob:
    """Build a job that ingests on-time rows and routes those more than `allowed` late to `LATE_ARRIVALS`.

    This avoids adding small files to old, compacted day partitions. `backfill` loads the late rows in bulk.
    """

    def update(change: Change, batch: DataFrame) -> None:
        arrivals = _quarantine_invalid_arrivals(change, batch)
        late = is_late(allowed)
        change.append_all(
            [(READINGS, arrivals.filter(~late)), (LATE_ARRIVALS, arrivals.filter(late))]
        )

    return StreamingJob(
        "timely_readings", update, [TRACED_READINGS, LATE_ARRIVALS, REJECTED_ARRIVALS]
    )


def backfill(store: Store) -> None:
    """Atomically move the late rows staged by `timely_intake` into the readings table."""
    with store.change() as change:
        if change.draft.chunks_of(LATE_ARRIVALS):
            change.append(READINGS, store.read(LATE_ARRIVALS))
            change.drop(LATE_ARRIVALS)


def distinct_intake() -> StreamingJob:
    """Build a job that ingests and deduplicates the feed, regardless of how late a duplicate arrives.

    Duplicates match on time, detector and all metrics. A correction counts as a new reading.
    """

    def update(change: Change, batch: DataFrame) -> None:
        with cached(
            _quarantine_invalid_arrivals(change, batch).select(*READING).distinct()
        ) as readings:
            stored = read_covering_ranges(
                change.store, READINGS, readings, "reading_time", "reading_time"
            )
            change.append(
                READINGS,
                (
                    _exclude_stored_readings(stored, readings)
                    if change.store.days(READINGS)
                    else readings
                ),
            )

    return StreamingJob(
        "distinct_readings", update, [TRACED_READINGS, REJECTED_ARRIVALS]
    )


def _exclude_stored_readings(stored: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings that are not yet stored, pre-filtering `stored` with a semi join on the reading key."""
    candidates = Lookup(readings.select(*READING_KEY).distinct(), READING_KEY).onto(
        stored, "left_semi"
    )
    return readings.subtract(candidates.select(*READING))


def _quarantine_invalid_arrivals(change: Change, arrivals: DataFrame) -> DataFrame:
    """Quarantine rows that fail the readings table's check so they cannot block the stream, and return the valid rows."""
    is_valid = F.expr(READINGS.check)
    if not arrivals.filter(~is_valid).isEmpty():
        change.append(REJECTED_ARRIVALS, arrivals.filter(~is_valid))
    return arrivals.filter(is_valid)
