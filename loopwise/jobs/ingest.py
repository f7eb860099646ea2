"""Exactly-once ingestion of detector XML files into the store.

A ledger records each file's status: 'broken' if the XML is malformed, 'invalid' if any record is
invalid, and 'loaded' otherwise. Readings and ledger entries are committed atomically in batches of
a few gigabytes, and files already in the ledger are skipped. A load can therefore be interrupted
and rerun without losing committed batches.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopwise.operators.records import anchor_time, cast_metrics, validate_records
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import cached, saved, scratch_folder
from loopwise.schemas import READING
from loopwise.session import BATCH_BYTES, small_file_settings, using_settings
from loopwise.sources.store import Change, Manifest, Store
from loopwise.sources.tables import LOAD_LEDGER, QUARANTINE, READINGS, TRACED_READINGS
from loopwise.sources.xml_folder import read_folder_in_batches
from loopwise.sources.xml_scan import BROKEN_FILE, RECORD, scan_files

log = logging.getLogger(__name__)

_FILE_COLUMNS = ("file_id", "load_start", "file_name")


class LoadReport(NamedTuple):
    """File and row counts for one load, covering only files that were new to the store."""

    files: int = 0
    refused_files: int = 0
    loaded_rows: int = 0
    quarantined_rows: int = 0


def load_folder(
    store: Store, folder: str, start: datetime | None = None, salvage: bool = False
) -> LoadReport:
    """Load the XML files in a folder. See `sources.xml_folder` for `start` and `stage_files` for `salvage`.

    Previously loaded files are still read, but not parsed. For a folder that keeps growing,
    use `streaming.intake.file_ingest_job`, which only opens new files.
    """
    with using_settings(store.spark, small_file_settings(store.spark)):
        batches = read_folder_in_batches(
            store.spark, folder, BATCH_BYTES.of(store.spark), start
        )
        return _sum_reports(_load_batch(store, batch, salvage) for batch in batches)


def load_files(store: Store, files: DataFrame, salvage: bool = False) -> LoadReport:
    """Load files from a DataFrame with columns `file_id`, `file_name`, `load_start` and `xml_text`."""
    return _sum_reports(load_in_batches(store, files, salvage))


def load_in_batches(
    store: Store, files: DataFrame, salvage: bool = False, min_groups: int = 1
) -> Iterator[LoadReport]:
    """Lazily load and commit one batch of new files per iteration, yielding its report. See `load_files`."""
    files = _filter_new_files(store, files)
    file_count, total_bytes = files.agg(
        F.count("*"), F.sum(F.octet_length("xml_text"))
    ).first()
    batch_count = min(
        max(math.ceil((total_bytes or 0) / BATCH_BYTES.of(store.spark)), min_groups),
        file_count,
    )
    if batch_count == 1:
        yield _load_batch(store, files, salvage)
    elif batch_count:
        # Partition the files by batch on disk once to avoid a full table scan per batch.
        with scratch_folder(store.spark, "groups") as staging_dir:
            batched_files = files.withColumn(
                "group", F.pmod(F.xxhash64("file_id"), F.lit(batch_count))
            )
            batched_files.hint("rebalance", "group").write.parquet(
                staging_dir, partitionBy="group"
            )
            batched_files = store.spark.read.schema(batched_files.schema).parquet(
                staging_dir
            )
            for batch_id in range(batch_count):
                yield _load_batch(
                    store,
                    batched_files.filter(F.col("group") == batch_id).drop("group"),
                    salvage,
                )


def stage_files(change: Change, files: DataFrame, salvage: bool = False) -> LoadReport:
    """Stage the readings, quarantine rows and ledger entries for new files in `change`.

    Each file loads all-or-nothing unless `salvage` is set, which also loads the valid records of
    invalid files. Invalid records and malformed files are always quarantined with a reason. Files
    are deduplicated by id, keeping the first by `load_start` and then `file_name`.
    """
    files = _filter_new_files(change.store, files)
    with cached(_parse_and_validate(files)) as entries, cached(
        _get_file_outcomes(entries, salvage)
    ) as outcomes:
        report, duplicate_count = _build_load_report(outcomes)
        if duplicate_count:
            entries = Lookup(
                outcomes.filter("is_repeat").select(*_FILE_COLUMNS),
                _FILE_COLUMNS,
                duplicate_count,
            ).onto(entries, "left_anti")
            outcomes = outcomes.filter(~F.col("is_repeat"))
        valid_records = entries.filter(
            (F.col("kind") == RECORD) & F.col("reason").isNull()
        )
        if report.refused_files and not salvage:
            invalid_file_ids = outcomes.filter(F.col("status") == "invalid").select(
                "file_id"
            )
            valid_records = Lookup(
                invalid_file_ids, ["file_id"], at_most=report.refused_files
            ).onto(valid_records, "left_anti")
        quarantined = entries.filter(F.col("reason").isNotNull()).select(
            "reason", "raw.*"
        )
        appends = [
            (
                report.loaded_rows,
                TRACED_READINGS,
                valid_records.withColumn("merged", F.lit(None)),
            ),
            (report.quarantined_rows, QUARANTINE, quarantined),
            (report.files, LOAD_LEDGER, outcomes),
        ]
        change.append_all(
            [(table, df) for row_count, table, df in appends if row_count]
        )
    log.info(
        "%d new files, %d of them refused; %d rows loaded, %d quarantined", *report
    )
    return report


def refused_files(store: Store) -> DataFrame:
    """Return the ledger entries for malformed and invalid files."""
    return store.read(LOAD_LEDGER).filter(F.col("status") != "loaded")


def count_rows_since(store: Store, previous_manifest: Manifest) -> DataFrame:
    """Return `rows_before`, `rows_loaded` and `row_count` per detector for a load started at `previous_manifest`."""

    def read_detector_ids(is_new: bool) -> DataFrame:
        chunks = [
            chunk
            for chunk in stored_chunks
            if (chunk.revision > previous_manifest.version) == is_new
        ]
        return store.read_chunks(READINGS, chunks).select(
            "detector_id", F.lit(is_new).alias("is_new")
        )

    stored_chunks = store.manifest().chunks_of(READINGS)
    return (
        read_detector_ids(False)
        .union(read_detector_ids(True))
        .groupBy("detector_id")
        .agg(
            F.count_if(~F.col("is_new")).alias("rows_before"),
            F.count_if("is_new").alias("rows_loaded"),
            F.count("*").alias("row_count"),
        )
    )


def reconcile_ledger(store: Store, with_detectors: bool = False) -> DataFrame:
    """Return each file's ledger `status`, its `stored_rows` count and optionally its distinct `detector_ids`."""
    file_readings = store.read(TRACED_READINGS).filter(F.col("file_id").isNotNull())
    file_stats = file_readings.groupBy("file_id").agg(
        F.count("*").alias("rows"), F.collect_set("detector_id").alias("ids")
    )
    columns = ["file_id", "status", F.zeroifnull("rows").alias("stored_rows")]
    if with_detectors:
        columns.append(F.sort_array(F.coalesce("ids", F.array())).alias("detector_ids"))
    return store.read(LOAD_LEDGER).join(file_stats, "file_id", "left").select(*columns)


def _load_batch(store: Store, files: DataFrame, salvage: bool) -> LoadReport:
    with store.change() as change:
        return stage_files(change, files, salvage)


def _sum_reports(reports: Iterable[LoadReport]) -> LoadReport:
    return LoadReport(*map(sum, zip(*reports, strict=True)))


def _filter_new_files(store: Store, files: DataFrame) -> DataFrame:
    """Return the files that are not yet in the ledger.

    A large ledger is first semi-joined to the incoming file ids to avoid shuffling the XML text.
    """
    if not store.manifest().chunks_of(LOAD_LEDGER):
        return files
    processed_ids = Lookup(store.read(LOAD_LEDGER).select("file_id"), ["file_id"])
    if not processed_ids.is_small:
        processed_ids = Lookup(
            saved(
                Lookup(files.select("file_id"), ["file_id"]).onto(
                    processed_ids.table, "left_semi"
                )
            ),
            ["file_id"],
        )
    return processed_ids.onto(files, "left_anti")


def _parse_and_validate(files: DataFrame) -> DataFrame:
    """Parse files into typed records plus one row per file. Only rows with a rejection `reason` keep `raw` text."""
    entries = (
        scan_files(files)
        .transform(anchor_time)
        .transform(cast_metrics)
        .transform(validate_records)
    )
    reason = F.when(F.col("kind") == RECORD, F.col("reason")).when(
        F.col("kind") == BROKEN_FILE, "broken_file"
    )
    raw = F.struct(*[name for name in QUARANTINE.columns if name != "reason"])
    return entries.withColumn("reason", reason).select(
        *READING,
        *_FILE_COLUMNS,
        "kind",
        "reason",
        F.when(F.col("reason").isNotNull(), raw).alias("raw")
    )


def _get_file_outcomes(entries: DataFrame, salvage: bool) -> DataFrame:
    is_record = F.col("kind") == RECORD
    record_count = F.count_if(is_record)
    invalid_count = F.count_if(is_record & F.col("reason").isNotNull())
    status = (
        F.when(F.bool_or(F.col("kind") == BROKEN_FILE), "broken")
        .when(invalid_count > 0, "invalid")
        .otherwise("loaded")
    )
    outcomes = entries.groupBy(*_FILE_COLUMNS).agg(
        status.alias("status"),
        record_count.alias("records"),
        invalid_count.alias("invalid_records"),
        F.when((invalid_count == 0) | salvage, record_count - invalid_count)
        .otherwise(0)
        .alias("loaded_rows"),
    )
    return outcomes.withColumn(
        "is_repeat",
        F.row_number().over(Window.partitionBy("file_id").orderBy(*_FILE_COLUMNS)) > 1,
    )


def _build_load_report(outcomes: DataFrame) -> tuple[LoadReport, int]:
    """Return the load report for the deduplicated files and the number of duplicates excluded."""
    status = F.col("status")
    is_duplicate = F.col("is_repeat")
    quarantined_count = F.when(status == "broken", 1).otherwise(
        F.col("invalid_records")
    )
    metrics = [F.lit(1), status != "loaded", F.col("loaded_rows"), quarantined_count]
    totals = [F.sum(F.when(~is_duplicate, metric.cast("bigint"))) for metric in metrics]
    duplicate_count, *totals = outcomes.agg(F.count_if(is_duplicate), *totals).first()
    return LoadReport(*[total or 0 for total in totals]), duplicate_count
