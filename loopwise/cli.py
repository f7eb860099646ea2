"""Load, maintain and analyse a store of traffic detector readings."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from loopwise.jobs import analysis, ingest, merge, readings, summaries, upkeep
from loopwise.operators.series import count_rows_per_series
from loopwise.plans.workspace import new_scratch_dir, create_local_df
from loopwise.queries.catalog import QUERIES
from loopwise.queries.common import read_placements
from loopwise.schemas import ARRIVAL, READING
from loopwise.session import build_session
from loopwise.sources.inputs import read_history, read_parquet, stream_feed
from loopwise.sources.store import Store
from loopwise.sources.xml_folder import stream_folder
from loopwise.streaming import aggregates, intake, series, watermarked

_STREAMING_JOBS = {
    "timely": intake.timely_intake,
    "distinct": intake.distinct_intake,
    "rollup": aggregates.live_rollup,
    "closed": watermarked.closing_rollup,
    "peaks": aggregates.live_peaks,
    "latest": aggregates.live_latest,
    "gaps": series.live_gaps,
    "speeds": series.live_speeds,
}
# These also need one of the input tables.
_STREAM_STATIC_JOBS = {
    "alerts": (aggregates.live_alerts, read_placements),
    "deviation": (aggregates.live_deviation, read_history),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session if there is one."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("loopwise").setLevel(logging.INFO)
    if "store" in options:
        store = Store(_get_spark_session(), options.store)
        before = store.manifest()
        options.command(store, options)
        _print_obsolete_folders(store.retired_since(before))
    else:
        options.command(options)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _create_reports(options: Namespace) -> analysis.Reports:
    return analysis.Reports(
        options.reports or new_scratch_dir(_get_spark_session(), "reports")
    )


def _print_reports(reports: analysis.Reports) -> None:
    for name, rows in sorted(reports.items()):
        print(f"{name}: {rows.count()} rows in {reports.folder}/{name}")


def _print_obsolete_folders(folders: Mapping[str, int]) -> None:
    if folders:
        print(
            f"{len(folders)} folders with {sum(folders.values())} bytes are no longer used and can be deleted:"
        )
    for folder, size in folders.items():
        print(f"{size:15} {folder}")


def _setup(store: Store, options: Namespace) -> None:
    """Start an empty store in place of any earlier one, and optionally fill it."""
    history = options.history and read_parquet(store.spark, options.history, READING)
    readings.create_store(store, history, options.chunk_days)


def _ingest(store: Store, options: Namespace) -> None:
    """Load the new XML files of a folder, and report the refused files and the rows of each detector."""
    before = store.manifest()
    reports = _create_reports(options)
    ingest.load_folder(store, options.folder, options.start, options.salvage)
    reports.write("refused_files", ingest.refused_files(store))
    reports.write("rows_per_detector", ingest.count_rows_since(store, before))
    _print_reports(reports)


def _status(store: Store, options: Namespace) -> None:
    """Report what the store holds per chunk and per detector."""
    reports = _create_reports(options)
    reports.write("chunks", readings.get_chunk_stats(store).orderBy("day"))
    reports.write(
        "rows_per_detector", count_rows_per_series(readings.read_readings(store))
    )
    _print_reports(reports)


def _analyze(store: Store, options: Namespace) -> None:
    """Compact the store and write the peak, interpolation, gap and rollup reports."""
    _print_summary(analysis.run_analysis(store, options.output))


def _run(store: Store, options: Namespace) -> None:
    """Do setup, ingest and analyze in one go."""
    reports = analysis.run_all(store, options.folder, options.output, options.start)
    store.sweep()
    reports.write("refused_files", ingest.refused_files(store))
    _print_summary(reports)


def _print_summary(reports: analysis.Reports) -> None:
    reports.write("detectors", analysis.summarise_detectors(reports))
    _print_reports(reports)


def _ask(store: Store, options: Namespace) -> None:
    """Write the peak, speed estimate and gaps of the named detectors, without changing the store."""
    ids = create_local_df(
        store.spark, [(name,) for name in options.detector], {"detector_id": "string"}
    )
    reports = analysis.analyse_detectors(store, ids, options.output)
    reports.write("answers", analysis.summarise_requested_detectors(reports, ids)).show(
        len(options.detector), truncate=False
    )
    _print_reports(reports)


def _upkeep(store: Store, options: Namespace) -> None:
    """Refresh the rollups, drop expired chunks and compact old ones."""
    upkeep.run_maintenance(store, options.now, options.age_days, options.keep_days)


def _rechunk(store: Store, options: Namespace) -> None:
    """Change how many days a chunk of readings spans, for the stored rows too."""
    upkeep.rechunk(store, options.days)


def _compact(store: Store, options: Namespace) -> None:
    """Compact all days, or only those of a certain age."""
    if options.age_days is None:
        upkeep.compact(store)
    else:
        upkeep.compact_older_than(store, options.now, options.age_days)


def _expire(store: Store, options: Namespace) -> None:
    """Drop the readings of expired days."""
    upkeep.drop_older_than(store, options.now, options.age_days)


def _archive(store: Store, options: Namespace) -> None:
    """Swap the readings of old days for five-minute summaries."""
    upkeep.archive_older_than(store, options.now, options.age_days)


def _refresh(store: Store, options: Namespace) -> None:
    """Bring the stored rollups and sketches up to date."""
    summaries.refresh_rollup(store)
    summaries.refresh_grains(store)
    summaries.refresh_sketches(store)


def _merge(store: Store, options: Namespace) -> None:
    """Merge new and corrected readings from the feed into the store."""
    merge.merge_feed(store, read_parquet(store.spark, options.feed, ARRIVAL))


def _backfill(store: Store, options: Namespace) -> None:
    """Add the late readings that the 'timely' stream has set aside."""
    intake.backfill(store)


def _obsolete(store: Store, options: Namespace) -> None:
    """List the folders that the store no longer uses, for you to delete."""
    for folder in store.obsolete_folders():
        print(folder)


def _watch(store: Store, options: Namespace) -> None:
    """Load XML files as they arrive in a folder."""
    files = stream_folder(store.spark, options.folder, options.start)
    intake.file_ingest_job(options.folder, options.salvage).run(
        files, store, options.every
    )


def _follow(store: Store, options: Namespace) -> None:
    """Keep a table current from the feed."""
    if options.job in _STREAMING_JOBS:
        job = _STREAMING_JOBS[options.job]()
    elif options.data_dir:
        make_job, read_table = _STREAM_STATIC_JOBS[options.job]
        job = make_job(read_table(store.spark, options.data_dir))
    else:
        raise SystemExit(f"the job '{options.job}' needs --data-dir")
    job.run(stream_feed(store.spark, options.feed), store, options.every)


def _query(options: Namespace) -> None:
    """Run a ready-made query over a folder of input tables."""
    spark = _get_spark_session()
    result = QUERIES[options.name](spark, options.data_dir)
    folder = options.output or new_scratch_dir(spark, "result")
    result.write.parquet(folder)
    print(
        f"{options.name}: {spark.read.schema(result.schema).parquet(folder).count()} rows in {folder}"
    )


def _queries(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:26} {query.__doc__}")


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    arguments = {
        "store": {"help": "the store's location"},
        "folder": {"help": "a folder of detector XML files"},
        "feed": {"help": "a Parquet file or folder of arriving readings"},
        "output": {
            "help": "a folder, in which each run writes its reports to a new subfolder"
        },
        "detector": {"nargs": "+", "help": "the id of a detector"},
        "days": {"type": int, "help": "how many days a chunk of readings is to span"},
        "job": {"choices": [*_STREAMING_JOBS, *_STREAM_STATIC_JOBS]},
        "name": {
            "choices": list(QUERIES),
            "metavar": "name",
            "help": "one of those that 'queries' lists",
        },
        "data_dir": {"help": "the folder of input tables"},
        "--data-dir": {
            "help": "the folder of input tables, for the jobs that compare the feed with them"
        },
        "--output": {
            "help": "a new folder for the whole result as Parquet; by default in the checkpoint folder"
        },
        "--reports": {
            "help": "a folder for the reports, like 'output'; by default in the checkpoint folder"
        },
        "--chunk-days": {
            "type": int,
            "default": 1,
            "help": "how many days a chunk of readings spans",
        },
        "--keep-days": {
            "type": _days,
            "default": upkeep.RETENTION,
            "help": "how long readings are kept",
        },
        "--history": {"help": "a Parquet file or folder of readings"},
        "--start": {
            "type": datetime.fromisoformat,
            "help": "when offsets count from, if a file's name does not say",
        },
        "--salvage": {
            "action": "store_true",
            "help": "also load the valid records of files with invalid ones",
        },
        "--now": {
            "type": datetime.fromisoformat,
            "default": datetime.now(UTC),
            "help": "when ages count back from",
        },
        "--age-days": {"type": _days, "help": "how long ago a day must have ended"},
        "--every": {
            "type": _seconds,
            "help": "seconds between batches; without it, stop when the backlog is done",
        },
    }
    parser = ArgumentParser(prog="loopwise", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *names: str, **defaults: object) -> None:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        for name in names:
            subparser.add_argument(name, **arguments[name])
        subparser.set_defaults(command=command, **defaults)

    add(_setup, "store", "--history", "--chunk-days")
    add(_ingest, "store", "folder", "--start", "--salvage", "--reports")
    add(_status, "store", "--reports")
    add(_analyze, "store", "output")
    add(_ask, "store", "output", "detector")
    add(_run, "store", "folder", "output", "--start")
    add(_compact, "store", "--now", "--age-days")
    add(_expire, "store", "--now", "--age-days", age_days=upkeep.RETENTION)
    add(_archive, "store", "--now", "--age-days", age_days=upkeep.ARCHIVE_AGE)
    add(_refresh, "store")
    add(
        _upkeep,
        "store",
        "--now",
        "--age-days",
        "--keep-days",
        age_days=upkeep.COMPACTION_AGE,
    )
    add(_rechunk, "store", "days")
    add(_merge, "store", "feed")
    add(_backfill, "store")
    add(_obsolete, "store")
    add(_watch, "store", "folder", "--start", "--salvage", "--every")
    add(_follow, "job", "store", "feed", "--data-dir", "--every")
    add(_query, "name", "data_dir", "--output")
    add(_queries)
    return parser
