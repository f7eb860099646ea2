"""Standard analysis job: recent peaks, interpolation, gaps and rollups for all or selected detectors."""

import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.jobs.ingest import load_files, load_folder
from loopwise.jobs.readings import create_store, get_latest_timestamp, read_readings
from loopwise.jobs.upkeep import compact
from loopwise.operators.asof import interpolate_from_start
from loopwise.operators.gaps import find_gaps, longest_gaps, suggest_fill
from loopwise.operators.ranges import (
    RECENT_WINDOW,
    asked_about,
    get_pushdown_ids,
    build_detector_lookup,
    compute_range_stats,
    select_range,
)
from loopwise.operators.rollups import (
    downsample,
    get_latest_buckets,
    compute_row_reduction,
)
from loopwise.operators.series import (
    SERIES_KEY,
    compute_completeness,
    get_daily_endpoints,
)
from loopwise.plans.slices import plan_time_slices
from loopwise.plans.workspace import saved
from loopwise.session import GROUP_ROWS, run_concurrently, using_settings
from loopwise.sources.store import PARQUET_SETTINGS, Store

log = logging.getLogger(__name__)


class Reports(dict[str, DataFrame]):
    """Reports from one run, keyed by name and written in full as Parquet to a new `folder` under `output`."""

    def __init__(self, output: str):
        super().__init__()
        self.folder = (
            f"{output}/{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        )

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write and register a report, returning a DataFrame backed by the written files."""
        with using_settings(rows.sparkSession, PARQUET_SETTINGS):
            rows.write.parquet(f"{self.folder}/{name}")
        self[name] = rows.sparkSession.read.schema(rows.schema).parquet(
            f"{self.folder}/{name}"
        )
        return self[name]


def run_all(
    store: Store, files: DataFrame | str, output: str, start: datetime | None = None
) -> Reports:
    """Create an empty store, load a table or folder of XML files and analyse them. A failure aborts later stages."""
    create_store(store)
    if isinstance(files, str):
        load_folder(store, files, start)
    else:
        load_files(store, files)
    return run_analysis(store, output)


def run_analysis(store: Store, output: str) -> Reports:
    """Compact the store, then write all reports for all detectors."""
    compact(store)
    return _run_analyses(
        store, output, lambda readings: readings, _write_rollup_reports
    )


def analyse_detectors(store: Store, ids: DataFrame, output: str) -> Reports:
    """Write peak, estimate, gap and completeness reports for each given `detector_id` without modifying the store."""
    return _run_analyses(
        store, output, partial(asked_about, questions=build_detector_lookup(ids))
    )


def summarise_requested_detectors(reports: Reports, ids: DataFrame) -> DataFrame:
    """Return key metrics from `analyse_detectors`, one row per requested id, including ids missing from the store."""
    peaks = reports["recent_flow"].filter(F.col("max_flow").isNotNull())
    longest_gaps = reports["longest_gaps"].filter(F.col("gap_rank") == 1)
    return _join_reports(
        ids.select(*SERIES_KEY).dropna().distinct(),
        reports["completeness"].select(*SERIES_KEY, "total_points"),
        peaks.select(*SERIES_KEY, "peak_time", F.col("max_flow").alias("peak_flow")),
        reports["speed_estimates"].select(*SERIES_KEY, "speed_estimate"),
        reports["gaps"].groupBy(*SERIES_KEY).agg(F.count("*").alias("gap_count")),
        longest_gaps.selectExpr(
            *SERIES_KEY,
            "prev_time AS longest_gap_start",
            "gap_seconds AS longest_gap_seconds",
        ),
    ).fillna(0, ["total_points", "gap_count"])


def summarise_detectors(reports: Reports) -> DataFrame:
    """Return key metrics from an analysis run, one row per detector."""
    metric_dfs = [
        reports["completeness"].select(*SERIES_KEY, "points_per_second"),
        reports["recent_flow"].select(
            *SERIES_KEY,
            *[
                F.col(name).alias(f"recent_{name}")
                for name in ("records", "avg_flow", "max_flow")
            ],
        ),
        reports["speed_estimates"].select(*SERIES_KEY, "speed_estimate"),
        reports["gaps"]
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("gap_count"),
            F.max("gap_seconds").alias("longest_gap_seconds"),
        ),
        reports["rollup"]
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("bucket_count"),
            F.sum("total_vehicles").alias("total_vehicles"),
        ),
    ]
    return (
        _join_reports(*metric_dfs)
        .fillna(0, ["recent_records", "gap_count"])
        .select(
            *SERIES_KEY,
            "recent_records",
            "recent_avg_flow",
            "recent_max_flow",
            "speed_estimate",
            "gap_count",
            "longest_gap_seconds",
            "points_per_second",
            "bucket_count",
            "total_vehicles",
        )
    )


def _join_reports(*reports: DataFrame) -> DataFrame:
    return reduce(
        lambda left, right: left.join(right, list(SERIES_KEY), "left"), reports
    )


def _run_analyses(
    store: Store,
    output: str,
    narrow: Callable[[DataFrame], DataFrame],
    *more: Callable[[Reports, DataFrame], None],
) -> Reports:
    """Run the independent analyses concurrently. `narrow` filters the readings and `more` supplies extra analyses."""
    reports = Reports(output)
    readings = narrow(read_readings(store))

    def write_recent_flow_report() -> None:
        latest_time = get_latest_timestamp(store)
        reports.write(
            "recent_flow",
            compute_range_stats(
                narrow(
                    read_readings(
                        store, start=latest_time and latest_time - RECENT_WINDOW
                    )
                )
            ),
        )

    analyses = (_write_series_reports, *more)
    # Apply the settings around all writes; otherwise the first to finish would reset them for the others.
    with using_settings(store.spark, PARQUET_SETTINGS):
        run_concurrently(
            store.spark,
            [
                write_recent_flow_report,
                *[partial(analysis, reports, readings) for analysis in analyses],
            ],
        )
    log.info("wrote %s to %s", ", ".join(sorted(reports)), reports.folder)
    return reports


def _write_series_reports(reports: Reports, readings: DataFrame) -> None:
    """Write gap, completeness and estimate reports, sharing one scan for each series' row count and time range."""
    ends = saved(get_daily_endpoints(readings))
    analyses = [
        partial(_write_gap_reports, reports, readings, ends),
        partial(_write_completeness_report, reports, ends),
    ]
    run_concurrently(readings.sparkSession, analyses)
    _write_estimate_reports(reports, readings, ends, reports["gaps"])


def _write_completeness_report(reports: Reports, ends: DataFrame) -> None:
    reports.write("completeness", compute_completeness(ends, weight="records"))


def _write_estimate_reports(
    reports: Reports, readings: DataFrame, ends: DataFrame, gaps: DataFrame
) -> None:
    reports.write(
        "speed_estimates", interpolate_from_start(readings, ends=ends, gaps=gaps)
    )


def _write_gap_reports(reports: Reports, readings: DataFrame, ends: DataFrame) -> None:
    # Only series with a day above the GROUP_ROWS limit get finer slices, so only those need to be profiled again.
    skewed_ids = get_pushdown_ids(
        ends.filter(F.col("records") > GROUP_ROWS.of(readings.sparkSession))
    )
    slices = plan_time_slices(select_range(readings, skewed_ids))
    gaps = reports.write("gaps", suggest_fill(find_gaps(readings, slices=slices)))
    reports.write("longest_gaps", longest_gaps(gaps))


def _write_rollup_reports(reports: Reports, readings: DataFrame) -> None:
    rollup = reports.write("rollup", downsample(readings))
    reports.write("latest_rollup", get_latest_buckets(rollup))
    reports.write("row_reduction", compute_row_reduction(rollup))
