"""Tests for the store and its maintenance jobs: layout, partition pruning, restarts, and which files are modified."""

from itertools import pairwise
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loopwise.functions.clock import WEEK
from loopwise.jobs import upkeep
from loopwise.jobs.analysis import run_all
from loopwise.jobs.merge import merge_feed, read_readings_with_origin
from loopwise.jobs.readings import append_readings, create_store, read_readings
from loopwise.jobs.summaries import (
    GRAIN_WIDTHS,
    GRAIN_TABLES,
    read_grains,
    refresh_grains,
    refresh_rollup,
    refresh_sketches,
)
from loopwise.operators.rollups import downsample, build_rollup_report
from loopwise.queries.upkeep import compact_store
from loopwise.schemas import ARRIVAL, READING
from loopwise.session import STEP_BYTES, using_settings
from loopwise.sources.folders import Folder
from loopwise.sources.inputs import read_history, read_input
from loopwise.sources.store import Change, ConcurrentModificationError, Store
from loopwise.sources.tables import FIVE_MINUTE_ROLLUP, HOURLY_SKETCHES, READINGS
from tests.faults import Stopped, stopping_at_publication
from tests.rows import (
    DAY,
    HOUR,
    make_arrival,
    at,
    collect_multiset,
    read_input_rows,
    reading,
    table,
    collect_tuples,
)

HISTORY = [
    reading(name, day * DAY + hour * HOUR, flow=100 * hour, n_veh_entered=day)
    for hour in (0, 23, 12, 12)
    for name in ("b", "a", "B")
    for day in range(4)
]


def day(offset):
    return at(offset * DAY).date()


def files(df):
    return sorted(Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())


def get_files_by_day(store, stored_table=READINGS):
    return {
        partition_day: files(store.read(stored_table, [partition_day]))
        for partition_day in store.days(stored_table)
    }


def get_changed_days(before, after):
    return sorted(
        partition_day
        for partition_day in before | after
        if before.get(partition_day) != after.get(partition_day)
    )


def read_sort_keys(file):
    return [
        (row["detector_id"], at(0) - row["reading_time"])
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


@pytest.fixture
def history(spark):
    return table(spark, HISTORY)


@pytest.fixture
def filled(store, history):
    create_store(store, history)
    return store


def test_daily_chunks_match_schema_and_are_sorted_by_detector_then_time_descending(
    filled,
):
    assert filled.days(READINGS) == [day(n) for n in range(4)]
    for file in files(filled.read(READINGS)):
        assert read_sort_keys(file) == sorted(read_sort_keys(file))
        assert pq.read_schema(file).names == list(READING)
        assert pq.read_metadata(file).row_group(0).column(0).statistics.has_min_max


def test_create_store_overwrites_existing_store(spark, filled, history):
    create_store(Store(spark, filled.location), history)
    assert collect_multiset(filled.read(READINGS), *READING) == collect_multiset(
        history
    )
    create_store(filled)
    assert filled.read(READINGS).drop("day").dtypes == list(READING.items())
    assert filled.read(READINGS).isEmpty()


@pytest.mark.parametrize(
    "row", [reading(None, 0), reading("x" * 51, 0), {"detector_id": "timeless"}]
)
def test_invalid_row_fails_entire_write(spark, filled, history, row):
    with pytest.raises(Exception, match="table readings requires"):
        create_store(filled, table(spark, [reading("ü" * 50, 0), row]))
    assert collect_multiset(filled.read(READINGS), *READING) == collect_multiset(
        history
    )


def test_time_range_read_prunes_partitions(filled):
    readings_df = read_readings(filled, at(DAY + 23 * HOUR), at(2 * DAY))
    assert [file.parent.name for file in files(readings_df)] == [
        f"day={day(1)}",
        f"day={day(2)}",
    ]
    assert readings_df.count() == 6


def test_concurrent_modification_is_rejected(spark, filled, history):
    with pytest.raises(ConcurrentModificationError), filled.change() as change:
        change.drop(READINGS)
        append_readings(Store(spark, filled.location), history)
    assert filled.read(READINGS).count() == 2 * len(HISTORY)


def test_sweep_deletes_only_files_from_same_run(spark, filled):
    before = get_files_by_day(filled)
    reopened = Store(spark, filled.location)
    for offset, run_store in enumerate((filled, reopened)):
        with run_store.change() as change:
            change.drop(READINGS, [day(offset)])
        run_store.sweep()
    assert [
        partition_day for partition_day, paths in before.items() if paths[0].exists()
    ] == [day(1), day(2), day(3)]
    assert reopened.obsolete_folders() == [f"file:{before[day(1)][0].parent}"]


def test_large_partition_is_written_in_parallel_and_compacted_into_non_overlapping_files(
    spark, store
):
    skewed_df = table(
        spark,
        [
            reading("hot" if n % 3 else f"cold {n}", n * 7919 % DAY, flow=n)
            for n in range(20_000)
        ],
    )
    small_task_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, small_task_settings):
        append_readings(store, skewed_df)
        assert len(files(store.read(READINGS))) > 1
        upkeep.compact(store)
    keys_per_file = sorted(read_sort_keys(file) for file in files(store.read(READINGS)))
    assert len(keys_per_file) > 1
    assert all(first[-1] <= second[0] for first, second in pairwise(keys_per_file))


def test_compaction_resumes_after_failure_and_skips_compacted_days(
    spark, filled, history
):
    append_readings(filled, history)
    with stopping_at_publication(2), pytest.raises(Stopped):
        upkeep.compact(filled, days_per_step=3)
    restarted = Store(spark, filled.location)
    assert collect_multiset(restarted.read(READINGS), *READING) == collect_multiset(
        history.union(history)
    )

    assert [result[:3] for result in upkeep.compact(restarted)] == [(day(3), 2, 1)]
    assert upkeep.compact(restarted) == []
    assert collect_multiset(restarted.read(READINGS), *READING) == collect_multiset(
        history.union(history)
    )
    for file in files(restarted.read(READINGS)):
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
        assert read_sort_keys(file) == sorted(read_sort_keys(file))


def test_compaction_is_not_committed_on_row_count_mismatch(filled, monkeypatch):
    def compact_with_row_loss(change, stored_table, chunks):
        return change.replace(
            stored_table, filled.read_chunks(stored_table, chunks).distinct()
        )

    before = filled.manifest()
    monkeypatch.setattr(Change, "compact", compact_with_row_loss)
    with pytest.raises(upkeep.RowCountMismatchError):
        upkeep.compact(filled)
    filled.sweep()
    assert (filled.manifest(), filled.obsolete_folders()) == (before, [])


def test_compaction_report_has_daily_totals_and_file_stats(spark, awkward_dir):
    rows_by_day = {}
    for row in read_input_rows(awkward_dir, "detector_readings"):
        rows_by_day.setdefault(row["reading_time"].date(), []).append(row)
    report = sorted(collect_tuples(compact_store(spark, awkward_dir)))
    assert [entry[:4] for entry in report] == [
        (
            partition_day,
            len(rows),
            len({row["detector_id"] for row in rows}),
            sum(row["n_veh_entered"] or 0 for row in rows),
        )
        for partition_day, rows in sorted(rows_by_day.items())
    ]
    assert all(
        before >= after == 1 and min(sizes) > 0
        for before, after, *sizes in (entry[4:] for entry in report)
    )


@pytest.mark.parametrize(("now", "due"), [(9 * DAY - 0.000001, [0]), (9 * DAY, [0, 1])])
@pytest.mark.parametrize(
    "policy",
    [upkeep.compact_older_than, upkeep.drop_older_than, upkeep.archive_older_than],
)
def test_policies_affect_only_days_entirely_before_cutoff_and_are_idempotent(
    filled, policy, now, due
):
    before = get_files_by_day(filled)
    policy(filled, at(now), WEEK)
    assert get_changed_days(before, get_files_by_day(filled)) == [day(n) for n in due]
    manifest = filled.manifest()
    assert policy(filled, at(now), WEEK) == []
    assert filled.manifest() == manifest


def test_archiving_includes_late_readings_without_double_counting(spark, filled):
    def get_first_day_totals():
        totals_df = upkeep.compute_daily_totals(filled).filter(
            (F.col("day") == day(0)) & (F.col("detector_id") == "a")
        )
        return collect_tuples(totals_df, "tier", "stored_rows", "records", "avg_flow")[
            0
        ]

    with stopping_at_publication(), pytest.raises(Stopped):
        upkeep.archive_older_than(filled, at(8 * DAY))
    assert get_first_day_totals() == ("raw", 4, 4, 1175)
    upkeep.archive_older_than(filled, at(8 * DAY))
    append_readings(filled, table(spark, [reading("a", 1, flow=300)]))
    assert get_first_day_totals() == ("mixed", 4, 5, 1000)
    upkeep.archive_older_than(filled, at(8 * DAY))
    assert get_first_day_totals() == ("rollup", 3, 5, 1000)


def test_rollup_refresh_recomputes_only_days_with_new_readings(spark, filled):
    refresh_rollup(filled)
    before = get_files_by_day(filled, FIVE_MINUTE_ROLLUP)
    append_readings(
        filled, table(spark, [reading("a", DAY + 1, flow=7), reading("new", 9 * DAY)])
    )
    upkeep.compact(filled)
    assert refresh_rollup(Store(spark, filled.location)) == [day(1), day(9)]
    assert get_changed_days(before, get_files_by_day(filled, FIVE_MINUTE_ROLLUP)) == [
        day(1),
        day(9),
    ]
    assert refresh_rollup(filled) == []
    assert collect_multiset(
        build_rollup_report(filled.read(FIVE_MINUTE_ROLLUP))
    ) == collect_multiset(downsample(filled.read(READINGS)))


def test_late_reading_propagates_to_weekly_rollup_after_interrupted_refresh(
    spark, filled
):
    refresh_grains(filled)
    append_readings(
        filled, table(spark, [reading("a", 2 * DAY, flow=7), reading("a", 7 * DAY)])
    )
    with stopping_at_publication(2), pytest.raises(Stopped):
        refresh_grains(filled)
    refresh_grains(filled)
    assert collect_multiset(
        build_rollup_report(filled.read(GRAIN_TABLES["week"]))
    ) == collect_multiset(downsample(filled.read(READINGS), WEEK))


@pytest.mark.parametrize(
    ("policy", "chunk_days"),
    [(upkeep.drop_older_than, 1), (upkeep.archive_older_than, 2)],
)
def test_summaries_include_readings_removed_by_retention(
    spark, store, policy, chunk_days
):
    def refresh_summaries():
        refresh_rollup(store)
        refresh_grains(store)
        refresh_sketches(store)

    late_readings = [reading("a", 12 * HOUR + n, flow=n) for n in range(4)]
    create_store(store, table(spark, HISTORY), chunk_days)
    refresh_summaries()
    # The retention policy drops the first and third late readings before any refresh has processed them.
    for row, action in zip(
        late_readings,
        [lambda: policy(store, at(10 * DAY), WEEK), refresh_summaries] * 2,
        strict=True,
    ):
        append_readings(store, table(spark, [row]))
        action()

    all_readings_df = table(spark, HISTORY + late_readings)
    assert store.read(READINGS).count() < len(HISTORY)
    for grain, width in GRAIN_WIDTHS.items():
        assert collect_multiset(
            build_rollup_report(read_grains(store, [grain]))
        ) == collect_multiset(downsample(all_readings_df, width))
    sketch_df = store.read(HOURLY_SKETCHES).filter(F.col("hour_start") == at(12 * HOUR))
    assert collect_tuples(
        sketch_df.select("records", F.hll_sketch_estimate("detectors"))
    ) == [(6 + len(late_readings), 3)]
    manifest = store.manifest()
    refresh_summaries()
    assert store.manifest() == manifest


def test_maintenance_resumes_after_failure_and_is_idempotent(filled, history):
    with stopping_at_publication(5), pytest.raises(Stopped):
        upkeep.run_maintenance(filled, at(15 * DAY), age=WEEK, keep=2 * WEEK)
    upkeep.run_maintenance(filled, at(15 * DAY))
    assert (filled.days(READINGS), upkeep.find_uncompacted_days(filled)) == (
        [day(1), day(2), day(3)],
        [],
    )
    assert collect_multiset(
        build_rollup_report(filled.read(FIVE_MINUTE_ROLLUP))
    ) == collect_multiset(downsample(history))
    manifest = filled.manifest()
    upkeep.run_maintenance(filled, at(15 * DAY))
    assert filled.manifest() == manifest


def test_appends_reads_merges_and_retention_use_new_chunk_width(spark, filled, history):
    with stopping_at_publication(), pytest.raises(Stopped):
        upkeep.rechunk(filled, 7)
    assert filled.days(READINGS) == [day(n) for n in range(4)]
    upkeep.rechunk(filled, 7)
    assert collect_multiset(filled.read(READINGS), *READING) == collect_multiset(
        history
    )
    assert all(
        read_sort_keys(file) == sorted(read_sort_keys(file))
        for file in files(filled.read(READINGS))
    )

    reopened = Store(spark, filled.location)
    append_readings(reopened, table(spark, [reading("a", 9 * DAY)]))
    merge_feed(
        reopened,
        table(spark, [make_arrival(1, 0, reading("a", 9 * DAY, flow=5))], ARRIVAL),
    )
    assert reopened.days(READINGS) == [day(0), day(7)]
    assert collect_tuples(read_readings(reopened, at(8 * DAY)), "flow") == [(5,)]
    assert upkeep.drop_older_than(reopened, at(20 * DAY), WEEK) == [day(0)]


def test_compaction_steps_respect_byte_limit_and_report_obsolete_folders(spark, filled):
    before = filled.manifest()
    with using_settings(spark, {STEP_BYTES.key: 1}):
        results = upkeep.compact(filled, [day(0), day(1)])
    assert filled.manifest().version == before.version + 2
    obsolete_sizes = filled.retired_since(before)
    assert list(obsolete_sizes) == filled.obsolete_folders()
    assert all(
        size >= result.bytes_before
        for size, result in zip(obsolete_sizes.values(), results, strict=True)
    )


def test_latest_manifest_version_is_found_with_few_file_lookups(
    spark, store, monkeypatch
):
    lookups, is_file = [], Folder.is_file
    for version in range(1, 101):
        with store.change() as change:
            change.record_batch("stream", version)
        assert Store(spark, store.location).manifest().version == version
    monkeypatch.setattr(
        Folder,
        "is_file",
        lambda folder, name: lookups.append(name) or is_file(folder, name),
    )
    assert Store(spark, store.location).manifest() == store.manifest()
    assert 0 < len(lookups) < 16


def test_merge_keeps_latest_arrival_across_runs(spark, filled):
    def make_feed(arrival_id, flow):
        return table(
            spark,
            [make_arrival(arrival_id, 5 * DAY, reading("a", 12 * HOUR, flow=flow))],
            ARRIVAL,
        )

    def get_merged_rows():
        return collect_tuples(
            read_readings_with_origin(filled).filter(F.col("origin") != "kept"),
            "flow",
            "origin",
        )

    before = get_files_by_day(filled)
    with stopping_at_publication(), pytest.raises(Stopped):
        merge_feed(filled, make_feed(2, 20))
    assert get_files_by_day(filled) == before

    merge_feed(filled, make_feed(2, 20))
    assert get_changed_days(before, get_files_by_day(filled)) == [day(0)]
    assert merge_feed(filled, make_feed(2, 20).union(make_feed(1, 10))) == []
    assert get_merged_rows() == [(20, "updated")]
    merge_feed(filled, make_feed(3, None))
    assert get_merged_rows() == [(None, "updated")]


def test_failed_stage_aborts_downstream_stages(spark, store, sample_dir, tmp_path):
    create_store(store, read_history(spark, sample_dir))
    with stopping_at_publication(2), pytest.raises(Stopped):
        run_all(
            store,
            read_input(spark, sample_dir, "detector_files"),
            str(tmp_path / "reports"),
        )
    assert store.read(READINGS).isEmpty()
    assert not (tmp_path / "reports").exists()
