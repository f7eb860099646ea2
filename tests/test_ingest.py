"""Test XML ingestion against a pure Python reference loader.

All XML written here, including the corrupt input, is synthetic test data.
"""

import os
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from loopwise.jobs.ingest import (
    LoadReport,
    load_files,
    load_folder,
    reconcile_ledger,
    refused_files,
    count_rows_since,
)
from loopwise.queries import loading, runs, streams
from loopwise.schemas import INPUT_TABLES
from loopwise.session import BATCH_BYTES, FILE_SPLIT_BYTES, using_settings
from loopwise.sources import xml_scan
from loopwise.sources.store import Store
from loopwise.sources.tables import QUARANTINE, READINGS
from loopwise.sources.xml_folder import stream_folder
from loopwise.sources.xml_scan import split_document, read_intervals
from loopwise.streaming.intake import file_ingest_job
from tests.faults import Stopped, stopping_at_publication
from tests.rows import at, collect_multiset, read_input_rows, table, collect_tuples
from tests.xml_samples import (
    EDGE_CASE_TEXTS,
    make_xml_document,
    get_expected_readings,
    parse,
    status,
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir):
    return read_input_rows(data_dir, "detector_files")


def group_readings(readings, bucket_fn):
    groups = defaultdict(list)
    for time, detector_id, _, flow, _, _, _, entered in readings:
        groups[bucket_fn(time), detector_id].append((time, flow, entered))
    return [(*key, *zip(*rows, strict=True)) for key, rows in groups.items()]


def make_file_table(spark, *texts):
    return table(
        spark,
        [(n, f"{n}.xml", at(0), text) for n, text in enumerate(texts)],
        INPUT_TABLES["detector_files"],
    )


def test_raw_records_match_reference_parser(spark, data_dir, files):
    expected = Counter(
        (file["file_id"], *record.texts)
        for file in files
        for record in parse(file) or []
    )
    assert collect_multiset(loading.scan_interval_records(spark, data_dir)) == expected


def test_each_file_loads_atomically(spark, data_dir, files):
    assert collect_multiset(loading.ingest_detector_files(spark, data_dir)) == Counter(
        get_expected_readings(files)
    )


def test_append_reports_existing_loaded_and_total_row_counts(spark, data_dir, files):
    existing = Counter(
        row["detector_id"] for row in read_input_rows(data_dir, "detector_readings")
    )
    loaded = Counter(reading[1] for reading in get_expected_readings(files))
    assert sorted(
        collect_tuples(loading.append_load_report(spark, data_dir))
    ) == sorted(
        (detector_id, existing[detector_id], loaded[detector_id], total)
        for detector_id, total in (existing + loaded).items()
    )


def test_restarted_load_stores_each_file_exactly_once(spark, data_dir, files):
    expected = [
        (file["file_id"], status(parse(file)), len(get_expected_readings([file])))
        for file in files
    ]
    assert sorted(
        collect_tuples(loading.resume_interrupted_load(spark, data_dir))
    ) == sorted(expected)


def test_quarantines_malformed_files_and_invalid_records(spark, data_dir, files):
    malformed_files = Counter(
        (file["file_id"], None, None, "broken_file")
        for file in files
        if parse(file) is None
    )
    invalid_records = Counter(
        (file["file_id"], *record.texts[:2], record.reason)
        for file in files
        for record in parse(file) or []
        if record.reason
    )
    assert (
        collect_multiset(loading.quarantine_bad_intervals(spark, data_dir))
        == malformed_files + invalid_records
    )


def test_files_to_rollup_pipeline_matches_reference(spark, data_dir, files):
    buckets = group_readings(
        get_expected_readings(files),
        lambda t: t.replace(minute=t.minute // 5 * 5, second=0, microsecond=0),
    )
    assert sorted(collect_tuples(runs.run_files_to_rollup(spark, data_dir))) == [
        (
            bucket,
            detector_id,
            len(flows),
            pytest.approx(sum(flows) / len(flows)),
            max(flows),
            sum(entered),
        )
        for bucket, detector_id, _, flows, entered in sorted(buckets)
    ]


def test_streaming_ingest_matches_reference(spark, data_dir, files):
    assert sorted(
        collect_tuples(streams.stream_file_ingest(spark, data_dir))
    ) == sorted(
        (day, detector_id, len(times), min(times), max(times), sum(entered))
        for day, detector_id, times, _, entered in group_readings(
            get_expected_readings(files), lambda time: time.date()
        )
    )


def test_split_document_preserves_records_and_validity_at_any_split_size():
    def parse_text(text):
        return parse({"xml_text": text, "load_start": at(0)})

    for text, split_size in product(filter(None, EDGE_CASE_TEXTS), range(1, 90)):
        parsed_splits = [
            parse_text(split) for split in split_document(text.encode(), split_size)
        ]
        assert (
            None if parsed_splits == [None] else sum(parsed_splits, [])
        ) == parse_text(text)


def test_split_files_load_atomically(spark, awkward_dir):
    files = read_input_rows(awkward_dir, "detector_files")
    expected = [
        (file["file_id"], status(parse(file)), len(get_expected_readings([file])))
        for file in files
    ]
    with using_settings(spark, {FILE_SPLIT_BYTES.key: 20}):
        assert sorted(
            collect_tuples(loading.resume_interrupted_load(spark, awkward_dir))
        ) == sorted(expected)


def test_large_file_is_fully_read_by_multiple_tasks_unless_truncated(spark):
    text = make_xml_document(*[f'begin="{n}" id="{"é" * 20}"' for n in range(45_000)])
    records_df = read_intervals(make_file_table(spark, text, text[:-1]))
    assert collect_multiset(records_df, "file_id", "begin_text", "id_text") == Counter(
        (0, str(n), "é" * 20) for n in range(45_000)
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        assert len(collect_multiset(records_df.select(F.spark_partition_id()))) > 1


@pytest.mark.parametrize(
    ("salvage", "stored"), [(False, ["good"]), (True, ["good", "mixed"])]
)
def test_load_reports_stored_rows_and_rejected_files(
    spark, store, as_if_huge, salvage, stored
):
    partly_valid_xml = make_xml_document(
        'begin="1" id="mixed"', 'begin="2" id="mixed" flow="12,40"'
    )
    report = load_files(
        store,
        make_file_table(
            spark, make_xml_document('begin="0" id="good"'), partly_valid_xml, "<cut"
        ),
        salvage,
    )
    assert report == LoadReport(
        files=3, refused_files=2, loaded_rows=len(stored), quarantined_rows=2
    )
    assert (
        sorted(
            detector_id
            for (detector_id,) in collect_tuples(store.read(READINGS), "detector_id")
        )
        == stored
    )
    assert collect_multiset(refused_files(store), "file_name", "status") == {
        ("1.xml", "invalid"): 1,
        ("2.xml", "broken"): 1,
    }
    assert collect_multiset(store.read(QUARANTINE), "flow_text", "reason") == {
        ("12,40", "bad_metric"): 1,
        (None, "broken_file"): 1,
    }


def test_interrupted_load_commits_nothing_and_reload_is_idempotent(spark, store):
    files_df = make_file_table(
        spark, make_xml_document('begin="0" id="a"', 'begin="90000" id="a"'), None
    )
    with stopping_at_publication(), pytest.raises(Stopped):
        load_files(store, files_df)
    reopened_store = Store(spark, store.location)
    assert reopened_store.read(READINGS).isEmpty()

    load_files(reopened_store, files_df)
    committed_manifest = reopened_store.manifest()
    assert load_files(reopened_store, files_df) == LoadReport()
    assert reopened_store.manifest() == committed_manifest
    assert sorted(collect_tuples(reconcile_ledger(reopened_store))) == [
        (0, "loaded", 2),
        (1, "broken", 0),
    ]


def test_files_without_timestamp_in_name_use_given_start_or_mtime(store, tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    (folder / "notes.txt").write_text("not a detector file")
    xml_path = folder / "output.xml"
    for mtime_offset, start in ((50, at(1000)), (2000, None)):
        xml_path.write_text(
            make_xml_document(f'begin="1.5" id="a" flow="{mtime_offset}"')
        )
        os.utime(xml_path, (at(mtime_offset).timestamp(),) * 2)
        assert load_folder(store, str(folder), start) == LoadReport(
            files=1, loaded_rows=1
        )
    assert sorted(collect_tuples(store.read(READINGS), "reading_time")) == [
        (at(1001.5),),
        (at(2001.5),),
    ]
    xml_path.touch()
    assert load_folder(store, str(folder)) == LoadReport()


@pytest.mark.parametrize("as_stream", [False, True])
def test_load_uses_declared_encoding_rejects_empty_files_and_deduplicates_file_ids(
    spark, store, tmp_path, as_stream
):
    def make_xml_with_encoding(encoding):
        return f"""<?xml version="1.0" encoding='{encoding}'?><d><interval begin="1" id="Süd"/></d>"""

    valid_files = {
        name: make_xml_with_encoding(name).encode(name)
        for name in ("UTF-8", "ISO-8859-1", "UTF-16", "UTF-16BE", "GB18030")
    }
    duplicate_files = {
        f"7@2024010{day}T000000.000000Z": valid_files["UTF-8"] for day in (1, 2)
    }
    malformed_files = {
        "no bytes": b"",
        "unknown": make_xml_with_encoding("none").encode(),
        "lying": make_xml_with_encoding("UTF-8").encode("latin-1"),
    }
    folder = tmp_path / "in box"
    folder.mkdir()
    for name, content in (valid_files | duplicate_files | malformed_files).items():
        (folder / f"{name}.xml").write_bytes(content)
    with using_settings(spark, {FILE_SPLIT_BYTES.key: 100}):
        if as_stream:
            file_ingest_job(str(folder)).run(
                stream_folder(spark, str(folder), at(0)), store
            )
        else:
            load_folder(store, str(folder), at(0))
    assert collect_multiset(store.read(READINGS), "detector_id", "reading_time") == {
        ("Süd", at(1)): len(valid_files) + 1
    }
    assert collect_multiset(refused_files(store), "file_name", "status") == Counter(
        (f"{name}.xml", "broken") for name in malformed_files
    )


@pytest.mark.parametrize("source", ["table", "folder"])
def test_interrupted_load_preserves_committed_batches(spark, store, tmp_path, source):
    texts = [make_xml_document(f'begin="{n}" id="d{n % 2}"') for n in range(10, 30)]
    folder = tmp_path / "xml"
    folder.mkdir()
    for n, text in enumerate(texts):
        (folder / f"{n}.xml").write_text(text)

    def load():
        return (
            load_files(store, make_file_table(spark, *texts))
            if source == "table"
            else load_folder(store, str(folder))
        )

    with using_settings(spark, {BATCH_BYTES.key: 10 * len(texts[0])}):
        with stopping_at_publication(2), pytest.raises(Stopped):
            load()
        partial_manifest = store.manifest()
        committed_count = store.read(READINGS).count()
        assert 0 < committed_count < 20
        assert load() == LoadReport(
            files=20 - committed_count, loaded_rows=20 - committed_count
        )
    existing, loaded, totals = zip(
        *collect_tuples(count_rows_since(store, partial_manifest).drop("detector_id")),
        strict=True,
    )
    assert (sum(existing), sum(loaded), totals) == (
        committed_count,
        20 - committed_count,
        (10, 10),
    )


def test_small_files_are_parsed_without_a_shuffle(spark):
    xml_col = F.lit(make_xml_document('begin="1" id="a"')).alias("xml_text")
    records_df = read_intervals(
        spark.range(5, numPartitions=5).select(F.col("id").alias("file_id"), xml_col)
    )
    assert sorted(
        collect_tuples(records_df.select("file_id", F.spark_partition_id()))
    ) == [(n, n) for n in range(5)]


def test_parser_input_batch_size_is_bounded(spark, monkeypatch):
    original_scan = xml_scan._scan_batches

    def scan_with_size_check(batches, encoded):
        for batch in batches:
            if batch.nbytes > 5 * 2**20:
                raise ValueError(f"a batch of {batch.nbytes} bytes")
            yield from original_scan([batch], encoded)

    monkeypatch.setattr(xml_scan, "_scan_batches", scan_with_size_check)
    xml_col = F.concat(
        F.lit('<d><interval id="'),
        "id",
        F.lit('"/>'),
        F.repeat(F.lit(" "), 100_000),
        F.lit("</d>"),
    )
    files_df = (
        spark.newSession()
        .range(200, numPartitions=1)
        .select(F.col("id").alias("file_id"), xml_col.alias("xml_text"))
    )
    assert collect_multiset(read_intervals(files_df), "file_id", "id_text") == {
        (n, str(n)): 1 for n in range(200)
    }
