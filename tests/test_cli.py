"""End-to-end CLI tests covering XML ingestion, reporting and store maintenance."""

import re

import pyarrow.parquet as pq
import pytest

from loopwise.cli import main
from loopwise.queries.catalog import QUERIES
from loopwise.sources.tables import ARCHIVE, HOURLY_SKETCHES, READINGS
from loopwise.streaming.aggregates import LIVE_DEVIATION
from tests.rows import DAY, at
from tests.xml_samples import make_xml_document

REPORTS = [
    "completeness",
    "detectors",
    "gaps",
    "latest_rollup",
    "longest_gaps",
    "recent_flow",
    "refused_files",
    "rollup",
    "row_reduction",
    "speed_estimates",
]


def run(*args):
    main([str(arg) for arg in args])


def test_store_lifecycle(store, tmp_path, capsys):
    (tmp_path / "xml").mkdir()
    daily_readings_xml = make_xml_document(
        *[f'begin="{n * DAY}" id="north" speed="{n}"' for n in range(3)]
    )
    (tmp_path / "xml" / "output.xml").write_text(daily_readings_xml)
    run(
        "run",
        store.location,
        tmp_path / "xml",
        tmp_path / "reports",
        "--start",
        "2024-01-01",
    )
    (report_dir,) = (tmp_path / "reports").iterdir()
    assert sorted(path.name for path in report_dir.iterdir()) == REPORTS
    assert pq.read_table(report_dir / "longest_gaps")["fill_speed"].to_pylist() == [
        0.5,
        1.5,
    ]

    run("refresh", store.location)
    run("expire", store.location, "--now", "2024-01-16")
    assert re.search(
        r"1 folders with (\d+) bytes .*\n +\1 .*day=2024-01-01\n",
        capsys.readouterr().out,
    )
    run(
        "archive", store.location, "--now", "2024-01-04T00:00:00+00:00", "--age-days", 1
    )
    assert (store.days(ARCHIVE), store.days(READINGS)) == (
        [at(DAY).date()],
        [at(2 * DAY).date()],
    )
    assert len(store.days(HOURLY_SKETCHES)) == 3

    capsys.readouterr()
    run("obsolete", store.location)
    assert [line.rpartition("=")[2] for line in capsys.readouterr().out.split()] == [
        "2024-01-01",
        "2024-01-02",
    ]


def verify_printed_reports(capsys):
    """Verify the row counts printed by the last command and return its reports, keyed by name."""
    reports = {}
    for name, count, path in re.findall(
        r"(\w+): (\d+) rows in (?:file:)?(.*)", capsys.readouterr().out
    ):
        reports[name] = pq.read_table(path).to_pylist()
        assert len(reports[name]) == int(count)
    return reports


def test_reports_include_all_rows_and_queries_do_not_modify_store(
    store, tmp_path, capsys
):
    for n in range(30):
        # Synthetic files, half of which are deliberately truncated.
        text = make_xml_document(
            f'begin="0" id="d{n}" speed="10" flow="{n}"',
            f'begin="300" id="d{n}" speed="20"',
        )
        (tmp_path / f"{n}.xml").write_text(text)
        (tmp_path / f"{n} cut.xml").write_text(text[:-3])
    run("ingest", store.location, tmp_path, "--start", "2024-01-01")
    reports = verify_printed_reports(capsys)
    assert (len(reports["refused_files"]), len(reports["rows_per_detector"])) == (
        30,
        30,
    )
    run("rechunk", store.location, 7)
    manifest_before = store.manifest()
    run("status", store.location, "--reports", tmp_path / "reports")
    assert len(verify_printed_reports(capsys)["rows_per_detector"]) == 30

    run("ask", store.location, tmp_path / "reports", "d7", "unknown")
    reports = verify_printed_reports(capsys)
    assert sorted(tuple(row.values()) for row in reports["answers"]) == [
        ("d7", 2, at(0), 7, 15, 1, at(0), 300),
        ("unknown", 0, None, None, None, 0, None, None),
    ]
    assert [row["detector_id"] for row in reports["longest_gaps"]] == ["d7"]
    assert store.manifest() == manifest_before


def test_follow_deviation_requires_data_dir_and_writes_results(store, sample_dir):
    feed_path = f"{sample_dir}/reading_feed.parquet"
    with pytest.raises(SystemExit, match="needs --data-dir"):
        run("follow", "deviation", store.location, feed_path)
    run("follow", "deviation", store.location, feed_path, "--data-dir", sample_dir)
    assert store.days(LIVE_DEVIATION)


def test_lists_queries_and_writes_query_output(spark, sample_dir, tmp_path, capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    run("query", "latest_rollup_rows", sample_dir, "--output", tmp_path / "result")
    assert pq.read_table(tmp_path / "result").num_rows == 10
