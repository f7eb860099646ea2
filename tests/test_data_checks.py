"""Test data quality checks on synthetic readings with manually injected faults."""

from loopwise.queries import quality, roads, streams
from tests.rows import (
    DAY,
    HOUR,
    make_arrival,
    at,
    reading,
    collect_tuples,
    write_tables,
)


def test_detects_shifted_reloads_but_ignores_exact_duplicates_and_stuck_values(
    spark, tmp_path
):
    def make_run(detector_id, start):
        return [
            reading(detector_id, start + 7 * n, speed=10 + n, flow=60)
            for n in range(20)
        ]

    starts = {
        "once": [0],
        "repeated": [0, 0],
        "twice": [0, 500.5],
        "thrice": [0, HOUR, 3 * DAY],
    }
    rows = [
        row
        for detector_id, times in starts.items()
        for start in times
        for row in make_run(detector_id, start)
    ]
    rows += [reading("stuck", n, speed=12, flow=60) for n in range(50)]
    assert sorted(
        collect_tuples(
            quality.shifted_reloads(
                spark, write_tables(tmp_path, detector_readings=rows)
            )
        )
    ) == [
        ("thrice", at(0).date(), HOUR, 20, at(0), at(133)),
        ("thrice", at(0).date(), 3 * DAY - HOUR, 20, at(HOUR), at(HOUR + 133)),
        ("twice", at(0).date(), 500.5, 20, at(0), at(133)),
    ]


def test_detects_undercounting_without_false_positives_from_duplicate_rows(
    spark, tmp_path
):
    counts = {
        "a up": 10,
        "a down": 10,
        "b up": 10,
        "b down": 5,
        "quiet up": 2,
        "quiet down": 1,
    }
    rows = [
        reading(detector_id, 60 * n, n_veh_entered=count)
        for detector_id, count in counts.items()
        for n in range(30)
    ]
    rows += [row for row in rows if row["detector_id"] in ("a up", "b down")]
    detectors = [
        (
            detector_id,
            detector_id.split()[0],
            0.0 if "up" in detector_id else 90.0,
            60.0,
        )
        for detector_id in counts
    ]
    result_df = roads.undercounting_detectors(
        spark, write_tables(tmp_path, detector_readings=rows, detectors=detectors)
    )
    assert collect_tuples(result_df) == [
        ("b down", "b up", at(0).date(), 150, 300, 0.5)
    ]


def test_id_is_misspelt_only_if_exactly_one_registered_id_matches(spark, tmp_path):
    detectors = [
        (detector_id, "lane", 0.0, 1.0) for detector_id in ("north", "twin", "Twin")
    ]
    rows = [
        reading(detector_id, n)
        for n, detector_id in enumerate(
            [" NORTH", "north", " NORTH", "nor th", "TWIN", "Twin"]
        )
    ]
    result_df = quality.misspelt_detector_ids(
        spark, write_tables(tmp_path, detector_readings=rows, detectors=detectors)
    )
    assert collect_tuples(result_df) == [(" NORTH", "north", 2, at(0), at(2))]


def test_backfill_adds_each_late_reading_once_to_its_event_date(spark, tmp_path):
    times = [
        (3 * DAY, 3 * DAY + 5),
        (3 * DAY + 1, 3 * DAY + 2 * HOUR),
        (10, 3 * DAY),
        (10, 3 * DAY + 9),
    ]
    feed = [
        make_arrival(n, received, reading("d", time, n_veh_entered=2**n))
        for n, (time, received) in enumerate(times)
    ]
    assert sorted(
        collect_tuples(
            streams.backfill_late_readings(
                spark, write_tables(tmp_path, reading_feed=feed)
            )
        )
    ) == [
        (at(0).date(), 2, 1, at(10), at(10), 12),
        (at(3 * DAY).date(), 2, 1, at(3 * DAY), at(3 * DAY + 1), 3),
    ]
