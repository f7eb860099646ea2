"""Test as-of lookups against a brute-force search, under each size-dependent execution plan."""

import random

import pytest
from pyspark.sql import functions as F

from loopwise.operators.asof import asof_join, interpolate
from loopwise.plans.workspace import create_local_df
from loopwise.session import GROUP_ROWS, using_settings
from tests.awkward import LARGE_DATA_SETTINGS
from tests.rows import DAY, at, collect_multiset, reading, table

PLAN_SETTINGS = {
    "whole series": {},
    "sliced series": {GROUP_ROWS.key: 100},
    "no broadcast": LARGE_DATA_SETTINGS,
}


@pytest.mark.parametrize(
    ("plan", "targets"),
    [("whole series", 1), ("whole series", 63), *[(p, 64) for p in PLAN_SETTINGS]],
)
def test_each_target_gets_the_nearest_reading_on_both_sides(spark, plan, targets):
    rng = random.Random(targets)
    rows = [
        (rng.choice("ab"), 1_800 * rng.randrange(20, 380), float(rng.randrange(9)))
        for _ in range(400)
    ]
    probe_rows = [("a", 1_800 * step) for step in rng.sample(range(400), targets)]
    readings_df = create_local_df(
        spark, rows, {"detector_id": "string", "second": "bigint", "speed": "double"}
    )
    probes_df = create_local_df(
        spark, probe_rows, {"detector_id": "string", "second": "bigint"}
    )
    time_col = F.timestamp_seconds("second")
    with using_settings(spark, PLAN_SETTINGS[plan]):
        result = interpolate(
            readings_df.withColumn("reading_time", time_col),
            probes_df.withColumn("target_time", time_col),
        )
        result = result.select(
            "second",
            F.unix_seconds("before_time"),
            "before_speed",
            F.unix_seconds("after_time"),
            "after_speed",
        ).collect()

    speeds = dict(
        sorted((second, speed) for detector, second, speed in rows if detector == "a")
    )
    expected = []
    for _, target in sorted(probe_rows):
        before = max((second for second in speeds if second <= target), default=None)
        after = min((second for second in speeds if second >= target), default=None)
        expected.append((target, before, speeds.get(before), after, speeds.get(after)))
    assert sorted(map(tuple, result)) == expected


@pytest.mark.parametrize("copies", [2, 150])
def test_asof_join_preserves_all_probe_rows_and_columns(spark, as_if_huge, copies):
    readings_df = table(
        spark, [reading("a", 10, speed=1.0), reading("a", 9 * DAY, speed=2.0)]
    )
    expected = {
        ("near", "a", at(5), 1.0): copies,
        ("exact", "a", at(10), 1.0): 1,
        ("far", "a", at(11), 2.0): copies,
        ("between", "a", at(4 * DAY), 2.0): 1,
        ("late", "a", at(10 * DAY), None): 1,
        ("unknown", "b", at(5), None): 1,
        ("no time", "a", None, None): 2,
        (None, None, at(5), None): 2,
    }
    probe_rows = [row[:3] for row, count in expected.items() for _ in range(count)]
    probes_df = table(
        spark,
        probe_rows,
        {"slice": "string", "detector_id": "string", "target_time": "timestamp"},
    )
    result_df = asof_join(readings_df, probes_df, ["speed"], "after")
    assert collect_multiset(result_df, *probes_df.columns, "speed") == expected


def test_finds_nearest_readings_in_and_around_subsecond_burst(spark):
    reading_millis = [-5_000, *range(0, 1_000, 4), 9_000]
    readings_df = table(
        spark,
        [
            reading("a", ms / 1_000, speed=float(ms - delta))
            for ms in reading_millis
            for delta in (1, 0)
        ],
    )
    target_millis = [-1, *range(0, 1_000, 7), 7, 1_000]
    probes = [(ms, "a", at(ms / 1_000)) for ms in target_millis]
    probes = table(
        spark,
        probes,
        {"ms": "bigint", "detector_id": "string", "target_time": "timestamp"},
    )
    with using_settings(spark, PLAN_SETTINGS["sliced series"]):
        result = collect_multiset(
            interpolate(readings_df, probes), "ms", "before_speed", "after_speed"
        )
    expected = [
        (
            t,
            max(ms for ms in reading_millis if ms <= t),
            min(ms for ms in reading_millis if ms >= t),
        )
        for t in target_millis
    ]
    assert sorted(result.elements()) == sorted(expected)
