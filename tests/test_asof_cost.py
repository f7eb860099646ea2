"""Test the shuffle and materialisation cost of as-of lookups with too many targets to broadcast."""

import re
from unittest.mock import patch

from loopwise.operators import asof
from loopwise.plans.workspace import saved
from loopwise.session import GROUP_ROWS, using_settings
from tests.rows import HOUR, at, collect_multiset, reading, table
from tests.test_plan_shapes import get_executed_plan

READINGS = [
    reading("a", 1_000 * step, speed=float(step + delta))
    for step in range(300)
    for delta in (1, 0)
]
STEPS = (7, 86, 250)
PROBE_SCHEMA = {
    "probe_id": "bigint",
    "detector_id": "string",
    "target_time": "timestamp",
}


def get_results_and_max_materialised_rows(spark, lookup_fn, *columns):
    """Return the lookup results half a step after each of `STEPS` and the largest materialised table's row count."""
    row_counts = []

    def saved_spy(df):
        df = saved(df)
        row_counts.append(df.count())
        return df

    probe_rows = [("a", at(1_000 * step + 500)) for step in STEPS]
    probes_df = table(
        spark, probe_rows, {"detector_id": "string", "target_time": "timestamp"}
    )
    with patch.object(asof, "saved", saved_spy):
        return collect_multiset(
            lookup_fn(table(spark, READINGS), probes_df), *columns
        ), max(row_counts)


def test_backward_join_materialises_only_candidate_matches(spark, as_if_huge):
    result, max_rows = get_results_and_max_materialised_rows(
        spark, lambda *dfs: asof.asof_join(*dfs, ["speed"], "before"), "speed"
    )
    assert result == {(step + 1,): 1 for step in STEPS}
    assert max_rows < len(READINGS) / 4


def test_forward_join_materialises_only_candidate_matches(spark, as_if_huge):
    result, max_rows = get_results_and_max_materialised_rows(
        spark, lambda *dfs: asof.asof_join(*dfs, ["speed"], "after"), "speed"
    )
    assert result == {(step + 2,): 1 for step in STEPS}
    assert max_rows < len(READINGS) / 4


def test_interpolation_materialises_only_candidate_matches(spark, as_if_huge):
    result, max_rows = get_results_and_max_materialised_rows(
        spark, asof.interpolate, "before_speed", "speed_estimate", "after_speed"
    )
    assert result == {(step + 1, step + 1.5, step + 2): 1 for step in STEPS}
    assert max_rows < len(READINGS) / 3


def test_forward_join_carries_one_row_per_slice_and_avoids_join_on_target_time(
    spark, as_if_huge, capsys
):
    probes_df = table(
        spark,
        [(step, "a", at(1_000 * step + 500)) for step in range(299)],
        PROBE_SCHEMA,
    )
    with patch.object(
        asof, "with_running", wraps=asof.with_running
    ) as with_running_spy:
        result_df = asof.asof_join(
            table(spark, READINGS), probes_df, ["speed"], "after"
        )
    assert collect_multiset(result_df, "probe_id", "speed") == {
        (step, step + 2): 1 for step in range(299)
    }
    assert with_running_spy.call_args.args[0].count() == 299_000 // HOUR + 1
    assert not re.search(r"Join .*target_time", get_executed_plan(result_df, capsys))


def test_interpolation_with_skewed_timestamp_shuffles_other_readings_once(
    spark, capsys
):
    skewed_rows = [reading("a", 7_600, speed=float(n)) for n in range(150)]
    probes_df = table(
        spark,
        [
            (n, "a", at(second))
            for n, second in enumerate((7_300, 7_600, 7_600, 86_500))
        ],
        PROBE_SCHEMA,
    )
    with using_settings(spark, {GROUP_ROWS.key: 100}), patch.object(
        asof, "saved", wraps=saved
    ) as saved_spy:
        result_df = asof.interpolate(table(spark, READINGS + skewed_rows), probes_df)
    assert collect_multiset(result_df, "probe_id", "speed_estimate") == {
        (0, 78.5): 1,
        (1, 149): 1,
        (2, 149): 1,
        (3, 87.5): 1,
    }
    [sliced_df] = [
        call.args[0]
        for call in saved_spy.call_args_list
        if "slice" in call.args[0].columns
    ]
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", get_executed_plan(sliced_df, capsys)
    ) == ["slice"]
