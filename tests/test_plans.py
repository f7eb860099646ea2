"""Tests that the shared plan building blocks match brute-force results and distribute work evenly."""

import statistics
from collections import Counter
from itertools import accumulate, combinations_with_replacement
from random import Random

import pytest
from pyspark.sql import functions as F

from loopwise.plans.blocks import (
    BLOCK_KEY,
    explode_point_to_blocks,
    explode_range_to_blocks,
)
from loopwise.plans.graph import find_nearest_targets, with_component
from loopwise.plans.quantiles import compute_medians, percentile_rank, values_at_ranks
from loopwise.plans.skew import Lookup, replicate_rows, salted_join, plan_salting
from loopwise.plans.slices import (
    RunningAggregate,
    merge_consecutive_spans,
    plan_time_slices,
    with_adjacent,
    with_running,
)
from loopwise.session import GROUP_ROWS, using_settings
from tests.rows import DAY, HOUR, collect_multiset, reading, table, collect_tuples

NUMBER_SCHEMA = {"key": "string", "t": "bigint", "value": "bigint"}
EDGE_SCHEMA = {"a": "int", "b": "int"}


def get_max_slice_size(df, slices):
    return (
        slices.cut(df)
        .groupBy("detector_id", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_unskewed_series_use_daily_slices(spark):
    slices = plan_time_slices(table(spark, [reading("d", t) for t in range(HOUR)]))
    assert (slices.narrowest.total_seconds(), slices.piled) == (DAY, False)


def test_slices_respect_group_limit_during_short_burst(spark, as_if_huge):
    steady_rows = [
        reading(name, 60 * minute)
        for name in ("calm", "bursting")
        for minute in range(1000)
    ]
    df = table(
        spark, steady_rows + [reading("bursting", HOUR + n / 50) for n in range(3000)]
    )
    slices = plan_time_slices(df)
    assert not slices.piled
    assert get_max_slice_size(df, slices) <= 1.1 * GROUP_ROWS.of(spark)


def test_only_burst_day_is_split_and_all_summary_levels_respect_group_limit(spark):
    steady_rows = [reading("d", 1_000 * n) for n in range(5_000)]
    df = table(
        spark, steady_rows + [reading("d", HOUR + n / 6_000) for n in range(6_000)]
    )
    with using_settings(spark, {GROUP_ROWS.key: 100}):
        slices = plan_time_slices(df)
    slice_keys = collect_tuples(
        slices.cut(df).select(
            *[part.alias(f"part {n}") for n, part in enumerate(slices.parts)]
        )
    )
    assert max(Counter(slice_keys).values()) <= 100
    assert len(set(slice_keys[87:5_000])) == 57
    for depth in range(len(slices.parts)):
        assert (
            max(
                Counter(
                    prefix[:-1] for prefix in {key[: depth + 1] for key in slice_keys}
                ).values()
            )
            <= 100
        )


def test_duplicate_readings_are_flagged_without_narrowing_slices(spark, as_if_huge):
    slices = plan_time_slices(
        table(
            spark,
            [reading("d", HOUR * n) for n in range(50)] + [reading("d", 0)] * 3000,
        )
    )
    assert (slices.narrowest.total_seconds(), slices.piled) == (DAY, True)


def test_slices_respect_group_limit_with_many_dense_series(spark, as_if_huge):
    df = table(
        spark,
        [reading(f"d{n}", t) for n in range(100) for t in range(0, 5 * HOUR, 40 + n)],
    )
    assert get_max_slice_size(df, plan_time_slices(df)) <= 1.1 * GROUP_ROWS.of(spark)


def test_salted_lookup_distributes_hot_key_across_partitions(spark, as_if_huge):
    facts = spark.range(8000).select(F.greatest("id", F.lit(6000)).alias("key"), "id")
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = collect_multiset(
            Lookup(spark.range(8000).toDF("key"), ["key"])
            .onto(facts)
            .select(F.spark_partition_id())
        )
    assert partition_sizes.total() == 8000
    assert max(partition_sizes.values()) < 2000


@pytest.mark.parametrize("listed", [10, 1_000])
def test_salting_splits_every_hot_key(spark, as_if_huge, listed):
    facts = spark.range(40_000).select("id", (F.col("id") % 100).alias("key"))
    keys = spark.range(100).toDF("key")
    salt_plan = plan_salting(keys.withColumn("rows", F.lit(4_100)), ["key"], listed)
    assert collect_multiset(salt_plan.with_parts(keys, ["key"]), "_parts") == {
        (41,): 100
    }
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        key_partition_sizes = collect_multiset(
            salted_join(facts, keys, ["key"], salt_plan).select(
                "key", F.spark_partition_id()
            )
        )
    assert key_partition_sizes.total() == 40_000
    assert max(key_partition_sizes.values()) < 200


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_huge, how):
    keys = [
        key
        for n in range(400)
        for key in ("hot", "hot", "hot unknown", f"cold {n}", None)
    ]
    facts = table(spark, [(key, n, 0) for n, key in enumerate(keys)], NUMBER_SCHEMA)
    labels = table(
        spark,
        [("hot", "h"), ("hot", "h again"), ("cold 3", "c")],
        {"key": "string", "label": "string"},
    )
    assert collect_multiset(
        Lookup(labels, ["key"]).onto(facts, how)
    ) == collect_multiset(facts.join(labels, "key", how))


def test_salted_lookup_rejects_mismatched_join_key_types(spark, as_if_huge):
    facts = spark.range(500).select(F.lit(0).cast("int").alias("id"))
    with pytest.raises(TypeError, match="same types"):
        Lookup(spark.range(5), ["id"]).onto(facts)


def test_replicates_rows_across_batches(spark):
    counts = table(spark, [(-1,), (0,), (None,), (1,), (25_000,)], {"times": "bigint"})
    replicated_df = replicate_rows(counts, F.col("times"), "copy", spread=True)
    assert collect_multiset(replicated_df) == Counter(
        (times, n) for times in (1, 25_000) for n in range(1, times + 1)
    )


@pytest.mark.parametrize("widths", [[], [12], [120, 24, 12]])
def test_adjacent_rows_and_running_aggregates_span_empty_slices(spark, widths):
    rng = Random(1)
    times = sorted(rng.sample(range(-500, 500), 120))
    values = [rng.randrange(-5, 9) for _ in times]
    df = table(
        spark,
        [
            (key, t, v)
            for key in ("k", None)
            for t, v in zip(times, values, strict=True)
        ],
        NUMBER_SCHEMA,
    )
    slice_columns = [F.floor(F.col("t") / width) for width in widths]

    adjacent_df = with_adjacent(
        df, ["key"], slice_columns, ["t"], ["previous", "following"]
    )
    neighbours = zip([None, *times[:-1]], times, [*times[1:], None], strict=True)
    assert collect_multiset(
        adjacent_df.selectExpr("previous.t AS before", "t", "following.t AS after")
    ) == dict.fromkeys(neighbours, 2)

    sums = list(accumulate(values))
    maxima = list(accumulate(values[::-1], max))[::-1]
    for inclusive, expected in (
        (True, (sums, maxima)),
        (False, ([None, *sums[:-1]], [*maxima[1:], None])),
    ):
        aggregates = {
            "sum": RunningAggregate(F.sum, F.col("value"), inclusive=inclusive),
            "top": RunningAggregate(
                F.max, F.col("value"), backward=True, inclusive=inclusive
            ),
        }
        running_df = with_running(df, ["key"], slice_columns, F.col("t"), aggregates)
        assert collect_multiset(running_df, "t", "sum", "top") == dict.fromkeys(
            zip(times, *expected, strict=True), 2
        )


@pytest.mark.parametrize("widths", [[1], [4], [100], [8, 4, 1], [12, 2]])
def test_spans_merge_across_slice_boundaries_but_not_across_other_spans(spark, widths):
    spans = [(letter, t, t) for t, letter in enumerate("aabaaaaaaaaabbab")]
    merged_df = merge_consecutive_spans(
        table(spark, spans, {"letter": "string", "start": "int", "end": "int"}),
        [],
        [F.floor(F.col("start") / width) for width in widths],
        continues=lambda previous: previous["letter"] == F.col("letter"),
        aggregates=[F.max("letter").alias("letter")],
        keep=F.col("letter") == "a",
    )
    assert sorted(collect_tuples(merged_df, "start", "end")) == [
        (0, 1),
        (3, 11),
        (14, 14),
    ]


def test_order_statistics_are_exact(spark):
    rng = Random(2)
    groups = {
        "one": [-0.5],
        "ties": [3.0] * 40 + [3.0000001] * 40,
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 300) for _ in range(101)],
        "narrow": [rng.uniform(7, 7.001) for _ in range(60)],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows = table(spark, rows, {"key": "string", "value": "double"})
    assert dict(
        collect_tuples(compute_medians(rows, ["key"], F.col("value"), "median"))
    ) == {key: statistics.median(values) for key, values in groups.items()}
    assert dict(
        collect_tuples(
            values_at_ranks(rows, ["key"], F.col("value"), {"p95": percentile_rank(95)})
        )
    ) == {
        key: sorted(values)[-(-95 * len(values) // 100) - 1]
        for key, values in groups.items()
    }


def test_point_shares_exactly_one_block_with_each_containing_range(spark):
    bounds = list(combinations_with_replacement(range(35), 2))
    ranges = explode_range_to_blocks(
        table(spark, bounds, {"after": "bigint", "through": "bigint"}),
        "after",
        "through",
    )
    joined_df = ranges.join(
        explode_point_to_blocks(spark.range(1, 35), "id"), list(BLOCK_KEY)
    )
    assert collect_multiset(joined_df, "after", "through", "id") == Counter(
        (after, through, point)
        for after, through in bounds
        for point in range(after + 1, through + 1)
    )


def test_connected_components_of_long_chain_star_and_cycles(spark):
    chain = [(n, n + 1) for n in range(10_000, 40_000)]
    star = [(n, 1000) for n in range(1000, 1300)]
    components = [chain, star, [(5000, 5000)], [(-1, -2), (-2, -1)]]
    edges_by_component = {}
    for a, b, component in collect_tuples(
        with_component(table(spark, sum(components, []), EDGE_SCHEMA)),
        "a",
        "b",
        "component",
    ):
        edges_by_component.setdefault(component, []).append((a, b))
    assert sorted(map(sorted, edges_by_component.values())) == sorted(
        map(sorted, components)
    )


def test_job_count_less_than_doubles_for_16x_longer_chain(spark):
    def count_jobs(length):
        spark.sparkContext.setJobGroup(f"chain of {length}", "")
        edges = table(spark, [(n + 1, n) for n in range(length)], EDGE_SCHEMA)
        nearest = find_nearest_targets(
            edges, table(spark, [(0, "end")], {"node": "int", "target": "string"})
        )
        assert sorted(collect_tuples(nearest)) == [
            (n, n, "end") for n in range(length + 1)
        ]
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"chain of {length}")
        )

    assert count_jobs(480) < 2 * count_jobs(30)


def test_shortest_path_prefers_branching_route_over_longer_chain(spark):
    branching_edges = [(n + 1, dst) for n in range(15) for dst in (n, -1)]
    chain = [(15, 100), *[(n, n + 1) for n in range(100, 130)], (130, 0)]
    targets = table(spark, [(0, "end")], {"node": "int", "target": "string"})
    hops = dict(
        collect_tuples(
            find_nearest_targets(
                table(spark, [*branching_edges, *chain, (16, 15)], EDGE_SCHEMA), targets
            ),
            "node",
            "hops",
        )
    )
    assert hops == {n: n for n in range(17)} | {n: 131 - n for n in range(100, 131)}


def test_finds_nearest_targets_in_ring_and_hub_graphs(spark, as_if_huge):
    ring = [(n, (n + 1) % 14) for n in range(14)]
    hub = [(n, 100) for n in range(200, 500)] + [(100, 101), (100, 102), (100, 100)]
    targets = table(
        spark,
        [(0, "ring"), (101, "y"), (102, "x"), (102, "z")],
        {"node": "int", "target": "string"},
    )
    nearest = find_nearest_targets(
        table(spark, [*ring, *hub, (0, 999), (800, 801)], EDGE_SCHEMA), targets
    )
    assert sorted(collect_tuples(nearest)) == [
        *[(n, -n % 14, "ring") for n in range(14)],
        *[(100, 1, "x"), (101, 0, "y"), (102, 0, "x")],
        *[(n, 2, "x") for n in range(200, 500)],
    ]
