"""Test tiled pairwise comparison and connected components against brute-force references."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loopwise.llm.components import connected_components
from loopwise.llm.tiles import compare_within_groups
from loopwise.plans.workspace import scratch, create_local_df
from loopwise.session import GROUP_ROWS, using_settings
from tests.llm.corpus import find_connected_components


def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark):
    sizes = [(60, 90), (1, 150), (40, 0), (0, 30), (3, 2), (1, 0)]
    members = [
        (group, n < active)
        for group, (active, inactive) in enumerate(sizes)
        for n in range(active + inactive)
    ]
    rows = [(n, *member) for n, member in enumerate(members)]

    def list_pairs(tile: pa.RecordBatch, pair_mask: np.ndarray) -> pa.RecordBatch:
        pairs = np.sort(tile["id"].to_numpy()[np.argwhere(pair_mask)])
        return pa.record_batch(
            {"a": pairs[:, 0], "b": pairs[:, 1], "size": np.full(len(pairs), len(tile))}
        )

    df = create_local_df(
        spark, rows, {"id": "bigint", "group": "bigint", "active": "boolean"}
    )
    df = df.withColumns({"cost": F.lit(1), "draw": F.xxhash64("id")})
    with scratch(spark) as materialize, using_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        actual = compare_within_groups(
            df, list_pairs, "a bigint, b bigint, size bigint", 10, materialize
        ).collect()
    assert Counter((row.a, row.b) for row in actual) == Counter(
        (left[0], right[0])
        for left, right in combinations(rows, 2)
        if left[1] == right[1] and (left[2] or right[2])
    )
    assert max(row.size for row in actual) < 50


@pytest.mark.parametrize("group_rows", [20, 1_000])
def test_connected_components_of_chain_star_and_self_loop(spark, group_rows):
    edges = [
        *pairwise(Random(1).sample(range(150), 150)),
        *[(n, 300) for n in range(200, 400)],
        (-5, -5),
    ]
    with scratch(spark) as materialize, using_settings(
        spark, {GROUP_ROWS.key: group_rows}
    ):
        actual = connected_components(
            create_local_df(spark, edges, {"a": "bigint", "b": "bigint"}), materialize
        ).table.collect()
    nodes = {node for edge in edges for node in edge}
    assert sorted(map(tuple, actual)) == sorted(
        find_connected_components(nodes, edges).items()
    )
