"""Tiled pairwise comparison within groups of any size, without materializing pairs as rows.

Each group is split into parts of bounded cost, and a pair of parts forms a tile. Every candidate pair belongs
to exactly one tile, so a skewed group is distributed across the cluster without missing any comparisons.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import sequence_or_null
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import PersistFn
from loopwise.session import get_default_task_count

_TILE_KEY = ("group", "first_part", "second_part")
# Replicating a few active members is cheap, so such groups use smaller passive parts for better load balancing.
_PASSIVE_PER_ACTIVE = 64
_MIN_PART_SIZE = 32
_TILES_PER_TASK = 4

CompareFn = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch | None]


def compare_within_groups(
    members: DataFrame,
    compare_fn: CompareFn,
    schema: str,
    max_part_cost: int,
    persist: PersistFn,
) -> DataFrame:
    """Compare each `active` member of a `group` with every other member once, and return the results of `compare_fn`.

    `members` must also have a `cost` column and a `draw` column, a hash that assigns the member to a part.
    `compare_fn` receives a tile's members and a boolean mask of the pairs to compare, with one row per
    member of the tile's first part and one column per member of the tile.

    Part cost is capped at roughly `max_part_cost`, or lower if a tile would exceed one task's share of the work.
    """
    is_active = F.col("active")
    cost = F.col("cost")
    num_tasks = get_default_task_count(members.sparkSession)
    active_cost = F.col("active_cost")
    passive_cost = F.col("passive_cost")
    group_costs = members.groupBy("group").agg(
        F.sum(F.when(is_active, cost).otherwise(0)).alias("active_cost"),
        F.sum(F.when(is_active, 0).otherwise(cost)).alias("passive_cost"),
    )
    group_costs = persist(
        group_costs.filter(
            active_cost + passive_cost > min(max_part_cost, _MIN_PART_SIZE)
        )
    )
    total_work = (
        group_costs.agg(F.sum(active_cost * (active_cost / 2 + passive_cost))).first()[
            0
        ]
        or 0
    )
    max_part_cost = min(
        max_part_cost,
        max(
            math.isqrt(int(total_work) // (_TILES_PER_TASK * num_tasks)), _MIN_PART_SIZE
        ),
    )
    passive_part_cost = F.least(
        F.greatest(active_cost, F.lit(1)) * _PASSIVE_PER_ACTIVE,
        F.lit(2 * max_part_cost),
    )
    part_counts = group_costs.select(
        "group",
        F.ceil(active_cost / max_part_cost).alias("active_parts"),
        F.ceil(passive_cost / passive_part_cost).alias("passive_parts"),
    )
    large_groups = Lookup(
        part_counts.filter(F.greatest("active_parts", "passive_parts") > 1), ["group"]
    )

    # Active parts are numbered first, and each is paired with every later part. Its internal pairs are compared
    # in the tile it shares with the first passive part, so that part must exist even if it is empty.
    num_active_parts = F.coalesce("active_parts", F.lit(1))
    num_passive_parts = F.greatest("passive_parts", F.lit(1))
    part, other_part = F.col("part"), F.col("other")
    tiled_members = (
        large_groups.onto(members, "left")
        .withColumn(
            "part",
            F.when(is_active, F.pmod("draw", num_active_parts)).otherwise(
                num_active_parts + F.pmod("draw", num_passive_parts)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                sequence_or_null(
                    F.lit(0),
                    num_active_parts
                    + F.when(is_active, num_passive_parts).otherwise(0)
                    - 1,
                    1,
                )
            ),
        )
        .filter(part != other_part)
        .withColumns(
            {
                "first_part": F.least(part, other_part),
                "second_part": F.greatest(part, other_part),
            }
        )
        .withColumns(
            {
                "leads": part < other_part,
                "meets_itself": F.col("second_part") == num_active_parts,
            }
        )
        .drop(
            "active", "cost", "draw", "active_parts", "passive_parts", "part", "other"
        )
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(_split_batches_by_tile(batches), key=itemgetter(0)):
            tile = pa.concat_batches([chunk for _, chunk in chunks])
            first_part_size = tile["leads"].true_count
            start_columns = (
                np.arange(first_part_size) + 1
                if tile["meets_itself"].true_count
                else np.full(first_part_size, first_part_size)
            )
            pair_mask = np.arange(len(tile)) >= start_columns[:, None]
            if pair_mask.any() and (result := compare_fn(tile, pair_mask)):
                yield result

    return (
        tiled_members.repartition(num_tasks, *_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, F.desc("leads"))
        .mapInArrow(compare_tiles, schema)
    )


def _split_batches_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        tile_keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
        boundaries = np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tile_keys[start].tolist(), batch[start:stop]
