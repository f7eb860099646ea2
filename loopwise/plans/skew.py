"""Joins and row replication that keep partitions balanced when keys are skewed."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import sequence_or_null
from loopwise.session import BROADCAST_ROWS, GROUP_ROWS

# At 16 bytes each, this many keys are safe to broadcast.
_MAX_LISTED_KEYS = 100_000
_SAMPLE_PER_GROUP = 1_000
_COPIES_PER_BATCH = 10_000


@dataclass(frozen=True)
class SaltingPlan:
    """The number of salt buckets each key needs to keep every bucket within the group row limit.

    `heaviest` maps the hash (`_key`) of each skewed key to its bucket count (`_parts`), or is None if no key is
    skewed. If there are too many to list, all unlisted keys use `rest` buckets, which is enough for any of them.
    """

    heaviest: DataFrame | None
    rest: int = 1

    def with_parts(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a `_parts` column with the number of salt buckets for each row's key."""
        if self.heaviest is None:
            return df.withColumn("_parts", F.lit(self.rest))
        joined_df = df.withColumn("_key", F.xxhash64(*keys)).join(
            F.broadcast(self.heaviest), "_key", "left"
        )
        return joined_df.withColumn(
            "_parts", F.coalesce("_parts", F.lit(self.rest))
        ).drop("_key")


def plan_salting(
    key_counts: DataFrame, keys: Sequence[str], max_keys: int = _MAX_LISTED_KEYS
) -> SaltingPlan:
    """Choose the number of salt buckets for each key from its maximum `rows` value in `key_counts`."""
    group_rows = GROUP_ROWS.of(key_counts.sparkSession)
    skewed_keys = (
        key_counts.filter(F.col("rows") > group_rows)
        .groupBy(F.xxhash64(*keys).alias("_key"))
        .agg(F.ceil(F.max("rows") / group_rows).alias("_parts"))
        .orderBy(F.desc("_parts"))
        .limit(max_keys + 1)
        .toArrow()
    )
    if not len(skewed_keys):
        return SaltingPlan(None)
    default_buckets = (
        skewed_keys["_parts"][-1].as_py() if len(skewed_keys) > max_keys else 1
    )
    return SaltingPlan(
        key_counts.sparkSession.createDataFrame(skewed_keys), default_buckets
    )


def plan_join_salting(facts: DataFrame, keys: Sequence[str]) -> SaltingPlan:
    """Build a salting plan for skewed join keys. Sampling is enough, since the plan only affects partitioning."""
    fraction = min(1.0, _SAMPLE_PER_GROUP / GROUP_ROWS.of(facts.sparkSession))
    key_counts = (
        facts.select(*keys)
        .sample(fraction, seed=1)
        .groupBy(*keys)
        .agg((F.count("*") / fraction).alias("rows"))
    )
    return plan_salting(key_counts, keys)


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    plan: SaltingPlan,
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to `table`, salting skewed keys. Only the `table` rows for salted keys are replicated."""
    if plan.heaviest is None:
        return facts.join(table, list(keys), how)
    if facts.select(*keys).dtypes != table.select(*keys).dtypes:
        raise TypeError(
            f"heavy keys are recognised by their hash, so {keys} must have the same types on both sides"
        )
    # The salt must be deterministic across task retries, and floating-point sums can vary between attempts.
    # Maps and variants are not hashable.
    salt_cols = [
        name
        for name, sql_type in facts.dtypes
        if not re.search("double|float|map<|variant", sql_type)
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *salt_cols), "_parts")
    salted_df = plan.with_parts(facts, keys).withColumn("_salt", salt)
    salts = F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1)
    replicated_df = plan.with_parts(table, keys).withColumn("_salt", F.explode(salts))
    return (
        salted_df.drop("_parts")
        .join(replicated_df.drop("_parts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


class Lookup:
    """A lookup table with few rows per key, for joining to fact tables that may be heavily skewed.

    The table is counted once, unless the caller passes an upper bound on its row count as `at_most`.
    Small tables are broadcast; larger ones use a salted join. The table is read more than once, so
    checkpoint it first if it is expensive to compute.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str] = ("detector_id",),
        at_most: int | None = None,
    ):
        self.table = table
        self.keys = list(keys)
        self.rows = table.count() if at_most is None else at_most

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, which avoids a shuffle."""
        return self.rows <= BROADCAST_ROWS.of(self.table.sparkSession)

    def onto(
        self, facts: DataFrame, how: str = "inner", skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Join `facts` to the lookup table; `how` is inner, left, left_semi or left_anti.

        If `skewed_like` is given, it is sampled for skewed keys instead, to avoid computing `facts` twice.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.table), self.keys, how)
        plan = plan_join_salting(
            facts if skewed_like is None else skewed_like, self.keys
        )
        return salted_join(facts, self.table, self.keys, plan, how)


def replicate_rows(
    df: DataFrame, num_copies: Column, index_col: str, spread: bool = False
) -> DataFrame:
    """Replicate each row `num_copies` times, numbering the copies from 1 in `index_col`.

    Copies are generated in batches to avoid building a huge array for a single row. With `spread`,
    each row's batches are repartitioned across tasks.
    """
    batch_start = F.col("_first")
    batches = df.withColumn(
        "_first",
        F.explode(
            sequence_or_null(F.lit(1).cast("bigint"), num_copies, _COPIES_PER_BATCH)
        ),
    )
    if spread:
        batches = batches.repartition(*batches.columns)
    copy_indices = F.sequence(
        batch_start, F.least(batch_start + _COPIES_PER_BATCH - 1, num_copies)
    )
    return batches.withColumn(index_col, F.explode(copy_indices)).drop("_first")
