"""Append-only streaming tables, which keep each micro-batch's writes proportional to its input.

Summaries are appended as partial aggregates and merged on read. Other rows are retracted by appending
them again with a negative weight. Compacting a day's small chunks materialises the result in both cases.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import EPOCH, to_micros, utc_day
from loopwise.functions.measures import merge
from loopwise.operators.rollups import BUCKET_KEY
from loopwise.sources.store import Store, Table
from loopwise.sources.tables import summary_table


def partial_summary_table(name: str, measures: Sequence[str]) -> Table:
    """Define a summary table that accepts partial aggregates for any bucket and merges them by bucket and detector."""
    return replace(
        summary_table(name, measures),
        merge=lambda partials: partials.groupBy(*BUCKET_KEY).agg(*merge(measures)),
    )


def with_revisions(table: Table) -> Table:
    """Add a weight column to a table of distinct rows so that a `revision` can be appended to it."""

    def merge_weights(df: DataFrame) -> DataFrame:
        weight = F.sum(F.coalesce("weight", F.lit(1))).alias("weight")
        return df.groupBy(*table.columns).agg(weight).filter(F.col("weight") != 0)

    weighted_schema = {**table.columns, "weight": "bigint"}
    return replace(
        table,
        columns=weighted_schema,
        merge=merge_weights,
        present=lambda df: df.drop("weight"),
    )


def revision(table: Table, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the weighted rows to append to retract the stored `old` rows and insert `new`. Rows in both cancel out."""
    old, new = (
        df.withColumn("weight", F.lit(sign)).select(*table.columns)
        for df, sign in ((old, -1), (new, 1))
    )
    return table.merge(old.union(new))


def read_covering_ranges(
    store: Store,
    table: Table,
    periods: DataFrame,
    start: Column | str,
    end: Column | str,
    since: str | None = None,
) -> DataFrame:
    """Read a superset of the stored rows that fall between the `start` and `end` of any of `periods`.

    The periods are aggregated to one range per day, used for chunk pruning and predicate pushdown.
    If the stored rows are also intervals, `since` names their start column.
    """
    stored_days = store.days(table)
    if not stored_days:
        return store.read(table)
    clamped_day = F.least(
        F.greatest(utc_day(start), F.lit(stored_days[0])), F.lit(stored_days[-1])
    )
    ranges = (
        periods.groupBy(clamped_day)
        .agg(F.unix_micros(F.min(start)), F.unix_micros(F.max(end)))
        .collect()
    )
    chunk_width = to_micros(store.manifest().chunk_width(table))
    chunk_starts = [(day, to_micros(day - EPOCH.date())) for day in stored_days]
    days = {
        day
        for day, chunk_start in chunk_starts
        for _, low, high in ranges
        if low < chunk_start + chunk_width and (since or chunk_start <= high)
    }
    predicates = [
        f"({table.time} >= timestamp_micros({low}) AND {since or table.time} <= timestamp_micros({high}))"
        for _, low, high in ranges
    ]
    return store.read(table, days).filter(" OR ".join(predicates) or "false")
