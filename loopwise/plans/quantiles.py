"""Exact order statistics that avoid collecting a large group's values in a single task.

Regular groups are shuffled once and sorted, with the partition count scaled to their row count. Values
in skewed groups are aggregated into a fine-grained histogram instead. The bin counts identify which bin
contains each target rank, and only the distinct values in those bins are shuffled and sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.functions.clock import floor_div
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import saved
from loopwise.session import GROUP_ROWS, get_task_count_for_rows

Ranks = Mapping[str, Callable[[Column], Column]]

# Bins are logarithmic, each about 3 percent wider than the last, so the value range need not be known in advance.
_BINS_PER_DOUBLING = 24
_MEDIAN_RANKS = {
    "_lower": lambda total: F.shiftright(total + 1, 1),
    "_upper": lambda total: F.shiftright(total, 1) + 1,
}


def _bin_index(value: Column) -> Column:
    return (F.signum(value) * F.log2(F.abs(value) + 1) * _BINS_PER_DOUBLING).cast("int")


def _split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups (repartitioned by key) and skewed groups (None if there are none)."""
    spark, count = df.sparkSession, F.col("count")
    group_sizes = saved(df.groupBy(*keys).count())
    is_skewed = count > GROUP_ROWS.of(spark)
    num_skewed_groups, num_regular_rows = group_sizes.agg(
        F.count_if(is_skewed), F.sum(F.when(~is_skewed, count))
    ).first()
    num_partitions = get_task_count_for_rows(spark, num_regular_rows or 0)
    if not num_skewed_groups:
        return df.repartition(num_partitions, *keys), None
    skewed_keys = Lookup(
        group_sizes.filter(is_skewed).select(*keys), keys, num_skewed_groups
    )
    return skewed_keys.onto(df, "left_anti").repartition(
        num_partitions, *keys
    ), skewed_keys.onto(df, "left_semi")


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], value: Column, ranks: Ranks
) -> DataFrame:
    """Return one row per group with the value at each of `ranks`.

    Each rank is a function that maps the group's value count to a 1-based position in ascending
    order. Values must be finite. Rows with a null key or value are dropped.
    """
    value_column = F.col("_value")
    regular_df, skewed_df = _split_by_group_size(
        df.select(*keys, value.alias("_value")).dropna(), keys
    )
    result = _ranks_by_sorting(regular_df, keys, value_column, ranks)
    return (
        result
        if skewed_df is None
        else result.unionByName(_ranks_by_bins(skewed_df, keys, value_column, ranks))
    )


def _ranks_by_sorting(
    df: DataFrame, keys: Sequence[str], value: Column, ranks: Ranks
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(value)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.col("_place")
    total = F.col("_total")
    return (
        df.withColumns(
            {
                "_place": F.row_number().over(ordered_window),
                "_total": F.count("*").over(full_window),
            }
        )
        .groupBy(*keys)
        .agg(
            *[
                F.min(F.when(row_number >= rank(total), value)).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )


def _ranks_by_bins(
    df: DataFrame, keys: Sequence[str], value: Column, ranks: Ranks
) -> DataFrame:
    bin_keys = [*keys, "_bin"]
    binned_df = df.select(
        *keys, value.alias("_value"), _bin_index(value).alias("_bin")
    ).dropna()
    window = Window.partitionBy(*keys)
    count = F.col("count")
    rank_offset = F.col("_below")
    target_bins = (
        binned_df.groupBy(*bin_keys)
        .count()
        .withColumns(
            {
                "_below": F.sum(count).over(window.orderBy("_bin")) - count,
                "_total": F.sum(count).over(window),
            }
        )
        .withColumns({name: rank(F.col("_total")) for name, rank in ranks.items()})
        .filter(
            reduce(
                or_,
                [
                    F.col(name).between(rank_offset + 1, rank_offset + count)
                    for name in ranks
                ],
            )
        )
        .select(*bin_keys, *[(F.col(name) - rank_offset).alias(name) for name in ranks])
    )
    return (
        Lookup(saved(target_bins), bin_keys)
        .onto(binned_df)
        .groupBy(*bin_keys, *ranks, "_value")
        .count()
        .withColumn(
            "_reached",
            F.sum(count).over(Window.partitionBy(*bin_keys).orderBy("_value")),
        )
        .groupBy(*keys)
        .agg(
            *[
                F.min(F.when(F.col("_reached") >= F.col(name), F.col("_value"))).alias(
                    name
                )
                for name in ranks
            ]
        )
    )


def percentile_rank(percent: int) -> Callable[[Column], Column]:
    """Return the rank function for the given percentile, rounding up with exact integer arithmetic."""
    return lambda total: floor_div(total * percent + 99, 100)


def compute_medians(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the exact median of each group, averaging the two middle values when the count is even."""
    return _average_middle_values(
        values_at_ranks(df, keys, value, _MEDIAN_RANKS), keys, output_col
    )


def _average_middle_values(
    middle_values: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    return middle_values.select(
        *keys, ((F.col("_lower") + F.col("_upper")) / 2).alias(output_col)
    )


def with_medians(
    df: DataFrame, keys: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Add the exact per-group median of each of `values` as a column. Expressions may reference earlier medians.

    Rows with a null key are dropped.
    """
    regular_df, skewed_df = _split_by_group_size(df.dropna(subset=list(keys)), keys)
    for name, value in values.items():
        regular_df = regular_df.withColumn(
            name, F.median(value).over(Window.partitionBy(*keys))
        )
        if skewed_df is not None:
            medians = _average_middle_values(
                _ranks_by_bins(skewed_df, keys, value, _MEDIAN_RANKS), keys, name
            )
            skewed_df = Lookup(saved(medians), keys).onto(skewed_df, "left")
    return regular_df if skewed_df is None else regular_df.unionByName(skewed_df)
