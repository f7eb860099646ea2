"""Point-in-range joins expressed as equi-joins on dyadic blocks, avoiding a cross join.

Points are numbered from 1. Block `(level, index)` covers the `2 ** level` numbers starting at
`index * 2 ** level`. A point belongs to one block per level, and a range decomposes into at most two
blocks per level. A point is in a range if and only if they share a block. They never share more
than one, so per-block sums are not double-counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_KEY = ("level", "index")


def _explode_levels(number: Column) -> Column:
    """Generate one row per bit position of a positive number."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(number)) - 1))


def _index_at_level(number: Column) -> Column:
    return F.call_function("shiftright", number, F.col("level"))


def explode_point_to_blocks(df: DataFrame, point_col: str) -> DataFrame:
    """Explode each row into the blocks that contain its `point_col` value and can be part of a range."""
    return df.withColumn("level", _explode_levels(F.col(point_col))).withColumn(
        "index", _index_at_level(F.col(point_col))
    )


def explode_range_to_blocks(df: DataFrame, lower_col: str, upper_col: str) -> DataFrame:
    """Explode each row into the disjoint blocks covering `lower_col` (exclusive) to `upper_col` (inclusive)."""
    low, high = F.col(lower_col), F.col(upper_col)
    start = _index_at_level(low) + 1
    stop = _index_at_level(high + 1)
    # Emit only unpaired blocks: when both siblings fit in the range, the level above covers them.
    unpaired_blocks = F.array(
        F.when(start.bitwiseAND(1) == 1, start),
        F.when(stop.bitwiseAND(1) == 1, stop - 1),
    )
    return (
        df.filter(low < high)
        .withColumn("level", _explode_levels(high - low))
        .filter(start < stop)
        .withColumn("index", F.explode(unpaired_blocks))
        .filter(F.col("index").isNotNull())
    )
