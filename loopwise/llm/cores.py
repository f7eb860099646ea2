"""Find the cores of dense vector clusters, whose members can be linked without pairwise comparison.

Two vectors within half the threshold angle of the same centroid are within the full threshold angle
of each other. A core is therefore a clique whose edge count follows from its size, so a cluster of
near-duplicates takes linear rather than quadratic time.

Clusters are detected in oversized hash buckets by comparing one pivot per bucket with the other members.
Vectors that this misses, or that fall outside a core, go through the usual pairwise comparison.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.llm.arrays import lengths_to_offsets, lengths_to_row_indices
from loopwise.llm.components import connected_components
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import PersistFn

# Shrink each core slightly so that rounding errors cannot link a pair below the similarity threshold.
_TOLERANCE = 1e-9
# Unit vectors are quantised to integers before summing, so the centroid does not depend on summation order.
_QUANTISATION_STEPS = 2**20


def find_dense_clusters(
    bucket_members: DataFrame, threshold: float, size_threshold: int, persist: PersistFn
) -> Lookup | None:
    """Map each `node` in a cluster larger than `size_threshold` to the cluster's `name`, or return None if none exist.

    `bucket_members` has one row per vector and hash bucket (`group`), with the vector's `node`, its
    `embedding` and a `draw` hash used to sample the bucket's pivot.
    """
    bucket_stats = bucket_members.groupBy("group").agg(
        F.count("*").alias("residents"), F.min("draw").alias("draw")
    )
    oversized_buckets = Lookup(
        persist(bucket_stats.filter(F.col("residents") > 2 * size_threshold)),
        ["group", "draw"],
    )
    if not oversized_buckets.rows:
        return None
    pivots = oversized_buckets.onto(bucket_members).select(
        "group", F.col("node").alias("b"), _unit_embedding().alias("centre")
    )
    pivot_edges = (
        Lookup(persist(pivots), ["group"], at_most=oversized_buckets.rows)
        .onto(bucket_members)
        .filter(_is_near_centroid(threshold))
    )
    pivot_edges = persist(pivot_edges.select(F.col("node").alias("a"), "b").distinct())
    high_degree_pivots = Lookup(
        persist(
            pivot_edges.groupBy("b").count().filter(F.col("count") > size_threshold)
        ),
        ["b"],
    )
    return (
        connected_components(
            persist(high_degree_pivots.onto(pivot_edges, "left_semi")), persist
        )
        if high_degree_pivots.rows
        else None
    )


def assign_cores(
    vectors: DataFrame, clusters: Lookup, threshold: float, persist: PersistFn
) -> DataFrame:
    """Add a `core` column with the cluster label for vectors within half the threshold angle of their centroid."""
    vectors_with_length = vectors.withColumn("length", F.size("embedding"))
    centroids = (
        clusters.onto(vectors_with_length)
        .select("name", "length", _unit_embedding().alias("direction"))
        .select("name", "length", F.posexplode("direction").alias("axis", "value"))
        .groupBy("name", "length", "axis")
        .agg(
            F.sum((F.col("value") * _QUANTISATION_STEPS).cast("bigint"))
            .cast("double")
            .alias("value")
        )
        .groupBy("name", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            )
        )
    )
    is_in_core = _is_near_centroid(math.sqrt((1 + threshold) / 2) + _TOLERANCE)
    clustered = Lookup(persist(centroids), ["name", "length"]).onto(
        clusters.onto(vectors_with_length)
    )
    clustered = clustered.select(
        *vectors.columns, F.when(is_in_core, F.col("name")).alias("core")
    )
    return clustered.unionByName(
        clusters.onto(vectors, "left_anti"), allowMissingColumns=True
    )


def build_core_edges(vectors: DataFrame, persist: PersistFn) -> DataFrame:
    """Link each core member `a` to the core's minimum node `b`. `links` is the sum of the other members' `copies`."""
    members = vectors.filter(F.col("core").isNotNull()).select("core", "node", "copies")
    core_totals = persist(
        members.groupBy("core").agg(
            F.min("node").alias("b"), F.sum("copies").alias("total")
        )
    )
    return (
        Lookup(core_totals, ["core"])
        .onto(members)
        .selectExpr("node AS a", "b", "total - copies AS links")
    )


def deactivate_largest_cores(
    members: DataFrame, size_threshold: int, persist: PersistFn
) -> DataFrame:
    """In each `group` whose largest core exceeds `size_threshold` members, mark only those outside it as `active`."""
    core_sizes = (
        members.filter(F.col("core").isNotNull())
        .groupBy("group", "core")
        .count()
        .filter(F.col("count") > size_threshold)
    )
    largest_cores = persist(
        core_sizes.groupBy("group").agg(
            F.max(F.struct("count", "core"))["core"].alias("resting")
        )
    )
    is_outside_core = F.when(
        F.col("resting").isNotNull(), ~F.col("core").eqNullSafe(F.col("resting"))
    )
    members = Lookup(largest_cores, ["group"]).onto(members, "left")
    return members.withColumn("active", F.coalesce(is_outside_core, "active")).drop(
        "resting"
    )


def _is_near_centroid(cosine_threshold: float) -> Column:
    return _dot(_unit_embedding(), "centre") > cosine_threshold * F.sqrt(
        _dot("centre", "centre")
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _unit_embedding() -> Column:
    return F.arrow_udf(_l2_normalise, "array<double>")("embedding")


def _l2_normalise(embeddings: pa.Array) -> pa.Array:
    """L2-normalise variable-length vectors, first dividing each by its maximum absolute value to avoid overflow."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    offsets = lengths_to_offsets(lengths)
    row_indices = lengths_to_row_indices(lengths)
    values = embeddings.flatten().to_numpy().astype(float)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row_indices]
    return pa.ListArray.from_arrays(
        offsets, values / np.sqrt(np.bincount(row_indices, values**2))[row_indices]
    )
