"""Near-duplicate embedding detection using lattice hashing, verified by cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is sent to its home cell in every hash table,
where it is a resident, and to the cells it probes. Each cell compares its residents with all of its vectors
by matrix multiplication. Tasks emit only link counts and spanning edges, so pairs are never materialized as rows.
Links within a dense cluster's core are derived from counts, so its members are only compared with non-members.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.llm.components import connected_components, local_connected_components
from loopwise.llm.cores import (
    find_dense_clusters,
    build_core_edges,
    deactivate_largest_cores,
    assign_cores,
)
from loopwise.llm.lattice import LatticeHash, tune_lattice_hash
from loopwise.llm.tiles import compare_within_groups
from loopwise.plans.graph import apply_node_mapping
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import PersistFn, scratch, written
from loopwise.session import SizeLimit

# Maximum number of a cell's resident vectors to compare in one block.
MAX_VECTORS_PER_PART = SizeLimit("spark.loopwise.partVectors", 512)
_PROJECTION_BATCH_SIZE = 4_096


def find_vector_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    cell_size: int = 256,
    probes: int = 2,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity, computed in double precision, is at least `threshold`.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with probability
    `recall` regardless of dataset size, and more similar pairs almost certainly. `cell_size` and `probes`
    trade off comparisons against shuffle volume; see `tune_lattice_hash`.

    For each row, return its `vec_id`, the number of other rows linked to it (`n_links`), the minimum id in
    its connected component (`component_id`), and whether that id is its own (`kept`). Null, empty and zero
    vectors, vectors with null or non-finite elements, and rows with a null id are never linked.
    Neither are vectors of different dimensions. Rows with the same id have their links combined.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1], and the recall in (0, 1)")
    nodes = vectors.select(
        F.col("vec_id").cast("bigint").alias("node"), "vec_id", "embedding"
    )
    with scratch(vectors.sparkSession) as keep:
        by_embedding = nodes.filter(_is_valid_vector()).groupBy("embedding")
        distinct_vectors = keep(
            by_embedding.agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        )
        search = _SimilaritySearch(
            tune_lattice_hash(
                distinct_vectors.count(), threshold, recall, cell_size, probes
            ),
            threshold,
        )
        edges = _find_similarity_links(distinct_vectors, search, cell_size, keep)

        degrees = edges.groupBy(F.col("a").alias("node")).agg(
            F.sum("links").alias("links")
        )
        results = distinct_vectors.select(
            _fingerprint().alias("fingerprint"), "node", "copies"
        ).join(degrees, "node", "left")
        results = results.select(
            "fingerprint",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("node").alias("component_id"),
        )
        components = connected_components(keep(edges.select("a", "b").distinct()), keep)
        results = written(
            apply_node_mapping(
                results.filter(F.col("n_links") > 0), "component_id", components
            )
        )

    fingerprinted = nodes.select(
        "vec_id",
        "node",
        F.when(_is_valid_vector(), _fingerprint()).alias("fingerprint"),
    )
    component_id = F.coalesce("component_id", "node")
    return (
        Lookup(results, ["fingerprint"])
        .onto(fingerprinted, "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("node")).alias("kept"),
        )
    )


def _is_valid_vector() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        F.col("node").isNotNull()
        & all_finite
        & F.exists("embedding", lambda value: value != 0)
    )


def _fingerprint() -> Column:
    return F.array(*[F.xxhash64(F.lit(seed), "embedding") for seed in range(2)])


@dataclass(frozen=True)
class _SimilaritySearch:
    lattice: LatticeHash
    threshold: float

    def cell_lists(self, embeddings: pa.Array) -> pa.Array:
        """Return a flat list of cell keys for each vector, ordered by hash table."""
        cells = np.empty(
            (len(embeddings), self.lattice.tables, 1 + self.lattice.probes), np.int64
        )
        for indices in self._alike_in_length(embeddings):
            cells[indices] = self.lattice.cells(
                _normalize_vectors(embeddings.take(indices))
            )
        return pa.ListArray.from_arrays(
            np.arange(len(cells) + 1) * cells[0].size, cells.ravel()
        )

    def _alike_in_length(self, embeddings: pa.Array) -> Iterator[np.ndarray]:
        lengths = pc.list_value_length(embeddings).to_numpy()
        batch_size = max(
            _PROJECTION_BATCH_SIZE // (self.lattice.tables * self.lattice.blocks), 64
        )
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            yield from np.split(indices, range(batch_size, len(indices), batch_size))

    def links(
        self, tile: pa.RecordBatch, pair_mask: np.ndarray
    ) -> pa.RecordBatch | None:
        """Return each linked vector `a` in a tile, its linked row count, and its local component's minimum node `b`."""
        scaled = _rescale_vectors(tile["embedding"])
        norms = np.linalg.norm(scaled, axis=1)
        similarities = (
            scaled[: len(pair_mask)]
            @ scaled.T
            / np.outer(norms[: len(pair_mask)], norms)
        )
        pairs = _filter_uncounted_pairs(
            tile, np.array(np.nonzero(pair_mask & (similarities >= self.threshold)))
        )
        if not pairs.size:
            return None
        is_linked = np.bincount(pairs.ravel(), minlength=len(tile)) > 0
        pairs = (np.cumsum(is_linked) - 1)[pairs]
        tile = tile.filter(is_linked)

        # A pair may collide in several cells. Count it only in the cell with the smallest key.
        current_cell = tile["group"][0].as_py()
        for cells in self.lattice.cells(
            _normalize_vectors(tile["embedding"])
        ).transpose(1, 0, 2):
            for resident_side, probe_side in ((0, 1), (1, 0)):
                home_cells = cells[pairs[resident_side], 0]
                pairs = pairs[
                    :,
                    (home_cells >= current_cell)
                    | (cells[pairs[probe_side]] != home_cells[:, None]).all(axis=1),
                ]

        pair_ids = tile["node"].to_numpy()[pairs]
        nodes, roots = local_connected_components(*pair_ids)
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(
            link_counts,
            np.searchsorted(nodes, pair_ids.ravel()),
            tile["copies"].to_numpy()[pairs[::-1]].ravel(),
        )
        return pa.record_batch({"a": nodes, "b": roots, "links": link_counts})


def _find_similarity_links(
    distinct_vectors: DataFrame,
    search: _SimilaritySearch,
    cell_size: int,
    keep: PersistFn,
) -> DataFrame:
    """Return edges from vector `a` to node `b`. Summing `links` by `a` gives the number of rows linked to `a`."""
    hashed = keep(
        distinct_vectors.withColumn(
            "cells", F.arrow_udf(search.cell_lists, "array<bigint>")("embedding")
        )
    )
    dense_clusters = find_dense_clusters(
        _assign_to_cells(hashed, search.lattice).filter("resident"),
        search.threshold,
        cell_size,
        keep,
    )
    if dense_clusters is None:
        return _compare_group_members(
            _assign_to_cells(hashed, search.lattice).withColumn(
                "core", F.lit(None).cast("bigint")
            ),
            search,
            keep,
        )
    with_cores = keep(assign_cores(hashed, dense_clusters, search.threshold, keep))
    members = deactivate_largest_cores(
        _assign_to_cells(with_cores, search.lattice), cell_size, keep
    )
    return _compare_group_members(members, search, keep).union(
        build_core_edges(with_cores, keep)
    )


def _assign_to_cells(hashed: DataFrame, lattice: LatticeHash) -> DataFrame:
    is_resident = F.col("place") % (1 + lattice.probes) == 0
    return (
        hashed.select("*", F.posexplode("cells").alias("place", "group"))
        .withColumns(
            {
                "resident": is_resident,
                "active": is_resident,
                "cost": F.lit(1),
                "draw": F.xxhash64("embedding"),
            }
        )
        .drop("cells", "place")
    )


def _compare_group_members(
    members: DataFrame, search: _SimilaritySearch, keep: PersistFn
) -> DataFrame:
    max_part_size = MAX_VECTORS_PER_PART.of(members.sparkSession)
    return keep(
        compare_within_groups(
            members,
            search.links,
            "a bigint, b bigint, links bigint",
            max_part_size,
            keep,
        )
    )


def _filter_uncounted_pairs(tile: pa.RecordBatch, pairs: np.ndarray) -> np.ndarray:
    """Keep pairs that include a resident of the tile's cell and are not already linked through a shared core."""
    is_resident = tile["resident"].to_numpy(zero_copy_only=False)
    same_core = pc.equal(
        tile["core"].take(pairs[0]), tile["core"].take(pairs[1])
    ).fill_null(False)
    return pairs[
        :, is_resident[pairs].any(axis=0) & ~same_core.to_numpy(zero_copy_only=False)
    ]


def _rescale_vectors(embeddings: pa.Array) -> np.ndarray:
    """Scale equal-length vectors, each by a power of two, which is exact and avoids overflow when squaring."""
    values = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _normalize_vectors(embeddings: pa.Array) -> np.ndarray:
    scaled = _rescale_vectors(embeddings)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
