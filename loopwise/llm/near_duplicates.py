"""Near-duplicate detection using DartMinHash LSH banding, with candidates verified against the texts.

A text is a weighted set of word shingles, where a shingle that occurs n times has weight 1 + ln n.
Words are split on whitespace, and ASCII case is ignored. Two texts share an edge if they are identical
or their weighted Jaccard similarity reaches the threshold. A cluster is a connected component.

Texts whose signatures match in a band share a bucket. Buckets are never capped or exploded into
pairs:

1. Exact duplicates are collapsed to one text.
2. Every member of a bucket is compared with its first member. This resolves most buckets, regardless of size.
3. If a bucket still spans several clusters, members outside its largest cluster are compared with all others.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.llm.arrays import (
    ITEM_BITS,
    SparseCounts,
    combine_hashes,
    count_items_by_row,
    ragged_indices,
    lengths_to_offsets,
)
from loopwise.llm.components import connected_components, local_connected_components
from loopwise.llm.darts import dart_minhash_signatures
from loopwise.llm.documents import select_by_id
from loopwise.llm.texts import NON_BLANK, hash_shingles, split_words, make_text_udf
from loopwise.llm.tiles import compare_within_groups
from loopwise.plans.graph import apply_node_mapping
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import PersistFn, scratch, written
from loopwise.session import SizeLimit

# Number of texts from one bucket that are compared as one chunk; fewer if they exceed `_TEXT_BYTES`.
TEXTS_PER_PART = SizeLimit("spark.loopwise.partTexts", 256)
_TEXT_BYTES = 8_192
# Beyond this many chunks, shuffling a group's shingles to prune texts is cheaper than comparing all its tiles.
_CROWDED_PARTS = 32
_MATRIX_CELLS = 2**21
# Allows for floating-point error in sums of logarithms, so a similarity equal to the threshold still matches.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH signature parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_width) ** bands. With
    the defaults, that is 2 in 10,000 at 0.8 and 1 in a million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 36
    band_width: int = 7

    def bags(self, texts: pa.Array) -> SparseCounts:
        """Count the occurrences of each shingle in each text."""
        words = split_words(texts, NON_BLANK)
        rows, hashes = hash_shingles(words.hashes, words.counts, self.shingle_words)
        return count_items_by_row(rows, hashes >> (64 - ITEM_BITS))

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return each text's LSH band hashes, or an empty list for a text with no words."""
        bags = self.bags(texts)
        has_words = np.bincount(bags.rows, minlength=len(texts)) > 0
        set_ids = (np.cumsum(has_words) - 1)[bags.rows]
        signatures = dart_minhash_signatures(
            set_ids,
            bags.items,
            _sublinear_tf(bags.counts),
            self.bands * self.band_width,
        )
        band_hashes = np.arange(self.bands, dtype=np.uint64)
        for minhashes in signatures.reshape(-1, self.bands, self.band_width).transpose(
            2, 0, 1
        ):
            band_hashes = combine_hashes(band_hashes, minhashes)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(has_words * self.bands),
            band_hashes.ravel().view(np.int64),
        )

    def weighted_shingles(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles with their weights."""
        bags = self.bags(texts)
        entries = pa.StructArray.from_arrays(
            [bags.items, _sublinear_tf(bags.counts)], ["shingle", "weight"]
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(bags.rows, minlength=len(texts))), entries
        )

    def links(self, tile: pa.RecordBatch, pair_mask: np.ndarray) -> pa.RecordBatch:
        """Return a minimal set of edges connecting a tile's similar pairs, considering only those in `pair_mask`."""
        left, right = np.nonzero(
            pair_mask
            & _pairwise_matches(
                self.bags(tile["text"]), pair_mask.shape, self.threshold
            )
        )
        doc_ids = tile["doc_id"].to_numpy()
        nodes, roots = local_connected_components(doc_ids[left], doc_ids[right])
        return pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, its cluster's minimum id as `class_id`, and whether the two are equal as `kept`.

    A text shorter than a shingle forms a single shingle. A text with no words matches only identical
    texts, and a null text matches nothing. Rows that share an id count as one document with several texts.
    A row with a null id matches nothing, has no cluster and is kept. Other columns are ignored.
    """
    ids = docs.select("doc_id", F.col("doc_id").cast("bigint").alias("class_id"))
    clusters = apply_node_mapping(
        ids, "class_id", Lookup(_find_duplicates(docs, config), ["node"])
    )
    return clusters.select(
        "doc_id",
        "class_id",
        F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `cluster_near_duplicates` keeps, with all their columns, deduplicated on id and text."""
    duplicate_ids = _find_duplicates(docs, config).select(F.col("node").alias("doc_id"))
    canonical_docs = select_by_id(docs, duplicate_ids, listed=False)
    non_unique_ids = written(docs.groupBy("doc_id").count().filter(F.col("count") > 1))
    if non_unique_ids.isEmpty():
        return canonical_docs
    deduplicated = select_by_id(
        canonical_docs, non_unique_ids, listed=True
    ).dropDuplicates(["doc_id", "text"])
    return select_by_id(canonical_docs, non_unique_ids, listed=False).union(
        deduplicated
    )


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each duplicate (`node`) to its cluster's minimum id (`name`), omitting the document with that id."""
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").dropna()
    with scratch(docs.sparkSession) as persist:
        buckets = make_text_udf(config.buckets, "array<bigint>")("text").alias(
            "buckets"
        )
        sketches = persist(
            texts.select(
                "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), buckets
            )
        )
        sketches = _first_document_per_key(sketches, "digest", persist).onto(
            sketches, "left"
        )
        is_exact_duplicate = F.coalesce(F.col("first") != F.col("doc_id"), F.lit(False))
        exact_edges = persist(
            sketches.filter(is_exact_duplicate).select(
                F.col("doc_id").alias("a"), F.col("first").alias("b")
            )
        )

        doc_buckets = sketches.filter(~is_exact_duplicate).select(
            "doc_id", F.explode("buckets").alias("bucket")
        )
        members = persist(
            _first_document_per_key(doc_buckets, "bucket", persist).onto(doc_buckets)
        )
        groups = persist(
            members.select(F.col("first").alias("group"), "doc_id").distinct()
        )
        candidates = persist(
            Lookup(groups.select("doc_id").distinct(), ["doc_id"])
            .onto(texts, "left_semi")
            .distinct()
        )
        groups = groups.withColumn("active", F.col("doc_id") == F.col("group"))
        edges = _verify_candidates(groups, candidates, config, persist)

        unresolved = _find_unresolved_members(
            members, connected_components(edges, persist), persist
        )
        if not unresolved.isEmpty():
            pruned_groups = _prune_skewed_groups(
                unresolved, candidates, config, persist
            )
            edges = edges.union(
                _verify_candidates(pruned_groups, candidates, config, persist)
            )
        return written(
            connected_components(edges.union(exact_edges), persist).table.filter(
                F.col("node") != F.col("name")
            )
        )


def _first_document_per_key(df: DataFrame, key: str, persist: PersistFn) -> Lookup:
    """Return a lookup of the minimum `doc_id`, as `first`, for each key shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return Lookup(
        persist(id_ranges.filter(F.col("first") < F.col("last")).drop("last")), [key]
    )


def _verify_candidates(
    groups: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    persist: PersistFn,
) -> DataFrame:
    """Return edges connecting the `active` documents of each `group` to their near duplicates in that group."""
    members = Lookup(groups, ["doc_id"]).onto(candidates)
    members = members.withColumns(
        {
            "cost": F.ceil(F.octet_length("text") / _TEXT_BYTES),
            "draw": F.xxhash64("text"),
        }
    )
    chunk_size = TEXTS_PER_PART.of(groups.sparkSession)
    return persist(
        compare_within_groups(
            members, config.links, "a bigint, b bigint", chunk_size, persist
        )
    )


def _find_unresolved_members(
    members: DataFrame, clusters: Lookup, persist: PersistFn
) -> DataFrame:
    """Return the members of buckets that span several clusters, marked `active` if outside the bucket's largest.

    Buckets with the same largest cluster form one `group`, so its texts are shuffled once, not once per band.
    """
    members = apply_node_mapping(
        members.select("bucket", "doc_id", F.col("doc_id").alias("class")),
        "class",
        clusters,
    )
    largest_cluster = F.min(F.struct((-F.col("count")).alias("rank"), "class"))["class"]
    unresolved_buckets = (
        members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(largest_cluster.alias("group"), F.count("*").alias("classes"))
        .filter(F.col("classes") > 1)
    )
    grouped = Lookup(persist(unresolved_buckets), ["bucket"]).onto(members)
    return persist(
        grouped.select(
            "group", "doc_id", (F.col("class") != F.col("group")).alias("active")
        ).distinct()
    )


def _prune_skewed_groups(
    groups: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    persist: PersistFn,
) -> DataFrame:
    """Remove texts from skewed groups if they provably cannot match any other member.

    Shared boilerplate can fill a bucket with otherwise unrelated texts. A text cannot reach the
    threshold with any other if too much of its weight comes from shingles that are unique to it.
    """
    skew_threshold = _CROWDED_PARTS * TEXTS_PER_PART.of(groups.sparkSession)
    active_counts = groups.filter("active").groupBy("group").count()
    skewed_groups = Lookup(
        active_counts.filter(F.col("count") > skew_threshold).select("group"), ["group"]
    )
    if not skewed_groups.rows:
        return groups
    skewed_members = persist(skewed_groups.onto(groups, "left_semi"))
    shingles_udf = make_text_udf(
        config.weighted_shingles, "array<struct<shingle: bigint, weight: double>>"
    )
    total_weight = F.aggregate(
        "entries.weight", F.lit(0.0), lambda acc, weight: acc + weight
    )
    texts = Lookup(skewed_members.select("doc_id").distinct(), ["doc_id"]).onto(
        candidates, "left_semi"
    )
    unique_shingles = (
        texts.select("doc_id", shingles_udf("text").alias("entries"))
        .withColumn("total", total_weight)
        .select("doc_id", "total", F.inline_outer("entries"))
        .withColumn("share", F.col("weight") / F.col("total"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("doc_id").alias("doc_id"),
            F.min("share").alias("share"),
        )
        .filter(F.col("texts") == 1)
    )
    unmatchable_docs = (
        unique_shingles.groupBy("doc_id")
        .agg((1 - F.sum("share")).alias("bound"))
        .filter(F.col("bound") < config.threshold - 2 * _TOLERANCE)
        # The upper bound does not hold for an id with multiple texts.
        .join(
            texts.groupBy("doc_id").count().filter(F.col("count") > 1),
            "doc_id",
            "left_anti",
        )
    )
    remaining_members = Lookup(
        persist(unmatchable_docs.select("doc_id")), ["doc_id"]
    ).onto(skewed_members, "left_anti")
    return persist(
        skewed_groups.onto(groups, "left_anti").unionByName(remaining_members)
    )


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _pairwise_matches(
    bags: SparseCounts, shape: tuple[int, int], threshold: float
) -> np.ndarray:
    """Compare the first `shape[0]` texts with all texts and return a mask of the pairs that reach the threshold.

    The minimum of two weights is the sum of the weight increments of the occurrences both texts share.
    With one column per shingle occurrence, all intersections can therefore be computed as a matrix product.
    """
    num_left, num_texts = shape
    entry_indices, occurrence_indices = ragged_indices(bags.counts)
    occurrence_hashes = combine_hashes(
        bags.items[entry_indices].view(np.uint64), occurrence_indices
    )
    order = np.argsort(occurrence_hashes)
    equals_previous = np.concatenate(
        [[False], np.diff(occurrence_hashes[order]) == 0, [False]]
    )
    is_shared = equals_previous[:-1] | equals_previous[1:]
    order = order[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
    rows = bags.rows[entry_indices[order]]
    occurrence_indices = occurrence_indices[order]
    weight_increments = np.where(
        occurrence_indices > 0, np.log1p(1 / np.maximum(occurrence_indices, 1)), 1
    )

    intersections = np.zeros(shape)
    block_width = max(_MATRIX_CELLS // num_texts, 1)
    num_columns = columns[-1] + 1 if len(columns) else 0
    for start in range(0, num_columns, block_width):
        block = slice(*np.searchsorted(columns, [start, start + block_width]))
        matrix = np.zeros((num_texts, min(block_width, num_columns - start)))
        matrix[rows[block], columns[block] - start] = np.sqrt(weight_increments[block])
        intersections += matrix[:num_left] @ matrix.T
    totals = np.bincount(bags.rows, _sublinear_tf(bags.counts), num_texts)
    return (intersections > 0) & (
        intersections
        >= (threshold - _TOLERANCE) * (totals[:num_left, None] + totals - intersections)
    )
