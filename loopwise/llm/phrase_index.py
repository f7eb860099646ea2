"""A positional inverted index of a corpus, stored as a table, with phrase search.

The corpus is split on document boundaries into segments of a few megabytes. The index has one row per
segment and term, holding the term's positions. This keeps posting lists short even for the most frequent
words, and keeps the search load balanced however skewed the term distribution is.

A word is a run of ASCII digits, ASCII letters and non-ASCII characters. A term is the
64-bit hash of a word with its ASCII letters lower-cased.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loopwise.llm.arrays import (
    ragged_indices,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_budget,
)
from loopwise.llm.texts import (
    ALPHANUMERIC,
    iter_batch_slices,
    split_words,
    make_text_udf,
)
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import PersistFn
from loopwise.session import GROUP_ROWS, SizeLimit, use_small_arrow_batches

# Maximum bytes of text that are indexed, and later searched, as one unit. A segment never spans Arrow batches.
SEGMENT_BYTES = SizeLimit("spark.loopwise.segmentBytes", 2**23)

# A row with a `term` is a posting list of `count` positions, delta-encoded in `gaps`. Any other row is the
# document at index `place` in the segment, whose `count` words directly follow those of the previous document.
_INDEX_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("segment", "count", "term", "place", "doc_id")}
    | {"gaps": pa.binary()}
)
_MATCH_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("segment", "place", "doc_id", "phrase_id", "start", "stop")
    }
)
_POSITION_BITS = 32
_CANDIDATES_PER_BATCH = 2**19
_DOCUMENTS_PER_SEGMENT = 2**14
_ROWS_PER_BATCH = 2**14


def terms(text: Column | str) -> Column:
    """Return the terms of a text in order, or an empty array for null."""

    def tokenise(texts: pa.Array) -> pa.Array:
        words = split_words(texts, ALPHANUMERIC)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(words.counts), words.hashes.view(np.int64)
        )

    return make_text_udf(tokenise, "array<bigint>")(text)


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of every `text` without a shuffle. Write the result to a table before searching it.

    Each row is a separate document, even if its `doc_id` is null or duplicated. A null text has no words.
    """
    use_small_arrow_batches(docs.sparkSession)
    segment_bytes = SEGMENT_BYTES.of(docs.sparkSession)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for batch_slice in iter_batch_slices(
                batch["text"], segment_bytes, _DOCUMENTS_PER_SEGMENT
            ):
                yield from _build_segment_index(batch[batch_slice], next(segment_ids))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's unique key (`segment`, `place`) with its `doc_id` and `n_words`."""
    return index.where(F.col("place").isNotNull()).select(
        "segment", "place", "doc_id", F.col("count").alias("n_words")
    )


def find_phrases(
    index: DataFrame, phrases: DataFrame, persist: PersistFn, slop: int = 0
) -> DataFrame:
    """Find all occurrences of `phrases`, each given as a unique `phrase_id` and its `terms`.

    A match has the terms in order within one document, with at most `slop` intervening words in
    total. It is returned as the document's `segment`, `place` and `doc_id`, the `phrase_id`, and
    zero-based word offsets `start` (inclusive) and `stop` (exclusive). With slop, each occurrence of
    the first term starts at most one match, the shortest.

    A phrase is routed only to segments that contain its rarest term. Phrases are processed in blocks of
    bounded size, and each block receives only the segment's posting lists for the terms it uses.
    """
    total_terms = phrases.agg(F.sum(F.size("terms"))).first()[0] or 1
    num_blocks = math.ceil(total_terms / (10 * GROUP_ROWS.of(index.sparkSession)))
    phrases = phrases.withColumn(
        "block", F.pmod(F.xxhash64("phrase_id"), F.lit(num_blocks)).cast("int")
    )
    phrase_terms = phrases.withColumn("term", F.explode(F.array_distinct("terms")))
    query_terms = Lookup(
        persist(phrase_terms.select("term", "block").distinct()), ["term"]
    )

    postings = index.where(F.col("term").isNotNull())
    term_counts = query_terms.onto(postings.select("term", "count"), "left_semi")
    term_counts = Lookup(
        persist(term_counts.groupBy("term").agg(F.sum("count").alias("count"))),
        ["term"],
        at_most=query_terms.rows,
    )
    rarest_term = F.min(F.struct("count", "term"))["term"].alias("term")
    keyed_phrases = (
        term_counts.onto(phrase_terms, "left")
        .groupBy("block", "phrase_id", "terms")
        .agg(rarest_term)
    )
    routed_phrases = (
        Lookup(keyed_phrases, ["term"], at_most=total_terms)
        .onto(postings.select("term", "segment"))
        .drop("term")
    )

    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    return (
        query_terms.onto(postings)
        .unionByName(
            index.where(F.col("place").isNotNull()).withColumn("block", all_blocks)
        )
        .unionByName(routed_phrases, allowMissingColumns=True)
        .groupBy("segment", "block")
        .applyInArrow(
            lambda rows: _search_segment(rows, slop), from_arrow_schema(_MATCH_SCHEMA)
        )
    )


def _build_segment_index(
    docs: pa.RecordBatch, segment_id: int
) -> Iterator[pa.RecordBatch]:
    word_batches = [
        split_words(docs["text"][batch_slice], ALPHANUMERIC)
        for batch_slice in iter_batch_slices(docs["text"])
    ]
    doc_lengths = np.concatenate([words.counts for words in word_batches])
    encoded_terms = pc.dictionary_encode(
        pa.array(
            np.concatenate([words.hashes for words in word_batches]).view(np.int64)
        )
    )
    term_ids = encoded_terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        "<u4"
    )
    term_counts = np.bincount(term_ids)
    offsets = lengths_to_offsets(term_counts)
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    buffers = [None, pa.py_buffer(offsets * gaps.itemsize), pa.py_buffer(gaps)]
    packed_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(term_counts), buffers
    ).cast(pa.binary())
    for columns in (
        {"count": doc_lengths, "place": np.arange(len(docs)), "doc_id": docs["doc_id"]},
        {"count": term_counts, "term": encoded_terms.dictionary, "gaps": packed_gaps},
    ):
        num_rows = len(columns["count"])
        columns["segment"] = np.full(num_rows, segment_id)
        table = pa.table(
            [
                columns.get(field.name, pa.nulls(num_rows, field.type))
                for field in _INDEX_SCHEMA
            ],
            schema=_INDEX_SCHEMA,
        )
        yield from table.to_batches(_ROWS_PER_BATCH)


class _PostingLists(NamedTuple):
    """A segment's posting lists in `terms` order. `keys` packs the list id in the high bits and the position in the low."""

    terms: pa.Array
    offsets: np.ndarray
    keys: np.ndarray

    def first_from(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or a value far past the segment if there is none."""
        base_keys = list_ids << _POSITION_BITS
        return (
            self.keys[
                np.searchsorted(
                    self.keys, base_keys + np.clip(positions, 0, 2**_POSITION_BITS)
                )
            ]
            - base_keys
        )

    def positions(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all positions in the given lists and, for each position, the index of its list in `list_ids`."""
        input_indices, local_offsets = ragged_indices(
            self.offsets[list_ids + 1] - self.offsets[list_ids]
        )
        return (
            self.keys[self.offsets[list_ids][input_indices] + local_offsets]
            & (2**_POSITION_BITS - 1),
            input_indices,
        )


def _decode_postings(postings: pa.Table) -> _PostingLists:
    counts = postings["count"].to_numpy()
    offsets = lengths_to_offsets(counts)
    list_ids = lengths_to_row_indices(counts)
    prefix_sums = lengths_to_offsets(
        np.frombuffer(b"".join(postings["gaps"].to_pylist()), "<u4")
    )
    keys = (
        (list_ids << _POSITION_BITS) + prefix_sums[1:] - prefix_sums[offsets[list_ids]]
    )
    return _PostingLists(
        postings["term"].combine_chunks(),
        offsets,
        np.append(keys, (len(counts) + 1) << _POSITION_BITS),
    )


def _search_segment(rows: pa.Table, slop: int) -> pa.Table:
    """Find the matches in one segment. `rows` is the union of its posting lists, its documents and the query phrases."""
    postings, documents, phrases = (
        rows.filter(rows[name].is_valid()) for name in ("term", "place", "phrase_id")
    )
    matches = [_MATCH_SCHEMA.empty_table()]
    if not len(phrases):
        return matches[0]
    posting_lists = _decode_postings(postings)
    documents = documents.sort_by("place")
    doc_offsets = lengths_to_offsets(documents["count"].to_numpy())
    phrase_lengths = pc.list_value_length(phrases["terms"]).to_numpy()
    for length in np.unique(phrase_lengths):
        phrase_group = phrases.filter(phrase_lengths == length)
        list_ids = (
            pc.index_in(pc.list_flatten(phrase_group["terms"]), posting_lists.terms)
            .fill_null(-1)
            .to_numpy()
        )
        for phrase_idx, start, last in _find_occurrences(
            posting_lists, list_ids.astype(np.int64).reshape(-1, length), slop
        ):
            doc_idx = np.searchsorted(doc_offsets, start, side="right") - 1
            columns = (
                documents.select(["segment", "place", "doc_id"]).take(doc_idx).columns
            )
            columns += [
                phrase_group["phrase_id"].take(phrase_idx),
                start - doc_offsets[doc_idx],
                last + 1 - doc_offsets[doc_idx],
            ]
            matches.append(
                pa.table(columns, schema=_MATCH_SCHEMA).filter(
                    last < doc_offsets[doc_idx + 1]
                )
            )
    return pa.concat_tables(matches)


def _find_occurrences(
    posting_lists: _PostingLists, phrases: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each match's phrase index, first and last position. `phrases` has a row of list ids per phrase, -1 if missing."""
    matchable = np.flatnonzero((phrases >= 0).all(axis=1))
    term_counts = np.diff(posting_lists.offsets)[phrases]
    rarest_first = np.argsort(term_counts, axis=1)
    for batch_slice in slice_by_budget(
        term_counts[matchable].min(axis=1) * (slop + 1), _CANDIDATES_PER_BATCH
    ):
        # The only candidate starts are the rarest term's positions minus its offset in the phrase, allowing for slop.
        batch = matchable[batch_slice]
        positions, batch_idx = posting_lists.positions(
            phrases[batch, rarest_first[batch, 0]]
        )
        start = (
            (positions - rarest_first[batch[batch_idx], 0])[:, None]
            - np.arange(slop + 1)
        ).ravel()
        keys = np.unique(
            (np.repeat(batch[batch_idx], slop + 1) << _POSITION_BITS | start)[
                start >= 0
            ]
        )
        phrase_idx = keys >> _POSITION_BITS
        start = keys & (2**_POSITION_BITS - 1)
        for term_offsets in rarest_first.T[1:]:
            earliest = start + term_offsets[phrase_idx]
            within_slop = (
                posting_lists.first_from(
                    phrases[phrase_idx, term_offsets[phrase_idx]], earliest
                )
                <= earliest + slop
            )
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        last = start + phrases.shape[1] - 1
        if slop:
            # Each term is within `slop` of its expected position, but the terms must also appear in order.
            cursor = start
            for next_list_ids in phrases.T[1:]:
                cursor = posting_lists.first_from(next_list_ids[phrase_idx], cursor + 1)
            is_ordered = (
                posting_lists.first_from(phrases[phrase_idx, 0], start) == start
            ) & (cursor <= last + slop)
            phrase_idx = phrase_idx[is_ordered]
            start = start[is_ordered]
            last = cursor[is_ordered]
        yield phrase_idx, start, last
