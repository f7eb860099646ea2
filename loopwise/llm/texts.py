"""Vectorized tokenization and shingling of text batches into 64-bit hashes, with no Python object per word."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    ragged_indices,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    slice_by_budget,
)
from loopwise.session import use_small_arrow_batches

# Pad the unused part of an eight-byte block with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.array(
    [2**64 - 256**used_bytes for used_bytes in range(9)], np.uint64
)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Build a lookup table mapping each byte to the 1-based index of its first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                byte_class
                for byte_class, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xff]")
NON_BLANK = build_byte_class_table(rb"\S")


def iter_batch_slices(
    texts: pa.Array, size: int = 2**17, rows: int = 512
) -> Iterator[slice]:
    """Yield slices of whole texts, each limited to roughly `size` bytes and `rows` texts, to bound memory usage."""
    return slice_by_budget(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + size // rows,
        size,
    )


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `batch_fn` to a text column in small batches."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    use_small_arrow_batches(SparkSession.active())
    return F.arrow_udf(apply_in_batches, return_type)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated bytes and offsets. Nulls count as empty."""
    empty = pa.scalar(b"", pa.large_binary())
    space = pa.scalar(b" ", pa.large_binary())
    padded = pc.binary_join_element_wise(
        empty, texts.cast(pa.large_binary()).fill_null(empty), empty, space
    )
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    return padded.buffers()[2][: offsets[-1]].to_pybytes(), offsets


class TokenizedTexts(NamedTuple):
    """A tokenized batch: word hashes in order, word counts per text, and the first and last byte of each word."""

    hashes: np.ndarray
    counts: np.ndarray
    first_bytes: np.ndarray
    last_bytes: np.ndarray


def split_words(texts: pa.Array, byte_class_table: bytes) -> TokenizedTexts:
    """Tokenize texts into runs of bytes with the same nonzero class. Word hashes are ASCII case-insensitive."""
    data, offsets = concat_texts(texts)
    byte_classes = np.frombuffer(data.translate(byte_class_table), np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    start_indices = np.flatnonzero(byte_classes[boundaries] != 0)
    starts = boundaries[start_indices]
    stops = boundaries[start_indices + 1]
    raw_bytes = np.frombuffer(data, np.uint8)
    hashes = _hash_words(data.lower(), starts, stops - starts)
    return TokenizedTexts(
        hashes,
        np.diff(np.searchsorted(starts, offsets)),
        raw_bytes[starts],
        raw_bytes[stops - 1],
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    blocks = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(blocks[starts] | _PADDING_MASKS[np.minimum(lengths, 8)])
    long_word_idx = np.flatnonzero(lengths > 8)
    word_idx, block_idx = ragged_indices((lengths[long_word_idx] - 1) // 8)
    word_idx = long_word_idx[word_idx]
    byte_offsets = 8 * (block_idx + 1)
    tail_blocks = (
        blocks[starts[word_idx] + byte_offsets]
        | _PADDING_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    np.add.at(hashes, word_idx, combine_hashes(mix64(tail_blocks), byte_offsets))
    return hashes


def hash_shingles(
    word_hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each `width`-word shingle. A shorter text with any words yields one shingle."""
    padding = width - 1
    padded = np.zeros(len(word_hashes) + padding * (len(word_counts) + 1), np.uint64)
    padded[
        np.arange(len(word_hashes)) + padding * lengths_to_row_indices(word_counts)
    ] = word_hashes
    rolling_hashes = padded[: len(padded) - padding].copy()
    for offset in range(1, width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
    text_idx, positions = ragged_indices(
        np.maximum(word_counts - padding, word_counts > 0)
    )
    return text_idx, mix64(
        rolling_hashes[lengths_to_offsets(word_counts + padding)[text_idx] + positions]
    )
