"""Vectorized hashing of words, shingles and character n-grams over batches of texts.

Words and shingles are identified by 64-bit hashes. The collision probability for a given pair is about 2**-64.
"""

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, translate

from libgauge.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    sliding_uint64_view,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process text in chunks small enough for the intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 2**19
WINDOW_CHARS = 2**17

BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def build_folding_table(separators: str) -> bytes:
    """Build a `bytes.translate` table that lowercases A-Z and maps the separators to spaces."""
    return bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )


WHITESPACE_FOLDING = build_folding_table(WHITESPACE)
WHITESPACE_AND_PUNCTUATION_FOLDING = build_folding_table(
    WHITESPACE + string.punctuation
)


def sanitize_utf8(text: str | Column) -> Column:
    """Make text safe to decode in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Split the rows into slices of about `size` bytes of text. Individual texts are never split."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return (
        slice(start, end)
        for start, end in zip(boundaries, boundaries[1:])
        if end > start
    )


def iter_ids_and_texts(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield `(ids, texts)` slices from batches with two columns: a non-null integer ID and a text."""
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), batch.column(1)
        yield from ((ids[rows], texts[rows]) for rows in slice_by_bytes(texts, size))


def word_hashes(texts: pa.Array, folding_table: bytes = WHITESPACE_FOLDING) -> Ragged:
    """Hash the words of each text in order, after lowercasing A-Z. Null texts produce no words."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    data = b" ".join([b"", *encoded, b" " * 8]).translate(folding_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    text_starts = sizes_to_offsets(
        np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    )
    return Ragged(
        _hash_slices(data, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def _hash_slices(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash slices in 8-byte blocks: the first block of every slice, then the remaining blocks of longer slices."""
    blocks = sliding_uint64_view(data)
    hashes = mix64(blocks[starts] & BYTE_MASKS.take(sizes, mode="clip")) + sizes.view(
        np.uint64
    )
    long_idx = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_idx] - 1) >> 3
    slice_idx = np.repeat(long_idx, tail_counts)
    offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
    tail_blocks = blocks[starts[slice_idx] + offsets] & BYTE_MASKS.take(
        sizes[slice_idx] - offsets, mode="clip"
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(tail_blocks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        sizes_to_offsets(tail_counts)[:-1],
    )
    return mix64(hashes)


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each window of `width` words, in order. Shorter texts produce one shingle, or none if they have no words."""
    pad_sizes = np.where(words.sizes > 0, np.maximum(width - words.sizes, 0), 0)
    offsets = sizes_to_offsets(words.sizes + pad_sizes)
    pad_positions = np.append(
        np.repeat(words.offsets[1:], pad_sizes), [words.offsets[-1]] * width
    )
    padded = np.insert(words.values, pad_positions, 0)

    hashes = np.zeros(offsets[-1], np.uint64)
    for step in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[step : step + len(hashes)]
    overrun = np.where(words.sizes > 0, width - 1, 0)
    crosses_boundary = np.zeros(len(hashes), bool)
    crosses_boundary[concat_ranges(offsets[1:] - overrun, overrun)] = True
    return Ragged(mix64(hashes), offsets).without(crosses_boundary)


def char_ngrams(
    texts: Sequence[str],
    orders: range,
    bits: int,
    folding_table: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hash the character n-grams of all texts to `bits` bits, in windows of bounded size.

    For each window, yield a matrix with one row per n-gram order and one column per position, along with the column
    offset of each text. Texts are padded with spaces. If given, `folding_table` remaps code points before hashing.
    """
    padding = " " * (orders[-1] - 1)
    joined = padding.join(["", *texts, ""])
    offsets = sizes_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + len(padding)
    )
    for start in range(0, offsets[-1], WINDOW_CHARS):
        code_points = np.frombuffer(
            joined[start : start + WINDOW_CHARS + len(padding)].encode("utf-32-le"),
            np.uint32,
        )
        code_points = (
            code_points if folding_table is None else folding_table.take(code_points)
        )
        size = len(code_points) - len(padding)
        rolling_hash = np.ones(size, np.uint32)
        buckets = np.empty((len(orders), size), np.int64)
        for order in range(1, orders.stop):
            rolling_hash += code_points[order - 1 : order - 1 + size]
            rolling_hash *= np.uint32(GOLDEN_GAMMA >> 32)
            if order in orders:
                buckets[orders.index(order)] = rolling_hash >> (32 - bits)
        yield buckets, np.clip(offsets - start, 0, size)
