"""Detect benchmark contamination in training documents using size-partitioned MinHash and exact containment.

A short item in a long document has near-zero Jaccard similarity, so a document-level MinHash would miss it. Items are
therefore partitioned by shingle count, and each partition is compared against document windows of a similar size.
For each hash function, an item's minimum-hash shingle appears in a contaminated document with probability at least
equal to the containment, and is then the minimum of its window with probability at least 0.5. This bound holds
regardless of document length or where the item's fragments appear, and determines the number of hash functions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from libgauge.llm.arrays import Ragged, find_sorted, mix64, concat_ranges, find_runs
from libgauge.llm.rows import to_spark_type
from libgauge.llm.text import (
    WHITESPACE_AND_PUNCTUATION_FOLDING,
    slice_by_bytes,
    shingle_hashes,
    word_hashes,
)
from libgauge.session import computed_once, materialize

MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "item_shingles": pa.int64(),
        "shared_shingles": pa.int64(),
        "containment": pa.float64(),
    }
)
MATCH_LIST_TYPE = pa.list_(MATCH_TYPE)

# Approximate bytes of benchmark items per broadcast index, counting both text and MinHash entries.
INDEX_BYTES = 64 * 2**20
BYTES_PER_SIGNATURE = 32
MAX_WINDOW_LEVEL = 10


@dataclass(frozen=True)
class Containment:
    """Match rule: a document must contain at least `percent`% of an item's distinct `shingle_words`-word shingles.

    Text is split on whitespace and ASCII punctuation, with A-Z lowercased. Items shorter than one shingle must match
    in full, and items under `min_item_words` words are ignored as too short to indicate contamination. `miss_chance`
    bounds the false negative probability of the MinHash step for a document right at the threshold.

    Changing one word alters up to `shingle_words` shingles, so the default threshold is well below 100%. It detects
    an item of 13 or more words with any one word changed, and half of an item of 24 or more words.
    """

    shingle_words: int = 5
    percent: int = 40
    min_item_words: int = 4
    miss_chance: float = 1e-7

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 < self.miss_chance < 1 <= min(self.shingle_words, self.min_item_words)
        ):
            raise ValueError(
                "Containment needs a percentage, a chance of missing below 1, and at least one word"
            )

    def multipliers(self) -> np.ndarray:
        """Return one odd multiplier per hash function, each defining a permutation of the 32-bit shingle hashes."""
        num_hashes = math.ceil(
            math.log(self.miss_chance) / math.log(1 - self.percent / 200)
        )
        return mix64(np.arange(1, num_hashes + 1)).astype(np.uint32) | 1


class _MinHashPartition:
    """MinHash values of similarly sized items, as sorted `(hash_index, value)` keys with a membership prefilter."""

    def __init__(self, items: np.ndarray, signatures: np.ndarray):
        keys = (np.arange(len(signatures))[:, None] << 32 | signatures).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.tile(items, len(signatures))[order].astype(np.int32)
        self.present = np.zeros(2 ** max(18, (8 * len(keys)).bit_length()), bool)
        self.present[keys & (len(self.present) - 1)] = True

    def hits(
        self, hash_index: int, min_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows that share a MinHash value with an item, and the first matching key position for each."""
        windows = np.flatnonzero(
            self.present.take(min_hashes & (len(self.present) - 1))
        )
        positions, found = find_sorted(
            self.keys, min_hashes[windows].astype(np.int64) | hash_index << 32
        )
        return windows[found], positions[found]

    def items_at(self, positions: np.ndarray) -> np.ndarray:
        ends = np.searchsorted(self.keys, self.keys[positions], side="right")
        return np.unique(self.items[concat_ranges(positions, ends - positions)])


class _ItemIndex:
    """Index of items with the same shingle width. The partition at level `n` uses windows of `2**n` shingles."""

    def __init__(
        self, ids: list[int | None], words: Ragged, width: int, rule: Containment
    ):
        self.ids, self.width, self.rule = ids, width, rule
        self.sets = shingle_hashes(words, width).distinct()
        hashes32 = self.sets.values.astype(np.uint32)
        signatures = np.array(
            [
                Ragged(hashes32 * m, self.sets.offsets).reduce(np.minimum)
                for m in rule.multipliers()
            ]
        )
        levels = np.minimum(np.log2(self.sets.sizes).astype(int), MAX_WINDOW_LEVEL)
        self.partitions = {
            level: _MinHashPartition(
                np.flatnonzero(levels == level), signatures[:, levels == level]
            )
            for level in np.unique(levels).tolist()
        }

    def search(self, words: Ragged) -> Iterator[tuple[int, tuple]]:
        """Yield `(document row, match)` for each candidate that passes the exact containment check."""
        shingles = shingle_hashes(words, self.width)
        for row, items in self._candidates(shingles):
            item_shingles = self.sets.take(items)
            _, found = find_sorted(np.sort(shingles.row(row)), item_shingles.values)
            overlaps = Ragged(found, item_shingles.offsets).reduce(np.add, np.int64)
            sizes = item_shingles.sizes
            for i in np.flatnonzero(100 * overlaps >= self.rule.percent * sizes):
                yield row, (
                    self.ids[items[i]],
                    sizes[i],
                    overlaps[i],
                    overlaps[i] / sizes[i],
                )

    def _candidates(self, shingles: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(row, items)` per partition, where each item shares a MinHash value with one of the row's windows."""
        max_level = max(self.partitions)
        # Pad each document's last window by repeating its last shingle.
        pad_positions = np.repeat(shingles.offsets[1:], -shingles.sizes % 2**max_level)
        hashes32 = np.insert(
            shingles.values, pad_positions, shingles.values[pad_positions - 1]
        ).astype(np.uint32)
        doc_ends = np.cumsum(shingles.sizes + -shingles.sizes % 2**max_level)

        hits = {level: [] for level in self.partitions}
        for hash_index, multiplier in enumerate(self.rule.multipliers()):
            min_hashes = hashes32 * multiplier
            for level in range(max_level + 1):
                min_hashes = (
                    np.minimum(min_hashes[0::2], min_hashes[1::2])
                    if level
                    else min_hashes
                )
                if level in hits:
                    hits[level].append(
                        self.partitions[level].hits(hash_index, min_hashes)
                    )

        for level, partition in self.partitions.items():
            windows, positions = map(np.concatenate, zip(*hits[level]))
            pairs = np.unique(
                np.searchsorted(doc_ends, windows << level, side="right") << 32
                | positions
            )
            for start, size in zip(*find_runs(pairs >> 32)):
                yield pairs[start] >> 32, partition.items_at(
                    pairs[start : start + size] & 0xFFFFFFFF
                )


def with_benchmark_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: Containment = Containment()
) -> DataFrame:
    """Add a `matches` column of the benchmark items `(item_id, text)` found in each full `text`, sorted by item id.

    Documents are not shuffled. A benchmark larger than `INDEX_BYTES` is split into buckets of about that size, and
    the documents are materialized between buckets so that each executor needs only one index at a time.

    All rows are returned. The list is empty if the text is null or empty, or if the benchmark is empty. Items are
    deduplicated, and those without an id are reported with a null id. An existing `matches` column is overwritten.
    """
    items_df = benchmark_df.filter(isnotnull("text")).select(
        col("item_id").cast("bigint"), "text"
    )
    item_bytes = octet_length("text") + BYTES_PER_SIGNATURE * len(rule.multipliers())
    num_buckets = math.ceil(
        (items_df.agg(F.sum(item_bytes)).first()[0] or 1) / INDEX_BYTES
    )

    docs_df = docs_df.withColumn(
        "matches", array().cast(to_spark_type(MATCH_LIST_TYPE))
    )
    for bucket in range(num_buckets):
        bucket_df = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(num_buckets)) == bucket
        ).distinct()
        docs_df = materialize(docs_df) if bucket else docs_df
        docs_df = computed_once(
            docs_df, "matches", sort_array(concat("matches", _matches(bucket_df, rule)))
        )
    return docs_df


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: Containment = Containment()
) -> DataFrame:
    """Return the rows for which `with_benchmark_matches` finds no match, preserving all columns."""
    nested_df = docs_df.select("text", struct("*").alias("row"))
    return (
        with_benchmark_matches(nested_df, benchmark_df, rule)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def _matches(items: DataFrame, rule: Containment) -> Column:
    table = items.toArrow()
    words = word_hashes(
        table["text"].combine_chunks(), WHITESPACE_AND_PUNCTUATION_FOLDING
    )
    widths = np.where(
        words.sizes >= rule.min_item_words,
        np.minimum(words.sizes, rule.shingle_words),
        0,
    )
    indexes = []
    for width in np.unique(widths[widths > 0]).tolist():
        item_rows = np.flatnonzero(widths == width)
        indexes.append(
            _ItemIndex(
                table["item_id"].take(item_rows).to_pylist(),
                words.take(item_rows),
                width,
                rule,
            )
        )
    broadcast_indexes = items.sparkSession.sparkContext.broadcast(indexes)

    @arrow_udf(to_spark_type(MATCH_LIST_TYPE))
    def find_matches(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for row_slice in slice_by_bytes(texts):
            document_words = word_hashes(
                texts[row_slice], WHITESPACE_AND_PUNCTUATION_FOLDING
            )
            for index in broadcast_indexes.value:
                for row, match in index.search(document_words):
                    matches[row_slice.start + row].append(match)
        return pa.array(matches, MATCH_LIST_TYPE)

    return find_matches("text")
