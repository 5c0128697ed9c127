"""Test the operators' hashing, packing and succinct data structures against pure-Python references."""

import tracemalloc
import weakref
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from libgauge.llm import bloom, text
from libgauge.llm.arrays import mix64
from libgauge.llm.elias_fano import EliasFano, PackedInts
from libgauge.llm.ngram_trie import TrieLevel, mmap_parts, write_parts
from libgauge.llm.shards import (
    PACKET_SCHEMA,
    for_each_shard,
    coalesce_entries,
    merged,
    to_packets,
    totals,
)
from tests.llm.support import get_shingles, words_of
from tests.support import collect_multiset, session_settings

TEXTS = st.lists(st.none() | st.text("aAb É\t\n\x0b\x00\x85", max_size=40), max_size=8)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = text.word_hashes(pa.array(texts, pa.string()))
    words = list(map(words_of, texts))
    assert hashes.sizes.tolist() == list(map(len, words))
    all_words = [word for doc_words in words for word in doc_words]
    assert (
        len(set(zip(all_words, hashes.values)))
        == len(set(all_words))
        == len(set(hashes.values))
    )


@hypothesis_settings
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_overlap_matches_reference(texts, shingle_size):
    hashed = text.shingle_hashes(
        text.word_hashes(pa.array(texts, pa.string())), shingle_size
    ).distinct()
    expected = [get_shingles(words_of(doc), shingle_size) for doc in texts]
    for a, b in np.ndindex(len(texts), len(texts)):
        assert len(
            np.intersect1d(hashed.row(a), hashed.row(b), assume_unique=True)
        ) == len(expected[a] & expected[b])


def test_char_ngrams_are_independent_of_adjacent_rows_and_window_size(monkeypatch):
    def count_ngrams(texts: list[str], row: int) -> Counter:
        windows = text.char_ngrams(texts, range(1, 4), 20)
        return Counter(
            value
            for hashes, offsets in windows
            for value in hashes[:, offsets[row] : offsets[row + 1]].flat
        )

    expected = count_ngrams(["h\U0001f600llo world"], 0)
    monkeypatch.setattr(text, "WINDOW_CHARS", 5)
    assert count_ngrams(["before", "", "h\U0001f600llo world", "after"], 2) == expected


@hypothesis_settings
@given(st.lists(st.integers(-(2**40), 2**40)))
def test_packed_ints_round_trip(values):
    assert (
        PackedInts.of(np.array(values, np.int64))[np.arange(len(values))].tolist()
        == values
    )


@hypothesis_settings
@given(
    st.sampled_from([3, 1_000, 2**63 - 2]).flatmap(
        lambda max_value: st.lists(st.integers(0, max_value), min_size=1)
    )
)
def test_elias_fano_access_and_successor(values):
    values.sort()
    sequence = EliasFano.of(np.array(values))
    assert sequence[np.arange(len(values))].tolist() == values
    queries = [
        0,
        2**63 - 1,
        *values,
        *(value + 1 for value in values),
        *(value // 2 for value in values),
    ]
    positions, is_equal = sequence.successor(np.array(queries))
    assert positions.tolist() == [bisect_left(values, value) for value in queries]
    assert is_equal.tolist() == [value in values for value in queries]


def test_elias_fano_size_is_within_space_bound():
    sequence = EliasFano.of(
        np.cumsum(np.random.default_rng(1).integers(0, 2**11, 10_000))
    )
    assert 8 * (len(sequence.low.bits) + len(sequence.high.bits)) / 10_000 < 2 + 10.1


def test_memory_mapped_trie_level_finds_words_only_in_matching_context(tmp_path):
    nodes = [(0, 0), (0, 7), (2, 0), (2, 1), (2, 9), (3, 7)]
    write_parts(
        f"file:{tmp_path}/level",
        TrieLevel.of(*np.array(nodes).T, parent_count=5).parts(),
    )
    baseline_bytes = pa.total_allocated_bytes()
    level = TrieLevel.from_parts(mmap_parts(f"file:{tmp_path}/level"))
    assert pa.total_allocated_bytes() <= baseline_bytes
    queries = list(np.ndindex(5, 20))
    assert level.find(*np.array(queries).T).tolist() == [
        nodes.index(query) if query in nodes else -1 for query in queries
    ]


@pytest.mark.parametrize("shards", [9, 10_000], ids=["in one step", "in two steps"])
def test_packet_totals_match_group_by_sum(spark, shards):
    df = spark.range(50_000, numPartitions=3).select(
        xxhash64(col("id") % 700).alias("key"), col("id") - 9_000
    )

    def shard_batches(batches):
        for batch in batches:
            keys, values = (column.to_numpy() for column in batch.columns)
            yield to_packets(keys, shards, [keys, values])

    totals_df = totals(
        df.mapInArrow(shard_batches, PACKET_SCHEMA), shards, ["key", "sum"]
    )
    assert collect_multiset(totals_df) == collect_multiset(
        df.groupBy("key").sum(df.columns[1])
    )


def test_merge_preserves_sums_with_partial_aggregation(monkeypatch):
    monkeypatch.setattr("libgauge.llm.shards.SHARD_ENTRIES", 4)
    keys, sums = merged([np.arange(5), np.full(5, value)] for value in range(100))
    assert (keys.tolist(), sums.tolist()) == ([0, 1, 2, 3, 4], [4_950] * 5)


def test_totals_use_bounded_memory_for_low_cardinality_keys(monkeypatch):
    chunks = ([np.arange(50_000) % 100, np.ones(50_000, np.int64)] for _ in range(60))
    monkeypatch.setattr(
        "libgauge.llm.shards.for_each_shard",
        lambda _packets, _shards, shard_fn, _: shard_fn(0, 0, chunks),
    )
    tracemalloc.start()
    try:
        (totals_batch,) = totals(None, 1, ["key", "sum"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert totals_batch.to_pydict() == {"key": list(range(100)), "sum": [30_000] * 100}
    assert peak_bytes < 8 * 2**20


def test_coalesce_entries_releases_input_arrays(monkeypatch):
    monkeypatch.setattr("libgauge.llm.shards.CHUNK_ENTRIES", 4)
    arrays = [np.arange(4), np.arange(4, 8)]
    first_array_ref = weakref.ref(arrays[0])
    coalesced = coalesce_entries([arrays.pop(0)] for _ in range(2))
    assert next(coalesced)[0].tolist() == list(range(8)) and first_array_ref() is None


def test_hot_key_entries_are_distributed_across_tasks(spark):
    def shard_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield to_packets(ids * (ids % 4 == 0), 4, [mix64(ids)])

    def count_entries(_kind, _shard, chunks):
        yield pa.record_batch({"entries": [sum(len(values) for (values,) in chunks)]})

    packets_df = spark.range(600_000, numPartitions=6).mapInArrow(
        shard_batches, PACKET_SCHEMA
    )
    counts_df = for_each_shard(
        packets_df, 4, count_entries, "entries bigint", whole=False
    )
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512k"}
    ):
        entries_per_task = [
            entries
            for _, entries in counts_df.groupBy(spark_partition_id())
            .sum("entries")
            .collect()
        ]
    assert sum(entries_per_task) == 600_000 and max(entries_per_task) < 240_000


@pytest.mark.parametrize("max_bytes, false_positives", [(2**20, 0.02), (64, 1.0)])
def test_duplicate_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, max_bytes, false_positives
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BYTES", max_bytes)
    duplicate_filter = bloom.broadcast_bloom_filter(
        spark.range(20_000).union(spark.range(2_000)), 22_000, twice=True
    ).value
    assert duplicate_filter.segments.size <= max_bytes
    assert duplicate_filter.may_hold(np.arange(2_000)).all()
    assert duplicate_filter.may_hold(np.arange(2_000, 20_000)).mean() <= false_positives
