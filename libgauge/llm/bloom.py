"""Sharded Bloom filters built in parallel, one segment per task."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from libgauge.llm.arrays import GOLDEN_GAMMA, mix64
from libgauge.llm.shards import (
    PACKET_SCHEMA,
    Entries,
    for_each_shard,
    choose_shard_count,
    to_packets,
)
from libgauge.operators.skew import skew_join_lookup
from libgauge.session import materialize_with_metrics

BYTES_PER_KEY = 2
NUM_PROBES = 3
# Size limit for a broadcast filter. Past this limit, additional keys only raise the false positive rate.
MAX_BROADCAST_BYTES = 64 * 2**20


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit keys. Each row of `segments` holds all the bits for the keys of one shard."""

    segments: np.ndarray

    @classmethod
    def empty(cls, segment_bytes: int, num_segments: int = 1) -> "BloomFilter":
        return cls(np.zeros((num_segments, segment_bytes), np.uint8))

    def add(self, keys: np.ndarray) -> None:
        for offsets, masks in self._probes(keys):
            np.bitwise_or.at(self.segments.ravel(), offsets, masks)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        return np.all(
            [
                self.segments.ravel()[offsets] & masks
                for offsets, masks in self._probes(keys)
            ],
            axis=0,
        )

    def _probes(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        num_segments, segment_bytes = map(np.uint64, self.segments.shape)
        hashes = mix64(keys)
        segment_starts = hashes % num_segments * segment_bytes
        for _ in range(NUM_PROBES):
            hashes = mix64(hashes + GOLDEN_GAMMA)
            yield segment_starts + (hashes >> 3) % segment_bytes, (
                1 << (hashes & 7)
            ).astype(np.uint8)


def broadcast_bloom_filter(
    keys: DataFrame, count: int, twice: bool = False
) -> Broadcast:
    """Build and broadcast a `BloomFilter` from a single-column DataFrame of `count` rows.

    With `twice`, build a filter of duplicate keys instead. Each shard streams its keys through two filters, adding a
    key to the output filter if it has been seen before. Only the output filter is collected and capped at
    `MAX_BROADCAST_BYTES`, so the task-local filter of seen keys stays accurate at any input size.
    """
    spark = keys.sparkSession
    num_shards = choose_shard_count(spark, count)
    uncapped_bytes = math.ceil(BYTES_PER_KEY * count / num_shards) + 1
    segment_bytes = max(1, min(uncapped_bytes, MAX_BROADCAST_BYTES // num_shards))

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            yield to_packets(values, num_shards, [values])

    def build_segment(
        _kind: int, shard: int, chunks: Iterator[Entries]
    ) -> Iterator[pa.RecordBatch]:
        seen_filter = BloomFilter.empty(uncapped_bytes)
        output_filter = BloomFilter.empty(segment_bytes)
        for (values,) in chunks:
            values, counts = np.unique(values, return_counts=True)
            output_filter.add(
                values[(counts > 1) | seen_filter.may_hold(values)] if twice else values
            )
            seen_filter.add(values)
        yield pa.record_batch(
            {"shard": [shard], "bits": [output_filter.segments.tobytes()]}
        )

    merged_filter = BloomFilter.empty(segment_bytes, num_shards)
    segments_df = for_each_shard(
        keys.mapInArrow(partition_keys, PACKET_SCHEMA),
        num_shards,
        build_segment,
        "shard bigint, bits binary",
    )
    for shard, bits in segments_df.collect():
        merged_filter.segments[shard] = np.frombuffer(bits, np.uint8)
    return spark.sparkContext.broadcast(merged_filter)


def bloom_filtered_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a `left` or `left_anti` join, shuffling only the rows whose first join key passes a Bloom filter.

    `df` is scanned twice. For rows holding full documents, this is cheaper than shuffling the unmatched rows.
    """
    key_hash = xxhash64(col(keys[0]).cast("string"))
    lookup_df, metrics = materialize_with_metrics(lookup_df, keys=F.count("*"))
    bloom_filter = broadcast_bloom_filter(lookup_df.select(key_hash), metrics["keys"])

    @arrow_udf("boolean")
    def may_match(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.value.may_hold(hashes.to_numpy()))

    joined_df = skew_join_lookup(df.filter(may_match(key_hash)), lookup_df, keys, how)
    return joined_df.unionByName(
        df.filter(~may_match(key_hash)), allowMissingColumns=True
    )
