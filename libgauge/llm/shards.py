"""Shuffle utilities for large numbers of small entries, such as one per word of a corpus.

Spark's per-row overhead is several times the size of such an entry, so the entries in a batch that target the same
shard are packed into one compressed row (a packet). The shard count scales with the data to bound per-task memory.
If a batch would split into too many packets to amortize the overhead, the shuffle runs in two stages: entries are
partitioned by shard range first, then repartitioned by shard.

Partitioning depends only on an entry's key, never on its batch, so a retried task sends the same entries to the same
shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from libgauge.llm.arrays import mix64, find_runs, sum_by_key
from libgauge.session import get_shuffle_partitions

PACKET_SCHEMA = "kind int, shard int, payload binary"
SHARD_ENTRIES = 2**21
CHUNK_ENTRIES = 2**19
MAX_PACKETS_PER_BATCH = 2**12

# Entries in columnar layout: equal-length arrays of 64-bit integers.
Entries = Sequence[np.ndarray]
ShardProcessor = Callable[[int, int, Iterator[Entries]], Iterable[pa.RecordBatch]]


def choose_shard_count(spark: SparkSession, num_entries: int) -> int:
    """Return a shard count that keeps shards small and uses all available cores."""
    return max(
        math.ceil(num_entries / SHARD_ENTRIES), spark.sparkContext.defaultParallelism
    )


def coalesce_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    """Coalesce small chunks of entries into chunks large enough to partition efficiently."""
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += max(map(len, chunk))
        if num_buffered >= 2 * CHUNK_ENTRIES:
            yield _drain_buffer(buffer)
            num_buffered = 0
    if buffer:
        yield _drain_buffer(buffer)


def _drain_buffer(buffer: list[Entries]) -> Entries:
    """Concatenate the buffered chunks and clear the buffer. Only one column at a time is duplicated in memory."""
    columns = list(zip(*buffer))
    buffer.clear()
    return [np.concatenate(columns.pop(0)) for _ in range(len(columns))]


def to_packets(
    keys: np.ndarray, num_shards: int, entries: Entries, kind: int = 0
) -> pa.RecordBatch:
    """Hash-partition entries by key into packets, preserving their order within each packet."""
    shard_ids = (mix64(keys) % np.uint64(num_shards)).view(np.int64)
    range_size = _shards_per_packet(num_shards)
    return _build_packets(
        shard_ids // range_size,
        entries if range_size == 1 else [shard_ids % range_size, *entries],
        kind,
    )


def _shards_per_packet(num_shards: int) -> int:
    """Return the number of consecutive shards that share a packet in the first shuffle stage."""
    return math.ceil(num_shards / MAX_PACKETS_PER_BATCH)


def _build_packets(
    shard_ids: np.ndarray, entries: Entries, kind: int
) -> pa.RecordBatch:
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    order = np.argsort(shard_ids, kind="stable")
    starts, sizes = find_runs(shard_ids[order])
    # Split the values into byte planes, which compress much better than whole values.
    planes = (
        plane
        for column in entries
        for plane in column[order].view(np.uint8).reshape(-1, 8).T
    )
    plane_mask = bytes(
        bool(byte)
        for column in entries
        for byte in np.bitwise_or.reduce(column).tobytes()
    )
    planes, compressor = [
        plane.copy() for plane in compress(planes, plane_mask)
    ], zstandard.ZstdCompressor(level=1)

    def encode_payload(start: int, size: int) -> bytes:
        stream = compressor.compressobj(size * len(planes))
        parts = [size.to_bytes(4), bytes([len(plane_mask)]), plane_mask]
        for plane in planes:
            parts += stream.compress(plane[start : start + size]), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        return b"".join([*parts, stream.flush()])

    return pa.record_batch(
        {
            "kind": np.full(len(starts), kind, np.int32),
            "shard": shard_ids[order[starts]].astype(np.int32),
            "payload": pa.array(
                map(encode_payload, starts.tolist(), sizes.tolist()), pa.binary()
            ),
        }
    )


def _unpack(payloads: list[bytes]) -> Entries:
    sizes = [int.from_bytes(payload[:4]) for payload in payloads]
    num_planes = payloads[0][4]
    planes, offset, decompressor = (
        np.zeros((num_planes, sum(sizes)), np.uint8),
        0,
        zstandard.ZstdDecompressor(),
    )
    for payload, size in zip(payloads, sizes):
        plane_mask = np.frombuffer(payload, bool, num_planes, 5)
        data = decompressor.decompress(payload[5 + num_planes :])
        planes[plane_mask, offset : offset + size] = np.frombuffer(
            data, np.uint8
        ).reshape(-1, size)
        offset += size
    columns = [np.zeros(offset, np.int64) for _ in range(num_planes // 8)]
    for plane_idx in np.flatnonzero(planes.max(axis=1)):
        columns[plane_idx // 8].view(np.uint8)[plane_idx % 8 :: 8] = planes[plane_idx]
    return columns


def _unpack_in_chunks(payloads: Iterable[bytes]) -> Iterator[Entries]:
    buffer, num_buffered = [], 0
    for payload in payloads:
        buffer.append(payload)
        num_buffered += int.from_bytes(payload[:4])
        if num_buffered >= CHUNK_ENTRIES:
            yield _unpack(buffer)
            buffer, num_buffered = [], 0
    if buffer:
        yield _unpack(buffer)


def for_each_shard(
    packets: DataFrame,
    num_shards: int,
    func: ShardProcessor,
    schema: str,
    whole: bool = True,
) -> DataFrame:
    """Shuffle the packets and call `func(kind, shard, chunks)` for each shard, passing its entries in bounded chunks.

    Set `whole=False` if `func` can process partial shards. Spark can then split large shards across tasks, which
    avoids skew from hot keys.
    """
    range_size = _shards_per_packet(num_shards)

    def split_shard_range(
        kind: int, range_id: int, chunks: Iterator[Entries]
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_packets(range_id * range_size + offsets, entries, kind)
            for offsets, *entries in chunks
        )

    if range_size > 1:
        packets = _apply_per_shard(
            packets.hint("rebalance", "shard"), split_shard_range, PACKET_SCHEMA
        )
    num_partitions = min(num_shards, get_shuffle_partitions(packets.sparkSession))
    partitioned = (
        packets.repartitionById(num_partitions, "shard")
        if whole
        else packets.hint("rebalance", "shard")
    )
    return _apply_per_shard(partitioned, func, schema)


def _apply_per_shard(
    packets: DataFrame, func: ShardProcessor, schema: str
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["kind"].to_pylist(), batch["shard"].to_pylist(), batch["payload"]
            )
        )
        for (kind, shard), shard_rows in groupby(rows, key=lambda row: row[:2]):
            yield from func(
                kind,
                shard,
                _unpack_in_chunks(payload.as_py() for _, _, payload in shard_rows),
            )

    return packets.sortWithinPartitions("shard", "kind").mapInArrow(
        process_partition, schema
    )


def merged(
    chunks: Iterable[Entries],
    combine: Callable[..., Entries] = sum_by_key,
    few_keys: bool = False,
) -> Entries:
    """Aggregate one or more chunks by key, using memory proportional to the number of distinct keys.

    A typical shard is aggregated in a single call. With `few_keys`, chunks are aggregated incrementally.
    """
    buffer = []
    num_buffered = 0
    limit = 0 if few_keys else 2 * SHARD_ENTRIES
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk[0])
        if num_buffered > limit:
            buffer = [combine(*_drain_buffer(buffer))]
            num_buffered = len(buffer[0][0])
            limit = max(limit, 2 * num_buffered)
    return combine(*_drain_buffer(buffer))


def totals(
    packets: DataFrame, num_shards: int, column_names: Sequence[str]
) -> DataFrame:
    """Sum `(key, value, ...)` entries into one row per key. The entries must be sharded by that key."""

    def sum_shard(
        _kind: int, _shard: int, chunks: Iterator[Entries]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(merged(chunks, few_keys=True), names=column_names)

    return for_each_shard(
        packets,
        num_shards,
        sum_shard,
        ", ".join(f"{name} bigint" for name in column_names),
    )
