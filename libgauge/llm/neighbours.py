"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and a cell is a pair of centroids. A query probes cells in
order of summed distance until it has enough distinct candidate vectors, whose entries are then reranked by exact
distance. The candidate count is calibrated against brute-force search, so recall does not depend on manual tuning.
"""

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    count_distinct,
    desc,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from libgauge.llm.arrays import mix64, sizes_to_offsets, concat_ranges, find_runs
from libgauge.llm.rows import to_record_batches, to_spark_type
from libgauge.session import materialize, get_shuffle_partitions

log = logging.getLogger(__name__)

ENTRIES_PER_CELL = 8
# Limits the broadcast size: two codebooks, plus two counts per pair of centroids.
MAX_CENTROIDS = 1_024
KMEANS_STEPS = 15
SHARD_VALUES = 2**22
ROWS_PER_BATCH = 1_024

PROBE_SCHEMA = pa.struct(
    {
        "shard": pa.int32(),
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "cells": pa.list_(pa.int32()),
    }
)
NEIGHBOUR_SCHEMA = pa.struct(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = np.split(vectors, [self.first.shape[1]], axis=-1)
        return _relative_distances(first, self.first), _relative_distances(
            second, self.second
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return (first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)).astype(
            np.int32
        )

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells, nearest first. The heap holds one candidate per first-half centroid reached so far."""
        first, second = (
            sorted(zip(half.tolist(), range(len(half))))
            for half in self.distances(query)
        )
        heap = [(first[0][0] + second[0][0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield first[i][1] * len(second) + second[j][1]
            if j + 1 < len(second):
                heapq.heappush(heap, (first[i][0] + second[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[i + 1][0] + second[0][0], i + 1, 0))


@dataclass(frozen=True)
class CellLayout:
    """Partitioning of the entries, logically ordered by cell, into equal shards. A large cell spans several shards.

    For each cell, `sizes` counts entries and `distinct` counts distinct vectors. Search depth is measured in distinct
    vectors, so that duplicates neither end a search early nor inflate the depth of all other searches.
    """

    codebooks: Codebooks
    sizes: np.ndarray
    distinct: np.ndarray
    shard_entries: int

    @cached_property
    def offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)

    @property
    def shards(self) -> int:
        return max(1, math.ceil(self.sizes.sum() / self.shard_entries))

    def shards_of_entries(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        offsets_in_cell = (mix64(ids) >> 1).view(np.int64) % self.sizes[cells]
        return ((self.offsets[cells] + offsets_in_cell) // self.shard_entries).astype(
            np.int32
        )

    def visits(
        self, query: np.ndarray, candidates: int | None
    ) -> Iterator[tuple[int, np.ndarray | None]]:
        """Yield `(shard, cells)` for the query's nearest cells that together hold `candidates` distinct vectors.

        If `candidates` is None, yield every shard with `cells` set to None, meaning all cells.
        """
        if candidates is None:
            yield from ((shard, None) for shard in range(self.shards))
            return
        cells = []
        for cell in self.codebooks.traverse(query):
            if size := self.distinct.item(cell):
                cells.append(cell)
                if (candidates := candidates - size) <= 0:
                    break
        cells = np.sort(np.array(cells, np.int32))
        first = self.offsets[cells] // self.shard_entries
        last = (self.offsets[cells + 1] - 1) // self.shard_entries
        shards, cells = concat_ranges(first, last - first + 1), np.repeat(
            cells, last - first + 1
        )
        yield from (
            (shards[start], cells[start : start + size])
            for start, size in zip(*find_runs(shards))
        )

    def depths(self, query: np.ndarray, cells: list[int]) -> list[int]:
        """Return, for each cell, the candidate count that guarantees the query probes it."""
        distances = np.add.outer(*self.codebooks.distances(query)).ravel()
        return [
            int(self.distinct[distances <= distances[cell]].sum() - self.distinct[cell])
            + 1
            for cell in cells
        ]


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index: the materialized `entries (vec_id, vector, cell)` and their shard layout."""

    entries: DataFrame
    layout: CellLayout

    @classmethod
    def build(cls, vectors: DataFrame, max_sample: int = 20_000) -> "MultiIndex":
        """Index all `(vec_id, embedding)` rows, fitting the codebooks on a sample of at most `max_sample` rows.

        A row is dropped if its id is null, or if its vector is null, is all zeros, contains a null or non-finite
        value, or does not have the most common length. Duplicate ids stay separate entries. Other columns are ignored.
        """
        spark = vectors.sparkSession
        valid = _filter_valid_vectors(vectors)
        length_counts = valid.groupBy(F.size("vector").alias("length")).count()
        dimension, count = length_counts.orderBy(desc("count"), "length").first() or (
            1,
            0,
        )
        valid = valid.filter(F.size("vector") == dimension)
        row_hash = xxhash64("vec_id", "vector")
        downsampled = valid.filter(pmod(row_hash, lit(max(count, 1))) < 2 * max_sample)
        sample = (
            downsampled.orderBy(row_hash)
            .limit(max_sample)
            .toArrow()["vector"]
            .combine_chunks()
        )

        n_centroids = min(math.isqrt(count // ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
        halves = np.hsplit(
            _to_matrix(sample, dimension) if len(sample) else np.zeros((1, dimension)),
            [dimension // 2],
        )
        codebooks = Codebooks(*(_kmeans(half, n_centroids) for half in halves))
        broadcast_codebooks = spark.sparkContext.broadcast(codebooks)

        @arrow_udf("int")
        def assign_cell(column: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_codebooks.value.cells(_to_matrix(column, dimension))
            )

        entries = materialize(valid.withColumn("cell", assign_cell("vector")))
        cell_counts = (
            entries.groupBy("cell")
            .agg(F.count("*"), count_distinct(xxhash64("vector")))
            .toArrow()
        )
        cells, *counts = (column.to_numpy() for column in cell_counts.columns)
        sizes, distinct = np.zeros(
            (2, len(codebooks.first) * len(codebooks.second)), np.int64
        )
        sizes[cells], distinct[cells] = counts
        shard_entries = (
            min(
                SHARD_VALUES // dimension,
                count // spark.sparkContext.defaultParallelism,
            )
            + 1
        )
        return cls(entries, CellLayout(codebooks, sizes, distinct, shard_entries))

    def search(self, queries: DataFrame, k: int, candidates: int | None) -> DataFrame:
        """Find the `k` nearest neighbours of each `(vec_id, embedding)` query.

        At least `candidates` distinct vectors are searched, or all of them if it is None. The result has columns
        `(query_id, rank, vec_id, score)`, where the score is the double-precision Euclidean distance and ties go to
        the smaller id. A query never matches its own id. Queries are validated like the rows in `build` and
        deduplicated by id, keeping the lexicographically smallest vector.
        """
        return self._ranked(self._asked(queries), k, candidates).select(
            "query_id", "rank", "vec_id", "score"
        )

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, max_sample: int = 256
    ) -> tuple[int, float]:
        """Return the smallest `candidates` that reaches the target recall on a query sample, and its actual recall."""
        sample = materialize(
            self._asked(queries).orderBy(xxhash64("vec_id")).limit(max_sample)
        )
        exact = (
            self._ranked(sample, k, None)
            .groupBy(col("query_id").alias("vec_id"))
            .agg(collect_list("cell"))
        )
        rows = sample.join(exact, "vec_id").collect()
        depths = sorted(
            depth
            for _, vector, cells in rows
            for depth in self.layout.depths(np.array(vector), cells)
        )
        if not depths:
            return k + 1, 1.0
        candidates = max(depths[math.ceil(recall * len(depths)) - 1], k + 1)
        return candidates, sum(depth <= candidates for depth in depths) / len(depths)

    def _asked(self, queries: DataFrame) -> DataFrame:
        valid = _filter_valid_vectors(queries).filter(
            F.size("vector") == self.layout.codebooks.dimension
        )
        # Query rows are small but expensive to process, so their partitions must not be coalesced by size.
        partitioned = valid.repartition(
            min(self.layout.shards, get_shuffle_partitions(queries.sparkSession)),
            "vec_id",
        )
        return partitioned.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def _ranked(self, queries: DataFrame, k: int, candidates: int | None) -> DataFrame:
        """Rank the top `k` neighbours per query. A task loads a shard's entries first, then streams its queries."""
        spark = queries.sparkSession
        broadcast_layout = spark.sparkContext.broadcast(self.layout)

        @arrow_udf("int")
        def assign_shard(cells: pa.Array, ids: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_layout.value.shards_of_entries(
                    cells.to_numpy(), ids.to_numpy()
                )
            )

        probes = queries.mapInArrow(
            partial(_probes, broadcast_layout, candidates), to_spark_type(PROBE_SCHEMA)
        )
        nearest_per_shard = (
            self.entries.withColumns(
                {"shard": assign_shard("cell", "vec_id"), "is_query": lit(0)}
            )
            .unionByName(
                probes.withColumnRenamed("vector", "query").withColumn(
                    "is_query", lit(1)
                ),
                True,
            )
            .repartitionById(
                min(self.layout.shards, get_shuffle_partitions(spark)), "shard"
            )
            .sortWithinPartitions("shard", "is_query", "cell")
            .mapInArrow(
                partial(_rerank, self.layout.codebooks.dimension, k),
                to_spark_type(NEIGHBOUR_SCHEMA),
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return nearest_per_shard.withColumn("rank", rank).filter(col("rank") <= k)


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.97
) -> DataFrame:
    """Build, calibrate and search a `MultiIndex`. `sample_recall` is the recall measured during calibration."""
    index = MultiIndex.build(vectors)
    candidates, sample_recall = index.calibrate(queries, k, recall)
    log.info(
        "Ranking %d of %d vectors gives a recall of %.3f",
        candidates,
        index.layout.distinct.sum(),
        sample_recall,
    )
    return index.search(queries, k, candidates).withColumn(
        "sample_recall", lit(sample_recall)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so the upper bound also rejects NaN.
    min_value = array_min("embedding")
    max_value = array_max("embedding")
    has_no_null = F.size(array_compact("embedding")) == F.size("embedding")
    is_finite = has_no_null & (min_value > -math.inf) & (max_value < math.inf)
    return vectors.filter(
        isnotnull("vec_id") & is_finite & ((min_value != 0) | (max_value != 0))
    ).select(col("vec_id").cast("bigint"), col("embedding").alias("vector"))


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimension)


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances minus each point's squared norm, which does not affect the centroid ranking."""
    return points @ (-2 * centroids.T) + np.square(centroids).sum(axis=1)


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so that a frequent vector does not attract many centroids."""
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    for _ in range(KMEANS_STEPS):
        blocks = np.array_split(points, math.ceil(len(points) / ROWS_PER_BATCH))
        labels = np.concatenate(
            [_relative_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        order = np.argsort(labels, kind="stable")
        starts, sizes = find_runs(labels[order])
        centroids[labels[order[starts]]] = (
            np.add.reduceat(points[order], starts) / sizes[:, None]
        )
    return centroids


def _probes(
    shared: Broadcast, candidates: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    layout = shared.value
    rows = (
        (shard, vec_id, query, cells)
        for batch in batches
        for vec_id, query in zip(
            batch["vec_id"].to_pylist(),
            _to_matrix(batch["vector"], layout.codebooks.dimension),
        )
        for shard, cells in layout.visits(query, candidates)
    )
    return to_record_batches(rows, PROBE_SCHEMA, ROWS_PER_BATCH)


def _rerank(
    dimension: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, size)
        for batch in batches
        for start, size in zip(
            *find_runs(
                2 * batch["shard"].to_numpy().astype(np.int64)
                + batch["is_query"].to_numpy()
            )
        )
    )
    for _, shard_chunks in groupby(chunks, key=lambda chunk: chunk["shard"][0].as_py()):
        entries = None
        for is_query, group in groupby(
            shard_chunks, key=lambda chunk: chunk["is_query"][0].as_py()
        ):
            if not is_query:
                entries = pa.concat_batches(group)
            elif entries is not None:
                yield from to_record_batches(
                    _search_shard(entries, group, dimension, k),
                    NEIGHBOUR_SCHEMA,
                    ROWS_PER_BATCH,
                )


def _select_top_k_candidates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the entries that can be in a query's top `k`: the `k + 1` smallest ids per distinct vector.

    Ties go to the smaller id, and one extra id is kept because a query excludes its own.
    """
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    pairs, pair_indices = np.unique(
        np.stack([group_ids, ids], axis=1), axis=0, return_inverse=True
    )
    ranks = np.arange(len(pairs)) - np.repeat(*find_runs(pairs[:, 0]))
    return ranks[pair_indices.ravel()] <= k


def _search_shard(
    entries: pa.RecordBatch, probes: Iterator[pa.RecordBatch], dimension: int, k: int
) -> Iterator[tuple]:
    ids, cells = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
    vectors = _to_matrix(entries["vector"], dimension)
    is_candidate = _select_top_k_candidates(ids, vectors, k)
    ids, cells, vectors = ids[is_candidate], cells[is_candidate], vectors[is_candidate]
    for batch in probes:
        queries = zip(
            batch["vec_id"].to_pylist(),
            _to_matrix(batch["query"], dimension),
            batch["cells"],
        )
        for query_id, query, to_probe in queries:
            rows = np.arange(len(ids))
            if to_probe.is_valid:
                starts, ends = (
                    np.searchsorted(cells, to_probe.values.to_numpy(), side)
                    for side in ("left", "right")
                )
                rows = concat_ranges(starts, ends - starts)
            rows = rows[ids[rows] != query_id]
            differences = vectors[rows]
            differences -= query
            distances = np.sqrt(np.square(differences, out=differences).sum(axis=1))
            top_k = np.flatnonzero(
                distances
                <= (
                    np.partition(distances, k - 1)[k - 1] if len(rows) > k else math.inf
                )
            )
            for i in top_k[np.lexsort((ids[rows[top_k]], distances[top_k]))[:k]]:
                yield query_id, ids[rows[i]], distances[i], cells[rows[i]]
