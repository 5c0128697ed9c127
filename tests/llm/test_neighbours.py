"""Tests for inverted multi-index nearest neighbour search against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pytest

from libgauge.llm.neighbours import Codebooks, MultiIndex, find_nearest_neighbours
from libgauge.llm.queries import nearest_embeddings
from tests.llm.support import read_parquet_records, with_conflicting_columns
from tests.support import collect_multiset, make_df, collect_records

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_neighbours_brute_force(
    vectors: dict[int, list[float]], query_id: int
) -> list[tuple[float, int]]:
    return sorted(
        (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
        for vec_id in vectors
        if vec_id != query_id
    )


def compute_recall(
    result, vectors: dict[int, list[float]], query_ids: list[int]
) -> float:
    """Return recall@10, asserting that ranks and scores are correct regardless of recall."""
    retrieved = defaultdict(list)
    for row in collect_records(result.orderBy("rank")):
        assert row["score"] == pytest.approx(
            math.dist(vectors[row["query_id"]], vectors[row["vec_id"]]), rel=1e-12
        )
        retrieved[row["query_id"]].append((row["score"], row["vec_id"]))
        assert (
            row["rank"] == len(retrieved[row["query_id"]])
            and row["vec_id"] != row["query_id"]
        )
    assert sorted(retrieved) == query_ids and all(
        len(rows) == 10 and rows == sorted(rows) for rows in retrieved.values()
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for _, vec_id in find_neighbours_brute_force(vectors, query_id)[:10]
    }
    return sum(
        (query_id, vec_id) in ground_truth
        for query_id, rows in retrieved.items()
        for _, vec_id in rows
    ) / len(ground_truth)


@pytest.mark.parametrize("dataset", ["regular", "large"])
def test_recall_on_dataset_embeddings(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_parquet_records(data_dir, "embeddings")
    }
    query_ids = sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    assert (
        compute_recall(nearest_embeddings(spark, data_dir), vectors, query_ids) >= 0.95
    )


def test_small_candidate_budget_generalises_to_held_out_queries_on_clustered_data(
    spark,
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(60, 9))[rng.integers(0, 60, 3_000)] + 0.1 * rng.normal(
        size=(3_000, 9)
    )
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(vectors.items())).repartition(3)
    index = MultiIndex.build(vectors_df, max_sample=1_000)
    n_candidates, sample_recall = index.calibrate(
        vectors_df.filter("vec_id < 1000"), k=10, recall=0.97, max_sample=100
    )
    assert (
        index.layout.sizes.sum() == 3_000
        and n_candidates < 300
        and sample_recall >= 0.97
    )
    held_out_neighbours = index.search(
        vectors_df.filter("vec_id >= 2900"), 10, n_candidates
    )
    assert (
        compute_recall(held_out_neighbours, vectors, list(range(2_900, 3_000))) >= 0.9
    )
    assert (
        compute_recall(
            index.search(vectors_df.filter("vec_id < 20"), 10, None),
            vectors,
            list(range(20)),
        )
        == 1
    )


def test_traversal_visits_every_cell_in_order_of_summed_distance():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    centroids = [
        np.concatenate([first, second])
        for first in codebooks.first
        for second in codebooks.second
    ]
    assert list(codebooks.traverse(query)) == sorted(
        range(35), key=lambda cell: math.dist(query, centroids[cell])
    )


def test_duplicate_vectors_span_shards_and_ties_break_by_id(spark):
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [
            (vec_id, [1.0, 1.0 if vec_id % 4 else float(vec_id)])
            for vec_id in range(800)
        ],
    )
    index = MultiIndex.build(vectors_df)
    hot_cell_ids = np.full(600, index.layout.sizes.argmax())
    assert (
        np.bincount(index.layout.shards_of_entries(hot_cell_ids, np.arange(600))).max()
        < 300
    )
    neighbours = index.search(vectors_df.filter("vec_id = 2"), k=4, candidates=5)
    assert sorted(collect_multiset(neighbours)) == [
        (2, 1, 1, 0),
        (2, 2, 3, 0),
        (2, 3, 5, 0),
        (2, 4, 6, 0),
    ]


def test_duplicate_vectors_do_not_exhaust_candidate_budget_of_nearby_queries(spark):
    points = (
        np.random.default_rng(3).normal(size=(1_000, 8)).astype(np.float32).tolist()
    )
    vectors = dict(enumerate(points + [[0.01] * 8] * 2_000))
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(vectors.items()))
    index = MultiIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id < 60")
    n_candidates, _ = index.calibrate(queries_df, k=10, recall=0.99)
    assert n_candidates < 500
    assert (
        compute_recall(
            index.search(queries_df, 10, n_candidates), vectors, list(range(60))
        )
        >= 0.99
    )


def test_duplicate_self_matches_do_not_displace_neighbours(spark):
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(1, [1.0, 2.0])] * 200 + [(vec_id, [1.0, 2.0]) for vec_id in (2, 2, 3, 4, 5)],
    )
    neighbours = MultiIndex.build(vectors_df).search(
        vectors_df.filter("vec_id = 1"), k=3, candidates=4
    )
    assert sorted(collect_multiset(neighbours)) == [
        (1, 1, 2, 0),
        (1, 2, 2, 0),
        (1, 3, 3, 0),
    ]


def test_excludes_invalid_vectors_and_preserves_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [1.0] * 10_000,
    ]
    rows = [
        (1, [3.0, 0.0]),
        (2, [0.0, 4.0]),
        (2, [0.0, 4.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=3),
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTORS_SCHEMA, rows))
    neighbours = find_nearest_neighbours(vectors_df, vectors_df).drop("sample_recall")
    assert sorted(collect_multiset(neighbours)) == [
        (1, 1, 2, 5),
        (1, 2, 2, 5),
        (2, 1, 1, 5),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_returns_no_neighbours_without_candidates(spark, rows):
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    assert find_nearest_neighbours(vectors_df, vectors_df).count() == 0
