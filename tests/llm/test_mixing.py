"""Tests for source mixing: target sizes, sampling rates and per-document copy counts."""

from collections import Counter

import pytest

from libgauge.llm.mixing import (
    mix_sources,
    plan_mixture,
    compute_source_sizes,
    with_copy_counts,
    assign_weights_round_robin,
    word_count,
)
from libgauge.llm.queries import source_mixture
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    read_parquet_records,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, make_df

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def compute_mixture_targets(
    spark, sources: list[tuple], **plan_kwargs
) -> dict[str, float]:
    return dict(
        list(
            collect_multiset(
                plan_mixture(make_df(spark, SOURCES_SCHEMA, sources), **plan_kwargs),
                "source",
                "target",
            )
        )
    )


def test_assigns_weights_round_robin_in_code_point_order_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "\uffff", "\U00010000", None]
    weighted = assign_weights_round_robin(
        make_df(spark, "source string", [(name,) for name in names[::-1]]), (5, 2, 1)
    )
    assert dict(list(collect_multiset(weighted))) == dict(
        zip(names, [5, 2, 1, 5, 2, 1, 5, 2])
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sources = [
        ("tiny", 10, 5.0),
        ("small", 90, 2.0),
        ("large", 600, 2.0),
        (None, 300, 1.0),
    ]
    assert compute_mixture_targets(spark, sources) == pytest.approx(
        {"tiny": 30, "small": 270, "large": 1_400 / 3, None: 700 / 3}
    )
    assert compute_mixture_targets(spark, sources, share=0.01) == pytest.approx(
        {"tiny": 5, "small": 2, "large": 2, None: 1}
    )
    assert compute_mixture_targets(spark, sources, share=9) == {
        "tiny": 30,
        "small": 270,
        "large": 1_800,
        None: 900,
    }


def test_sources_without_positive_size_or_weight_have_zero_target(spark):
    sources = [
        ("empty", 0, 5.0),
        ("unweighted", 10, None),
        ("negative", 10, -1.0),
        ("rest", 20, 1.0),
    ]
    assert compute_mixture_targets(spark, sources) == {
        "empty": 0,
        "unweighted": 0,
        "negative": 0,
        "rest": 40,
    }


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark, as_if_huge):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'up', 'down') AS source"
    )
    sources = make_df(
        spark, SOURCES_SCHEMA, [("up", 10_000, 3.0), ("down", 20_000, 1.0)]
    )
    plan = plan_mixture(sources)
    copies = collect_multiset(with_copy_counts(docs, plan), "source", "copies")
    assert set(copies) == {("up", 2), ("up", 3), ("down", 0), ("down", 1)}
    assert copies["up", 3] == pytest.approx(2_500, rel=0.06) and copies[
        "down", 1
    ] == pytest.approx(7_500, rel=0.04)

    mixed = collect_multiset(mix_sources(docs, plan))
    assert (
        len(mixed)
        == mixed.total()
        == sum(n_docs * n_copies for (_, n_copies), n_docs in copies.items())
    )
    assert mixed == collect_multiset(mix_sources(docs.repartition(7), plan))
    assert mixed != collect_multiset(mix_sources(docs, plan_mixture(sources, seed=1)))


def test_handles_edge_case_rows_empty_input_and_extra_columns_without_shuffle(spark):
    rows = [(1, None, "a"), (2, "", "a"), (3, "x\x0by\xa0z", "a")] + [
        (None, "w " * 10**5, None)
    ] * 2
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, source string", rows)
    )
    sizes = compute_source_sizes(docs, word_count())
    assert collect_multiset(sizes) == {("a", 2): 1, (None, 200_000): 1}
    mixed = mix_sources(docs, plan_mixture(assign_weights_round_robin(sizes, (1,))))
    assert collect_multiset(mixed, "doc_id") == {(1,): 3, (2,): 3, (3,): 3, (None,): 2}
    assert "partitioning" not in get_physical_plan(mixed)
    assert_conflicting_columns_preserved(mixed)

    empty_docs = documents(spark, [], ", source string")
    empty_plan = plan_mixture(
        assign_weights_round_robin(compute_source_sizes(empty_docs, word_count()), (1,))
    )
    assert (
        mix_sources(empty_docs, empty_plan).count()
        == mix_sources(docs, empty_plan).count()
        == 0
    )


@pytest.mark.parametrize("dataset", ["regular", "large"])
def test_mixture_query_meets_source_targets(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    docs = {row["doc_id"]: row for row in read_parquet_records(data_dir, "documents")}
    report = source_mixture(spark, data_dir).toPandas()
    doc_sizes = {doc_id: len(words_of(row["text"])) for doc_id, row in docs.items()}
    assert dict(zip(report.doc_id, report["size"])) == doc_sizes
    by_source = report.groupby([docs[doc_id]["source"] for doc_id in report.doc_id])
    targets = by_source.target.first()
    source_sizes = by_source["size"].sum()
    assert (
        by_source.source_size.first() == source_sizes
    ).all() and targets.sum() == pytest.approx(source_sizes.sum())
    assert (report.taken <= 3 * report["size"]).all() and (
        (by_source.taken.sum() / targets - 1).abs() < 0.05
    ).all()
    target_weight_ratios = Counter(
        round(targets[name] / (5, 2, 1)[i % 3], 3)
        for i, name in enumerate(sorted(targets.index))
    )
    assert (
        target_weight_ratios[max(target_weight_ratios)]
        == (targets < 3 * source_sizes).sum()
    )
