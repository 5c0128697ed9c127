"""Tests for benchmark contamination detection against a brute-force, all-pairs reference."""

import string
from collections import Counter

import pytest
from pyspark.sql.functions import inline

from libgauge.llm import decontamination
from libgauge.llm.decontamination import (
    Containment,
    decontaminate,
    with_benchmark_matches,
)
from libgauge.llm.queries import benchmark_contamination
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    get_physical_plan,
    generate_text,
    get_shingles,
    read_parquet_records,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, make_df

ITEMS_SCHEMA = "item_id bigint, text string"
PUNCTUATION_TO_SPACES = str.maketrans(string.punctuation, " " * len(string.punctuation))


def find_contamination_brute_force(
    docs: list[tuple], items: list[tuple], rule: Containment = Containment()
) -> Counter:
    match_counts = Counter()
    tokenized = [
        (item_id, words_of((text or "").translate(PUNCTUATION_TO_SPACES)))
        for item_id, text in set(items)
    ]
    item_shingles = [
        (item_id, width, get_shingles(words, width))
        for item_id, words in tokenized
        if (width := min(len(words), rule.shingle_words))
        and len(words) >= rule.min_item_words
    ]
    for doc_id, text in docs:
        words = words_of((text or "").translate(PUNCTUATION_TO_SPACES))
        doc_shingles = {
            width: get_shingles(words, width)
            for width in {width for _, width, _ in item_shingles}
        }
        for item_id, width, shingles in item_shingles:
            if 100 * (
                overlap := len(shingles & doc_shingles[width])
            ) >= rule.percent * len(shingles):
                match_counts[doc_id, item_id, len(shingles), overlap] += 1
    return match_counts


def matches(
    spark, docs: list[tuple], items: list[tuple], rule: Containment = Containment()
) -> Counter:
    result = with_benchmark_matches(
        documents(spark, docs), make_df(spark, ITEMS_SCHEMA, items), rule
    )
    return collect_multiset(
        result.select("doc_id", inline("matches")).drop("containment")
    )


@pytest.mark.parametrize(
    "rule, index_bytes",
    [
        (Containment(), 2**26),
        (Containment(percent=80), 2**26),
        (Containment(3, 50, 1), 20_000),
    ],
)
def test_matches_brute_force_across_item_sizes(spark, monkeypatch, rule, index_bytes):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", index_bytes)
    items = [
        (size, generate_text(size, size)) for size in (*range(1, 40), 64, 200, 3_000)
    ]
    docs = [
        (
            10 * size + edits,
            f"{generate_text(size + 9_999, 7 * size)} {apply_random_edits(text, size, min(edits, size))} {generate_text(7, edits)}",
        )
        for size, text in items
        for edits in range(4)
    ]
    expected = find_contamination_brute_force(docs, items, rule)
    assert (
        40 < len(expected) < len(docs) and matches(spark, docs, items, rule) == expected
    )


def test_containment_threshold_ignores_case_punctuation_and_shingle_position(spark):
    words = generate_text(1, 24).split()
    docs = [
        (1, ", ".join(words).upper()),
        (2, " ".join(words[:20])),
        (3, " ".join(words[:19])),
        (4, " ".join([*words[:12], generate_text(2, 5_000), *words[12:]])),
        (5, " ".join([generate_text(3, 300_000), *words])),
    ]
    expected = Counter([(1, 7, 20, 20), (2, 7, 20, 16), (4, 7, 20, 16), (5, 7, 20, 20)])
    assert (
        matches(spark, docs, [(7, " ".join(words))], Containment(percent=80))
        == expected
    )


def test_detects_partial_and_lightly_edited_leaks_by_default(spark):
    short_item = generate_text(1, 13).split()
    long_item = generate_text(2, 24).split()
    # Synthetic leaks: an item with its middle word replaced, half an item, and one word short of half.
    docs = [
        (1, " ".join([*short_item[:6], "changed", *short_item[7:]])),
        (2, " ".join(long_item[:12])),
        (3, " ".join(long_item[:11])),
    ]
    assert matches(
        spark, docs, [(7, " ".join(short_item)), (8, " ".join(long_item))]
    ) == Counter([(1, 7, 9, 4), (2, 8, 20, 8)])


def test_handles_nulls_empty_texts_and_duplicate_rows(spark):
    item = generate_text(1, 10)
    docs = [(1, None), (2, ""), (3, item), (3, item), (None, item), (4, "the " * 50)]
    items = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "the"),
        (5, "the " * 30),
    ]
    actual = matches(spark, docs, items)
    assert (
        actual == find_contamination_brute_force(docs, items)
        and actual[3, None, 6, 6] == 2
        and actual[4, 5, 1, 1] == 1
    )


def test_handles_empty_input_and_extra_columns_without_shuffle(spark):
    items = make_df(spark, ITEMS_SCHEMA, [(1, generate_text(1, 10))])
    docs = with_conflicting_columns(
        make_df(
            spark, "matches int, text string", [(1, generate_text(1, 12)), (2, "clean")]
        )
    )
    clean_docs = decontaminate(docs, items)
    assert collect_multiset(clean_docs, "matches", "text") == {
        (2, "clean"): 1
    } and "Exchange" not in get_physical_plan(clean_docs)
    assert_conflicting_columns_preserved(clean_docs)
    assert (
        decontaminate(docs, items.limit(0)).count(),
        decontaminate(docs.limit(0), items).count(),
    ) == (2, 0)


def test_contamination_query_matches_brute_force(spark, regular):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_parquet_records(regular, "documents")
    ]
    leak_counts = Counter(
        key[0]
        for key in find_contamination_brute_force(
            docs,
            [tuple(row.values()) for row in read_parquet_records(regular, "benchmark")],
        )
    )
    report = collect_multiset(
        benchmark_contamination(spark, regular), "doc_id", "n_items"
    )
    assert leak_counts and report == dict.fromkeys(leak_counts.items(), 1)
    assert (
        get_physical_plan(benchmark_contamination(spark, regular)).count(
            "ArrowEvalPython"
        )
        == 1
    )
