"""Tests for line deduplication: which lines are duplicates and which document retains them."""

from collections import Counter

import pytest

from libgauge.llm import bloom
from libgauge.llm.line_dedup import LineDedupRule, drop_repeated_lines
from libgauge.llm.queries import repeated_line_removal
from libgauge.llm.queries_sql import REPEATED_LINE_REMOVAL
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import collect_multiset, connect_duckdb

NOTICE = "twenty code points é"


def run_line_dedup(
    spark, rows: list[tuple], rule: LineDedupRule = LineDedupRule()
) -> Counter:
    return collect_multiset(drop_repeated_lines(documents(spark, rows), rule))


@pytest.mark.parametrize(
    "filter_bytes", [2**26, 8], ids=["roomy filter", "saturated filter"]
)
def test_line_dedup_query_matches_duckdb(spark, regular, monkeypatch, filter_bytes):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BYTES", filter_bytes)
    expected = Counter(connect_duckdb(regular).sql(REPEATED_LINE_REMOVAL).fetchall())
    assert collect_multiset(repeated_line_removal(spark, regular)) == expected


def test_first_or_last_document_retains_all_its_occurrences(spark, as_if_huge):
    rows = [
        (1, f"{NOTICE}\na\n{NOTICE}"),
        (2, f"b\n\t TWENTY code points é\r\n\n{NOTICE}"),
        (3, NOTICE),
    ]
    assert run_line_dedup(spark, rows) == Counter(
        [(*rows[0], 3, 0), (2, "b\n", 4, 2), (3, "", 1, 1)]
    )
    keep_last_result = run_line_dedup(spark, rows, LineDedupRule(keep="last"))
    assert keep_last_result == Counter(
        [(1, "a", 3, 2), (2, "b\n", 4, 2), (*rows[2], 1, 0)]
    )


def test_preserves_short_lines_infrequent_lines_and_non_ascii_variants(spark):
    rows = [(doc_id, f"  {NOTICE[1:]}  ") for doc_id in range(3)]
    rows += [
        (3, f"{NOTICE}\n{NOTICE}\n{NOTICE}"),
        (4, NOTICE),
        (5, NOTICE.upper()),
        (6, f"{NOTICE}\xa0"),
    ]
    assert run_line_dedup(spark, rows) == Counter(
        (*row, row[1].count("\n") + 1, 0) for row in rows
    )


def test_handles_nulls_duplicate_rows_and_duplicate_ids(spark):
    single_doc_line = "a line that only one id repeats"
    rows = [
        (1, NOTICE),
        (2, NOTICE),
        (2, NOTICE),
        (2, f"x\n{NOTICE}"),
        (3, NOTICE),
        (None, NOTICE),
        (4, None),
        (5, ""),
    ]
    assert run_line_dedup(spark, rows + [(6, single_doc_line)] * 3) == Counter(
        [
            (1, NOTICE, 1, 0),
            (2, "", 1, 1),
            (2, "", 1, 1),
            (2, "x", 2, 1),
            (3, "", 1, 1),
            (None, NOTICE, 1, 0),
        ]
        + [(4, None, 1, 0), (5, "", 1, 0), *[(6, single_doc_line, 1, 0)] * 3]
    )


def test_deduplicates_high_frequency_line(spark, as_if_huge):
    result = run_line_dedup(
        spark, [(doc_id, f"{doc_id}\n{NOTICE}") for doc_id in range(30)]
    )
    assert result == Counter(
        [
            (0, f"0\n{NOTICE}", 2, 0),
            *((doc_id, str(doc_id), 2, 1) for doc_id in range(1, 30)),
        ]
    )


def test_deduplicates_lines_in_very_long_document(spark):
    unique_lines = [f"line number {i} of a long text" for i in range(50_000)]
    rows = [
        (1, NOTICE),
        (2, NOTICE),
        (3, "\n".join(f"{line}\n{NOTICE}" for line in unique_lines)),
    ]
    assert (3, "\n".join(unique_lines), 100_000, 50_000) in run_line_dedup(spark, rows)


def test_handles_empty_input_and_extra_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(doc_id, NOTICE, "old") for doc_id in range(3)], ", n_lines string"
        )
    )
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_dropped"]
    assert collect_multiset(result, "n_lines", "n_dropped") == {(1, 0): 1, (1, 1): 2}
    assert_conflicting_columns_preserved(result)
    assert drop_repeated_lines(docs.limit(0)).count() == 0
