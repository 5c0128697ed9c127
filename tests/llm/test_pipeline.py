"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

from collections import Counter

import pytest

import corpus_pipeline
from libgauge.session import materialize
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    apply_random_edits,
    generate_text,
    read_parquet_records,
    with_conflicting_columns,
)
from tests.support import (
    collect_multiset,
    make_df,
    collect_records,
    session_settings,
    write_parquet,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 30)
CLEAN_DOCS = {doc_id: generate_text(doc_id, 100) for doc_id in range(100, 130)} | {
    130: generate_text(130, 100_000)
}
DIRTY_DOCS = {
    1: None,
    2: "",
    3: "123 456 !!!",
    **{doc_id: f"{generate_text(doc_id, 40)}\n{PASSAGE}" for doc_id in (11, 12, 13)},
    **dict.fromkeys((14, 15, 16), generate_text(14, 50)),
    21: generate_text(21, 200),
    22: apply_random_edits(generate_text(21, 200), 1, 2),
    **dict.fromkeys((23, 24), generate_text(23, 50)),
    31: f"{generate_text(31, 500)} {ITEM} {generate_text(32, 500)}",
    None: generate_text(33, 50),
}


@pytest.fixture
def dataset(tmp_path) -> str:
    write_parquet(
        tmp_path / "benchmark.parquet", "item_id bigint, text string", [(1, ITEM)]
    )
    return str(tmp_path)


def test_each_stage_removes_only_expected_documents(spark, dataset):
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in DIRTY_DOCS.items()
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in CLEAN_DOCS.items()]
    docs = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows + rows[-2:]))
    input_dtypes, removed_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        ids_before, docs = collect_multiset(docs, "doc_id"), materialize(
            stage(spark, docs, dataset)
        )
        removed_ids[name] = sorted(
            doc_id for (doc_id,) in ids_before - collect_multiset(docs, "doc_id")
        )
        assert docs.dtypes == input_dtypes
    assert removed_ids == {
        "language_id": [1, 2, 3],
        "line_dedup": [14, 15],
        "jaccard_join": [22, 24],
        "decontamination": [31],
    }

    rows_by_id = {row["doc_id"]: row for row in collect_records(docs)}
    assert (
        rows_by_id[11]["text"],
        rows_by_id[11]["n_chars"],
        rows_by_id[13]["text"],
    ) == (generate_text(11, 40), len(generate_text(11, 40)), DIRTY_DOCS[13])
    assert all(
        (rows_by_id[doc_id]["text"], rows_by_id[doc_id]["n_chars"]) == (text, None)
        for doc_id, text in CLEAN_DOCS.items()
    )

    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, dataset)
    assert collect_multiset(mixed.filter("source = 'web'"), "doc_id") == {
        (doc_id,): 3 for doc_id in (11, 12, 13, 16, 21, 23, None)
    }
    assert_conflicting_columns_preserved(mixed)


def test_language_filter_drops_only_non_alphabetic_texts_when_unlabelled(
    spark, dataset
):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "é"), (2, "42"), (3, None)])
    assert collect_multiset(
        corpus_pipeline.keep_identified_languages(spark, docs, dataset), "doc_id"
    ) == {(1,): 1}


def test_line_dedup_runs_in_linear_time_on_long_document(spark, dataset):
    """This test would hang if the text were re-split for every line."""
    unique_text = "\n".join(map(str, range(300_000)))
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, f"{PASSAGE}\n{unique_text}"), (2, PASSAGE), (3, PASSAGE)],
    )
    deduplicated = corpus_pipeline.remove_repeated_lines(spark, docs, dataset)
    assert collect_multiset(deduplicated, "doc_id", "text") == {
        (1, unique_text): 1,
        (3, PASSAGE): 1,
    }


def test_handles_empty_corpus(spark, dataset, tmp_path):
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, [])
    assert corpus_pipeline.run(spark, dataset).count() == 0


def test_runs_end_to_end_on_dataset(spark, regular):
    mixed = collect_multiset(corpus_pipeline.run(spark, regular), "doc_id", "copy")
    copies = Counter(doc_id for doc_id, _ in mixed)
    assert mixed == {
        (doc_id, copy): 1
        for doc_id, count in copies.items()
        for copy in range(1, count + 1)
    }
    assert max(copies.values()) <= 3 and mixed.total() > 0.7 * len(
        read_parquet_records(regular, "documents")
    )


def test_applies_default_batch_size_limit_unless_set_in_session(spark):
    config_key = corpus_pipeline.BATCH_BYTES_SETTING
    get_stage_batch_limit = corpus_pipeline.in_small_batches(
        lambda session, *_: int(session.conf.get(config_key))
    )
    with session_settings(spark, {config_key: "12345"}):
        assert get_stage_batch_limit(spark, None, "") == 12_345
        spark.conf.unset(config_key)
        assert get_stage_batch_limit(spark, None, "") == corpus_pipeline.BATCH_BYTES
