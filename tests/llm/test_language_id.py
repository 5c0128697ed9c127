"""Tests for language identification: held-out accuracy and naive Bayes scoring."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from libgauge.llm import language_id
from libgauge.llm.language_id import train_language_classifier, with_language
from libgauge.llm.queries import is_held_out, language_predictions, read_table
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    read_parquet_records,
    with_conflicting_columns,
)
from tests.support import collect_multiset, make_df, collect_records

# Two synthetic languages.
TRAINING = [
    (1, "abba baba ab", "aa"),
    (2, "Abab, bab!", "aa"),
    (3, "zyzy äz", "zz"),
    (4, "qqq", None),
    (5, None, "zz"),
]


def predict_languages(
    spark, training_rows: list[tuple], texts: list[str | None]
) -> list[tuple[str, float]]:
    classifier = train_language_classifier(
        documents(spark, training_rows, ", lang string")
    )
    rows = collect_records(
        with_language(documents(spark, list(enumerate(texts))), classifier).orderBy(
            "doc_id"
        )
    )
    return [(row["lang_pred"], row["lang_score"]) for row in rows]


def ngrams(text: str | None) -> Counter:
    padded = (
        "  "
        + "".join(char.lower() if char.isalpha() else " " for char in text or "")
        + "  "
    )
    all_ngrams = (
        padded[start : start + order]
        for start in range(len(padded) - 2)
        for order in (1, 2, 3)
    )
    return Counter(ngram for ngram in all_ngrams if ngram.strip())


def test_accuracy_on_held_out_documents(spark, regular):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_records(regular, "documents")
    }
    rows = collect_records(language_predictions(spark, regular))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_held_out_labels_do_not_leak_into_training(spark, regular, tmp_path):
    corrupted_label = when(is_held_out(4), "xx").otherwise(col("lang"))
    corrupted_docs = read_table(spark, regular, "documents").withColumn(
        "lang", corrupted_label
    )
    corrupted_docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_multiset(
        language_predictions(spark, str(tmp_path))
    ) == collect_multiset(language_predictions(spark, regular))


def test_score_matches_naive_bayes_posterior(spark):
    counts = {
        lang: sum(
            (ngrams(text) for _, text, label in TRAINING if label == lang), Counter()
        )
        for lang in ("aa", "zz")
    }
    vocabulary = counts["aa"] | counts["zz"]
    likelihoods = {
        lang: math.prod(
            ((lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * len(vocabulary)))
            ** frequency
            for ngram, frequency in ngrams("a zy").items()
            if ngram in vocabulary
        )
        for lang, lang_counts in counts.items()
    }
    posterior = pytest.approx(likelihoods["zz"] / sum(likelihoods.values()), rel=1e-4)
    assert predict_languages(spark, TRAINING, ["a zy"]) == [("zz", posterior)]


def test_handles_non_alphabetic_text_ties_and_very_long_text(spark):
    texts = [
        None,
        "",
        "12 ½ !? \U0001f600",
        "漢",
        "漢",
        "ab " * 50_000 + "zy " * 200_000,
    ]
    assert predict_languages(spark, TRAINING, texts) == [("und", 0)] * 3 + [
        ("aa", 0.5)
    ] * 2 + [("zz", 1)]


@pytest.mark.parametrize(
    "training, expected", [([], ("und", 0)), ([(None, None, "aa")] * 2, ("aa", 1))]
)
def test_handles_empty_or_null_training_data(spark, training, expected):
    assert predict_languages(spark, training, ["text"]) == [expected]


def test_enforces_probability_matrix_size_limits(spark, monkeypatch):
    docs = documents(
        spark, [(doc_id, "text", f"l{doc_id}") for doc_id in range(5)], ", lang string"
    )
    monkeypatch.setattr(language_id, "MAX_CELLS", 10_000)
    assert train_language_classifier(docs).log_probabilities.shape == (5, 1_024)
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 4)
    with pytest.raises(ValueError, match="does not hold languages"):
        train_language_classifier(docs)


def test_handles_empty_input_and_extra_columns_without_shuffle(spark):
    docs = with_conflicting_columns(
        make_df(spark, "lang_pred int, text string, lang string", TRAINING)
    )
    classifier = train_language_classifier(docs)
    result = with_language(docs, classifier)
    assert result.columns == [
        *docs.columns,
        "lang_score",
    ] and "Exchange" not in get_physical_plan(result)
    assert_conflicting_columns_preserved(result)
    assert with_language(docs.limit(0), classifier).count() == 0
