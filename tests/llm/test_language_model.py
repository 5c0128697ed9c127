"""Tests for the sharded trigram model against a pure-Python reference implementation."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array_join, col, reverse, sequence, split

from libgauge.llm.arrays import groups
from libgauge.llm.language_model import (
    QUANTUM_BITS,
    NgramModel,
    count_words,
    score_texts,
    train_language_model,
)
from libgauge.llm.queries import language_model_scores
from libgauge.llm.queries_sql import UNIGRAM_SCORES
from libgauge.session import BATCH_BYTES, BATCH_BYTES_SETTING, small_batches
from tests.llm.support import (
    documents,
    get_physical_plan,
    read_parquet_records,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    collect_multiset,
    connect_duckdb,
    collect_records,
    session_settings,
)

END, RARE = "\n", " "
ROUNDING_TOLERANCE = 2.0 ** -(QUANTUM_BITS + 1)


class ReferenceTrigramModel:
    """Smoothed trigram model that scores one word at a time, without quantisation."""

    def __init__(self, texts: list[str | None], scale: float, power: float):
        self.scale, self.power = scale, power
        self.counts = Counter(
            token for text in texts for token in [*words_of(text), END]
        )
        self.repeated = {word for word, count in self.counts.items() if count > 1} | {
            END
        }
        self.total = self.counts.total() + len(self.counts) + 1
        self.rare_share = (
            1 - sum(self.counts[word] + 1 for word in self.repeated) / self.total
        )
        trigrams = [trigram for text in texts for trigram in self.trigrams(text)]
        self.ngrams = Counter(
            trigram[start:] for trigram in trigrams for start in (0, 1)
        )
        self.contexts = Counter(
            trigram[start:2] for trigram in trigrams for start in (0, 1)
        )

    def trigrams(self, text: str | None) -> list[tuple]:
        tokens = [
            END,
            END,
            *(word if word in self.repeated else RARE for word in words_of(text)),
            END,
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, token: str) -> float:
        return (
            self.rare_share if token == RARE else (self.counts[token] + 1) / self.total
        )

    def probability(self, trigram: tuple, word: str) -> float:
        word_prob = (self.counts[word] + 1) / self.total
        smoothed = token_prob = self.unigram(trigram[2])
        expected_counts = {
            1: self.contexts[trigram[1:2]],
            0: self.contexts[trigram[:1]] * self.unigram(trigram[1]),
        }
        for start, expected in expected_counts.items():
            prior = self.scale * (expected + 1) ** self.power
            smoothed = (self.ngrams[trigram[start:]] + prior * smoothed) / (
                self.contexts[trigram[start:2]] + prior
            )
        return smoothed * word_prob / token_prob

    def score(self, text: str | None) -> float:
        return sum(
            map(
                math.log10,
                map(self.probability, self.trigrams(text), [*words_of(text), END]),
            )
        )


def generate_markov_text(seed: int, length: int) -> str:
    """Generate synthetic text in which most words are determined by the previous two."""
    rng, word_ids = random.Random(seed), [1, 2]
    for _ in range(length):
        next_id = (word_ids[-1] * 3 + word_ids[-2]) % 17
        word_ids.append(next_id if rng.random() < 0.8 else int(rng.paretovariate(0.4)))
    return " ".join(f"W{word_id}" for word_id in word_ids[2:])


@pytest.mark.parametrize("frequent_words", [1_000, 12, 0])
def test_scores_match_reference_within_quantisation_error(spark, frequent_words):
    training_texts = [generate_markov_text(seed, seed % 60) for seed in range(200)] + [
        None,
        generate_markov_text(1, 1),
    ]
    texts = (
        training_texts[:30]
        + [generate_markov_text(seed, seed % 9) for seed in range(200, 300)]
        + [None, "never seen before"]
    )
    model = train_language_model(
        documents(spark, list(enumerate(training_texts))),
        None,
        frequent_words,
        2.0,
        0.5,
    )
    reference = ReferenceTrigramModel(training_texts, 2.0, 0.5)
    rows = collect_records(
        score_texts(documents(spark, list(enumerate(texts))), model).orderBy("doc_id")
    )
    assert len(model.words) <= frequent_words
    for row, text in zip(rows, texts, strict=True):
        tokens = [*words_of(text), END]
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in reference.counts for token in tokens),
        )
        unigram_probs = (
            (reference.counts[token] + 1) / reference.total for token in tokens
        )
        assert row["base_score"] == pytest.approx(sum(map(math.log10, unigram_probs)))
        assert row["score"] == pytest.approx(
            reference.score(text), abs=len(tokens) * ROUNDING_TOLERANCE + 1e-6
        )


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    docs = documents(
        spark, [(seed, generate_markov_text(seed, 40)) for seed in range(100)]
    )
    small_model, large_model = (
        train_language_model(docs.filter("doc_id < 80"), None, size)
        for size in (5, 1_000)
    )
    assert len(small_model.words) < len(large_model.words) and collect_multiset(
        score_texts(docs, small_model)
    ) == collect_multiset(score_texts(docs, large_model))


def test_word_order_affects_score_with_large_vocabulary(spark):
    words = sequence(col("id") * 1_000, col("id") * 1_000 + 999).cast("array<string>")
    passages = spark.range(2_200).select(
        col("id").alias("doc_id"), array_join(words, " ").alias("text")
    )
    model = train_language_model(passages.union(passages))
    original_docs = passages.filter("doc_id % 100 = 0")
    reversed_docs = original_docs.select(
        -1 - col("doc_id"), array_join(reverse(split("text", " ")), " ")
    )
    rows = collect_records(score_texts(original_docs.union(reversed_docs), model))
    (original_score,), (reversed_score,) = (
        {row["score"] for row in rows if (row["doc_id"] < 0) == is_reversed}
        for is_reversed in (False, True)
    )
    assert original_score > reversed_score + 1_000 and {
        row["n_known"] for row in rows
    } == {1_001}


@pytest.mark.parametrize("bits", [2, 22, 40, 63])
def test_groups_trigrams_without_collisions_at_any_id_bit_width(bits):
    rng = random.Random(bits)
    rows = [
        tuple(rng.choices([0, 1, 2 ** (bits - 1), 2**bits - 1], k=3))
        for _ in range(300)
    ]
    order, starts = groups(*np.array(rows).T)
    assert [rows[i] for i in order] == sorted(rows) and [
        rows[i] for i in order[starts]
    ] == sorted(set(rows))


def test_word_counts_use_native_hash_aggregation(spark):
    word_counts = count_words(
        documents(spark, [(1, "a b A"), (2, "a b c"), (3, None)]).repartition(3)
    )
    assert get_physical_plan(word_counts).count(
        "MapInArrow"
    ) == 1 and "HashAggregate" in get_physical_plan(word_counts)
    assert collect_multiset(word_counts, "count") == {(3,): 1, (2,): 1, (1,): 1}


def test_limits_arrow_batch_size_and_preserves_session_config(spark):
    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 2 * BATCH_BYTES:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield batch

    docs = spark.range(1_000, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('w', 10000) AS text"
    )
    docs = docs.mapInArrow(check_batch_sizes, docs.schema)
    assert collect_multiset(
        score_texts(docs, train_language_model(docs)), "n_known"
    ) == {(2,): 1_000}
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
    with session_settings(spark, {BATCH_BYTES_SETTING: "12345"}):
        with small_batches(spark):
            assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"
        assert spark.conf.get(BATCH_BYTES_SETTING) == "12345"


def test_reference_probabilities_sum_to_one_in_each_context():
    reference = ReferenceTrigramModel(
        [generate_markov_text(seed, 50) for seed in range(50)], 2.0, 0.5
    )
    for context in [(END, END), ("w1", "w2"), (RARE, "w1"), ("w2", RARE)]:
        words = [*reference.counts, "unknown"]
        probabilities = (
            reference.probability(
                (*context, word if word in reference.repeated else RARE), word
            )
            for word in words
        )
        assert sum(probabilities) == pytest.approx(1)


def test_saved_model_scores_held_out_text_above_shuffled_text(spark, tmp_path):
    training_docs = documents(
        spark, [(seed, generate_markov_text(seed, 2_000)) for seed in range(100)]
    )
    model_dir = str(tmp_path / "a model")
    train_language_model(training_docs, model_dir)
    held_out = generate_markov_text(1_000, 200_000)
    shuffled = " ".join(random.Random(1).sample(held_out.split(), 200_000))
    scored = score_texts(
        documents(spark, [(1, held_out), (2, shuffled)]),
        NgramModel.load(spark, model_dir),
    )
    held_out_row, shuffled_row = collect_records(scored.orderBy("doc_id"))
    assert (
        held_out_row["n_tokens"] == 200_001
        and shuffled_row["base_score"] == held_out_row["base_score"]
    )
    assert (
        shuffled_row["score"]
        < held_out_row["base_score"]
        < 1.5 * held_out_row["score"]
        < 0
    )
    with pytest.raises(FileExistsError):
        train_language_model(training_docs, model_dir)


def test_handles_duplicate_and_null_ids_extra_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "a b"), (2, None), (3, " ")])
    )
    rows = {
        row["doc_id"]: row
        for row in collect_records(score_texts(docs, train_language_model(docs)))
    }
    assert {doc_id: row["n_tokens"] for doc_id, row in rows.items()} == {
        1: 6,
        None: 3,
        2: 1,
        3: 1,
    }
    assert (
        rows[1]["score"] == 2 * rows[None]["score"]
        and rows[2]["score"] == rows[3]["score"] < 0
    )

    empty_model = train_language_model(docs.limit(0))
    assert collect_multiset(
        score_texts(docs, empty_model), "n_known", "base_score", "score"
    ) == {(0, 0, 0): 4}
    assert score_texts(docs.limit(0), empty_model).count() == 0


def test_query_unigram_scores_match_duckdb(spark, regular):
    doc_ids = [row["doc_id"] for row in read_parquet_records(regular, "documents")]
    conn = connect_duckdb(regular)
    conn.register(
        "folds",
        pa.table(
            {
                "doc_id": doc_ids,
                "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in doc_ids],
            }
        ),
    )
    expected = sorted(conn.sql(UNIGRAM_SCORES).fetchall())
    actual = sorted(collect_multiset(language_model_scores(spark, regular)))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row[6] < 0 for row in actual)
