"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, arrow_udf, col, isnotnull, lit

from libgauge.llm.arrays import Ragged
from libgauge.llm.text import (
    char_ngrams,
    iter_ids_and_texts,
    slice_by_bytes,
    sanitize_utf8,
)
from libgauge.session import computed_once

UNDETERMINED = "und"
ORDERS = range(1, 4)
MAX_LANGUAGES = 4_096
# Size limit for the broadcast matrix: with many languages, n-grams are hashed into fewer buckets.
MAX_CELLS = 2**23
# Log-probabilities are quantized to multiples of this, so their sums do not depend on how the rows are batched.
LOG_STEP = 2.0**-16


@dataclass(frozen=True)
class LanguageClassifier:
    """Naive Bayes model with a log prior and a row of bucket log-probabilities (in `LOG_STEP` units) per language."""

    languages: Sequence[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        scorable_indices = np.flatnonzero(
            [bool(self.languages) and any(map(str.isalpha, text)) for text in texts]
        )
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if len(scorable_indices):
            log_joint = (
                self._log_likelihoods([texts[i] for i in scorable_indices])
                + self.log_priors[:, None]
            )
            languages[scorable_indices] = np.array(self.languages, object)[
                log_joint.argmax(axis=0)
            ]
            scores[scorable_indices] = 1 / np.exp(
                log_joint - log_joint.max(axis=0)
            ).sum(axis=0)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang", "score"]
        )

    def _log_likelihoods(self, texts: Sequence[str]) -> np.ndarray:
        """Multiply the log-probability matrix by the sparse n-gram counts of the texts."""
        sums = np.zeros((len(self.languages), len(texts)), np.int64)
        for buckets, offsets in _letter_ngrams(
            texts, self.log_probabilities.shape[1].bit_length() - 1
        ):
            for language_sums, log_probs in zip(sums, self.log_probabilities):
                position_sums = log_probs.take(buckets).sum(axis=0, dtype=np.int32)
                language_sums += Ragged(position_sums, offsets).reduce(np.add, np.int64)
        return sums * LOG_STEP


def train_language_classifier(
    docs: DataFrame, bits: int = 18, smoothing: float = 0.1
) -> LanguageClassifier:
    """Train a classifier on the full `text` of every row with a non-null `lang`. Rows are not deduplicated.

    N-grams are hashed into `2**bits` buckets, or fewer if needed to stay within `MAX_CELLS`. Counts are pre-aggregated
    per task, so a dominant language causes no skew.
    """
    labelled_docs = docs.filter(isnotnull("lang"))
    doc_counts = dict(
        sorted(labelled_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values, so it does not hold languages"
        )
    if not doc_counts:
        return LanguageClassifier((), np.zeros(0), np.zeros((0, 1), np.int32))
    bits = min(bits, (MAX_CELLS // len(doc_counts)).bit_length() - 1)

    indexed_docs = labelled_docs.select(
        array_position(lit(list(doc_counts)), col("lang")) - 1, sanitize_utf8("text")
    )
    partial_counts = indexed_docs.toDF("language", "text").mapInArrow(
        partial(_count_ngrams, len(doc_counts), bits), "cell bigint, count bigint"
    )
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((len(doc_counts), 2**bits))
    counts.ravel()[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()

    # N-grams that contain no letters or were not seen in training do not contribute to any language's score.
    blank_buckets, _ = next(_letter_ngrams([""], bits))
    counts[:, blank_buckets.ravel()] = 0
    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + smoothing
    quantized_log_probs = np.zeros(counts.shape, np.int32)
    quantized_log_probs[:, seen_mask] = np.rint(
        np.log(smoothed / smoothed.sum(axis=1, keepdims=True)) / LOG_STEP
    )
    return LanguageClassifier(
        tuple(doc_counts),
        np.log(np.array(list(doc_counts.values())) / sum(doc_counts.values())),
        quantized_log_probs,
    )


def with_language(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Add `lang_pred` and its posterior probability `lang_score`, based only on the full `text`, without a shuffle.

    A text that is null or has no letters gets `und` with score 0, as do all texts if the classifier is empty. Ties go
    to the language that sorts first. All rows are preserved; existing columns with the same names are overwritten.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_classifier.value.predict(texts[row_slice].to_pylist())
                for row_slice in slice_by_bytes(texts)
            ]
        )

    predictions = computed_once(docs, "lang_pred", predict(sanitize_utf8("text")))
    return predictions.withColumns(
        {"lang_pred": col("lang_pred.lang"), "lang_score": col("lang_pred.score")}
    )


@cache
def _letter_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(char.lower()[0] if char.isalpha() else " ") for char in characters),
        np.uint32,
    )


def _letter_ngrams(
    texts: Sequence[str], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return char_ngrams(texts, ORDERS, bits, _letter_folding_table())


def _count_ngrams(
    languages: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(languages << bits, np.int64)
    for language_indices, texts in iter_ids_and_texts(batches):
        for buckets, offsets in _letter_ngrams(texts.to_pylist(), bits):
            buckets += np.repeat(language_indices << bits, np.diff(offsets))
            np.add.at(counts, buckets.ravel(), 1)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})
