"""Cross-document line deduplication, for boilerplate such as licences, menus and cookie notices."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    isnotnull,
    lit,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from libgauge.llm.arrays import concat_ranges
from libgauge.llm.bloom import bloom_filtered_join, broadcast_bloom_filter
from libgauge.llm.text import WHITESPACE, slice_by_bytes, sanitize_utf8
from libgauge.operators.skew import attach_splitting, find_hot_keys
from libgauge.session import computed_once, materialize, materialize_with_metrics

SLICE_BYTES = 2**23


@dataclass(frozen=True)
class LineDedupRule:
    """Settings that determine which lines are duplicates and which document retains them.

    A line's deduplication key is its text, trimmed and ASCII-lowercased. If a key has at least `min_chars` code points
    and occurs in at least `min_documents` documents, only the `first` or `last` of them by id retains the line.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep: Literal["first", "last"] = "first"

    def __post_init__(self):
        if self.min_documents < 2 or self.keep not in ("first", "last"):
            raise ValueError(
                "A repeated line needs at least two documents, and stays in the first or the last"
            )


class _EligibleLines(NamedTuple):
    """Row index, 1-based line number, key and key hash of each line that meets the minimum key length."""

    rows: np.ndarray
    numbers: np.ndarray
    keys: pa.Array
    hashes: np.ndarray


def drop_repeated_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove duplicate lines from documents `(doc_id, text, ...)`, adding `n_lines` (original count) and `n_dropped`.

    Line hashes pass through a seen-once and a seen-twice Bloom filter. Only candidates that match the latter are
    shuffled, and their keys are compared as text, so false positives add work but never cause a line to be dropped.

    All rows are returned. A null or empty text counts as one empty line and is left unchanged. Rows with the same id
    count as one document, and rows with a null id are neither counted nor modified. Texts are never truncated.
    Other columns pass through, but existing `n_lines` and `n_dropped` columns are overwritten.
    """
    texts = docs.filter(isnotnull("doc_id")).select(
        "doc_id", sanitize_utf8("text").alias("text")
    )
    hashes = texts.select("text").mapInArrow(
        partial(_emit_capped_line_hashes, rule), "hash bigint"
    )
    hashes, metrics = materialize_with_metrics(hashes, hashes=count("*"))
    twice_seen = broadcast_bloom_filter(hashes, metrics["hashes"], twice=True)

    # Include the text hash in the join key to distinguish rows with the same id.
    row_key = ["doc_id", "version"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    candidates = materialize(
        texts.withColumn("version", xxhash64("text")).mapInArrow(
            partial(_find_candidate_duplicates, rule, twice_seen),
            f"doc_id {id_type}, version bigint, number int, key string",
        )
    )
    retained_doc_id = F.min("doc_id") if rule.keep == "first" else F.max("doc_id")
    doc_counts = candidates.groupBy("key").agg(
        count_distinct("doc_id").alias("holders"), retained_doc_id.alias("keeper")
    )
    # Join back on the SHA-256 digest to avoid shuffling the line text a second time.
    digest = unhex(sha2("key", 256)).alias("digest")
    duplicates = materialize(
        doc_counts.filter(col("holders") >= rule.min_documents).select(digest, "keeper")
    )
    occurrences = candidates.select(digest, *row_key, "number")
    lines_to_drop = (
        attach_splitting(
            occurrences, duplicates, ["digest"], find_hot_keys(occurrences, ["digest"])
        )
        .filter("doc_id != keeper")
        .groupBy(*row_key)
        .agg(collect_set("number").alias("lost"))
    )

    rows = docs.select(
        "doc_id",
        xxhash64(sanitize_utf8("text")).alias("version"),
        struct("*").alias("row"),
    )
    lines = split(coalesce("row.text", lit("")), "\n")
    joined = bloom_filtered_join(rows, lines_to_drop, row_key, "left").withColumn(
        "lines", lines
    )
    # Evaluate once: if inlined into a caller's filter, the expression would re-split the text for every line.
    return computed_once(
        joined, "row", _remove_lines(col("row"), col("lines"), col("lost"))
    ).select("row.*")


def _remove_lines(row: Column, lines: Column, dropped_line_numbers: Column) -> Column:
    retained_line_numbers = array_except(
        sequence(lit(1), size(lines)), dropped_line_numbers
    )
    deduped_text = array_join(
        transform(retained_line_numbers, lambda number: element_at(lines, number)), "\n"
    )
    return (
        row.withField("text", coalesce(deduped_text, row["text"]))
        .withField("n_lines", size(lines).cast("bigint"))
        .withField(
            "n_dropped",
            coalesce(array_size(dropped_line_numbers), lit(0)).cast("bigint"),
        )
    )


def _extract_eligible_lines(texts: pa.Array, rule: LineDedupRule) -> _EligibleLines:
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE))
    eligible = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= rule.min_chars)
    keys = keys.take(eligible)
    line_counts = lines.value_lengths().to_numpy()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, keys.cast(pa.large_binary()).to_pylist()),
        np.uint64,
        len(keys),
    )
    rows = np.repeat(np.arange(len(texts)), line_counts)
    line_numbers = concat_ranges(np.ones_like(line_counts), line_counts)
    return _EligibleLines(
        rows[eligible],
        line_numbers[eligible].astype(np.int32),
        keys,
        hashes.view(np.int64),
    )


def _emit_capped_line_hashes(
    rule: LineDedupRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each line hash at most twice per slice to limit skew. Further occurrences do not change the Bloom filters."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            hashes, counts = np.unique(
                _extract_eligible_lines(batch["text"][row_slice], rule).hashes,
                return_counts=True,
            )
            yield pa.record_batch({"hash": np.repeat(hashes, np.minimum(counts, 2))})


def _find_candidate_duplicates(
    rule: LineDedupRule, twice_seen: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            lines = _extract_eligible_lines(batch["text"][row_slice], rule)
            candidate_indices = np.flatnonzero(twice_seen.value.may_hold(lines.hashes))
            row_keys = (
                batch[row_slice]
                .select(["doc_id", "version"])
                .take(lines.rows[candidate_indices])
            )
            candidates = row_keys.append_column(
                "number", pa.array(lines.numbers[candidate_indices])
            )
            yield candidates.append_column("key", lines.keys.take(candidate_indices))
