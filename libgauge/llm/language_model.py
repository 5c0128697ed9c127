"""Distributed trigram language model for training on and scoring a full corpus.

The model grows with the corpus, so it is never loaded on a single machine. It is stored as a directory of Elias-Fano
tries, sharded by the last two words of each n-gram (Brants et al., 2007). Input n-grams are shuffled to the task that
memory-maps their shard.

Each order is interpolated with the next lower order, down to add-one smoothed unigrams:

    P(w | u v) = (c(u v w) + a(u v) P(w | v)) / (c(u v) + a(u v))        P(w | v) likewise with P(w)

The prior `a` of a context scales as a power of its expected count under the unigram frequencies, mirroring the growth
in distinct continuations. The backoff weight `a(u v) / (c(u v) + a(u v))` is applied one token early, when `u v` is
looked up as the suffix of the previous trigram. Scoring a token thus needs only the trie path `v, w, u` in one shard.

Every word that occurs at least twice gets a unique id. Ids are assigned by descending count, so a small histogram maps
each id to its count. The most frequent words are broadcast in a size-limited list; trigrams containing other words are
first shuffled to the vocabulary shards to resolve their ids. Singletons (words that occur once) share one id within
n-grams, which is also used to model out-of-vocabulary (OOV) words. No n-grams or words are pruned.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, fields
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, octet_length, row_number

from libgauge.llm.arrays import Ragged, groups, mix64, sizes_to_offsets, find_runs
from libgauge.llm.elias_fano import EliasFano, PackedInts
from libgauge.llm.ngram_trie import (
    TrieLevel,
    mmap_parts,
    mmap_table,
    write_parts,
    write_table,
)
from libgauge.llm.shards import (
    PACKET_SCHEMA,
    Entries,
    for_each_shard,
    coalesce_entries,
    merged,
    choose_shard_count,
    to_packets,
    totals,
)
from libgauge.llm.text import iter_ids_and_texts, word_hashes
from libgauge.session import (
    materialize,
    materialize_with_metrics,
    make_scratch_path,
    small_batches,
)
from libgauge.sources.files import FileSystemClient

# Reserved ids: RARE for singletons, BOUNDARY for the start and end of a text, and UNSEEN for OOV words.
# Within n-grams, UNSEEN is mapped to RARE.
RARE, BOUNDARY, UNSEEN, FIRST_WORD = 0, 1, 2, 3

# Packet kinds, and the type of shard file that serves their lookups.
NGRAMS, VOCABULARY, FINISHED_SUMS = 0, 1, 2
FILE_NAMES = {NGRAMS: "trie", VOCABULARY: "vocabulary"}
FREQUENT_WORDS_FILE = "frequent-words.arrow"
WRITTEN_SHARDS_SCHEMA = "kind bigint, shard bigint"

# Stored log probabilities are quantised to multiples of 2**-6. Sums use fixed point (multiples of 2**-32), so the
# result does not depend on summation order.
QUANTUM_BITS, SUM_BITS = 6, 32
SUM_COLUMNS = ["n_tokens", "n_rare", "n_unseen", "unigrams", "ngrams"]
NO_ID = -(2**63)

# Estimates used only to choose shard counts.
BYTES_PER_WORD = 6
BYTES_PER_NEW_WORD = 32
SUMS_PER_TEXT = 64

# Partitions document ids and their trigrams into packets.
Partitioner = Callable[[np.ndarray, np.ndarray], pa.RecordBatch]


@dataclass(frozen=True)
class NgramModel:
    """Model metadata broadcast to every task: the frequent `words` in id order, and the count histogram for all ids.

    Every id in the range `[first_ids[i], first_ids[i + 1])` has a training count of `counts[i]`.
    """

    folder: str
    shards: int
    prior_scale: float
    prior_power: float
    distinct_words: int
    words: np.ndarray
    counts: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        folder = FileSystemClient(spark).qualified(folder)
        table = mmap_table(f"{folder}/{FREQUENT_WORDS_FILE}")
        arrays = {name: table[name][0].values.to_numpy() for name in table.column_names}
        return cls(folder, **json.loads(table.schema.metadata[b"settings"]), **arrays)

    def save(self) -> None:
        settings = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.type in (int, float)
        }
        arrays = {
            "words": [self.words],
            "counts": [self.counts],
            "first_ids": [self.first_ids],
        }
        write_table(
            f"{self.folder}/{FREQUENT_WORDS_FILE}",
            pa.table(arrays, metadata={"settings": json.dumps(settings)}),
        )

    def file(self, kind: int, shard: int) -> str:
        return f"{self.folder}/{FILE_NAMES[kind]}-{shard % self.shards:06d}.arrow"

    @property
    def train_tokens(self) -> int:
        return int(self.counts @ np.diff(self.first_ids))

    @property
    def add_one_total(self) -> int:
        """The add-one smoothing denominator: training tokens, plus vocabulary size, plus one for OOV words."""
        return self.train_tokens + self.distinct_words + bool(self.counts[BOUNDARY]) + 1

    def count(self, ids: np.ndarray) -> np.ndarray:
        ids = np.asarray(ids)
        counts = np.asarray(self._first_counts.take(ids, mode="clip"))
        is_uncached = ids >= len(self._first_counts)
        counts[is_uncached] = self._count_by_search(ids[is_uncached])
        return counts

    def unigram(self, ids: np.ndarray) -> np.ndarray:
        """Return the unigram probability of each id. `RARE` covers all singletons and OOV words."""
        return (
            self.count(ids) + 1 + (ids == RARE) * self.counts[RARE]
        ) / self.add_one_total

    def prior(self, first: np.ndarray, second: np.ndarray | None = None) -> np.ndarray:
        """Return the smoothing prior for contexts of one or two ids."""
        expected_count = self.count(first) * (
            1.0 if second is None else self.unigram(second)
        )
        return self.prior_scale * (expected_count + 1) ** self.prior_power

    def after_one(
        self, v: np.ndarray, w: np.ndarray, bigram_counts: np.ndarray | int
    ) -> np.ndarray:
        prior = self.prior(v)
        return (bigram_counts + prior * self.unigram(w)) / (self.count(v) + prior)

    def as_context(
        self, u: np.ndarray, v: np.ndarray, bigram_counts: np.ndarray
    ) -> np.ndarray:
        """Return the backoff weight of each context `u v`, which applies to every word that follows it."""
        return 1 / (1 + bigram_counts / self.prior(u, v))

    def ids(self, words: np.ndarray) -> np.ndarray:
        """Map frequent words to ids. Other words stay unresolved, encoded as the (negative) complement of their hash."""
        ids = self._positions.get_indexer(words)
        unresolved = np.flatnonzero(ids < 0)
        ids += FIRST_WORD
        ids[unresolved] = ~words[unresolved]
        return ids

    def _count_by_search(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]

    @cached_property
    def _first_counts(self) -> np.ndarray:
        """Cached counts of the reserved and frequent-word ids, so that most lookups avoid the binary search."""
        return self._count_by_search(np.arange(FIRST_WORD + len(self.words)))

    @cached_property
    def _positions(self) -> pd.Index:
        return pd.Index(self.words)


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    frequent_words: int = 2**18,
    prior_scale: float = 4.0,
    prior_power: float = 0.75,
) -> NgramModel:
    """Train on the full `text` of every row and write the model to a new folder, by default in shared scratch space.

    Texts are split on whitespace, ASCII-lowercased and terminated with an end token. Null texts are treated as
    empty, and rows are not deduplicated. The ids of at most `frequent_words` words are broadcast, which reduces
    shuffling without affecting scores.
    """
    if frequent_words < 0:
        raise ValueError("The number of frequent words cannot be negative")
    spark = docs.sparkSession
    fs = FileSystemClient(docs.sparkSession)
    folder = fs.qualified(folder or make_scratch_path(spark, "language-model"))
    if fs.exists(f"{folder}/{FREQUENT_WORDS_FILE}"):
        raise FileExistsError(f"{folder} already holds a model")

    texts = docs.select(lit(0).cast("bigint"), "text")
    num_rows, num_bytes = _count_rows_and_bytes(texts)
    word_shards = choose_shard_count(spark, num_bytes // BYTES_PER_NEW_WORD)
    with small_batches(spark):
        word_counts, metrics = materialize_with_metrics(
            count_words(docs),
            distinct=F.count("*"),
            total=coalesce(F.sum("count"), lit(0)),
        )
    counts, bin_sizes = _word_count_histogram(word_counts)
    is_frequent = col("count") > int(
        counts[np.cumsum(bin_sizes) > frequent_words].max(initial=1)
    )
    top_words = (
        word_counts.where(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    model = NgramModel(
        folder=folder,
        shards=choose_shard_count(spark, metrics["total"] + num_rows),
        prior_scale=prior_scale,
        prior_power=prior_power,
        distinct_words=metrics["distinct"],
        words=top_words["word"].to_numpy(),
        counts=np.append([metrics["distinct"] - bin_sizes.sum(), num_rows, 0], counts),
        first_ids=sizes_to_offsets(np.append([1] * FIRST_WORD, bin_sizes)),
    )
    shared = spark.sparkContext.broadcast(model)
    word_packets = _ranked(word_counts.where(~is_frequent), word_shards).mapInArrow(
        partial(_partition_words, shared), PACKET_SCHEMA
    )
    _write_shards(word_packets, shared, VOCABULARY)

    # Pre-aggregate by the hash of the full trigram, so that very common bigrams do not cause skew.
    partitioner = partial(_count_trigrams, model.shards)
    partial_counts = texts.mapInArrow(
        partial(_partition_trigrams, shared, 0, partitioner), PACKET_SCHEMA
    )
    partial_counts = partial_counts.union(
        _resolve_word_ids(texts, shared, model.shards, partitioner)
    )
    trigrams = for_each_shard(
        partial_counts,
        model.shards,
        partial(_partition_by_bigram, model.shards),
        PACKET_SCHEMA,
    )
    _write_shards(trigrams, shared, NGRAMS)
    model.save()
    return model


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return `n_tokens`, `n_known` (in-vocabulary tokens) and two log10 probabilities of the full `text` per `doc_id`.

    `score` uses the trigram model and `base_score` its add-one smoothed unigrams. Null texts are treated as empty
    and contain only the end token. Rows with the same id, including null, are summed as one document. A model
    trained on no data returns scores of 0. Other columns are ignored. Scores are computed eagerly and materialized
    in shared scratch space.
    """
    spark = docs.sparkSession
    texts = docs.select(coalesce(col("doc_id").cast("bigint"), lit(NO_ID)), "text")
    num_rows, num_bytes = _count_rows_and_bytes(texts)
    # Use a multiple of the model's shard count, so that several tasks can split the lookups for one file.
    shards = model.shards * max(
        1, round(choose_shard_count(spark, num_bytes // BYTES_PER_WORD) / model.shards)
    )
    sum_shards = choose_shard_count(spark, num_rows * SUMS_PER_TEXT)
    shared = spark.sparkContext.broadcast(model)

    lookups = texts.mapInArrow(partial(_emit_lookups, shared, shards), PACKET_SCHEMA)
    lookups = lookups.union(
        _resolve_word_ids(texts, shared, shards, partial(_partition_lookups, shards))
    )
    partial_sums = for_each_shard(
        lookups,
        shards,
        partial(_process_lookups, shared, sum_shards),
        PACKET_SCHEMA,
        whole=False,
    )
    with small_batches(spark):
        sums = materialize(totals(partial_sums, sum_shards, ["doc_id", *SUM_COLUMNS]))

    # Split the probability of the RARE id among singletons and OOV words in proportion to their add-one counts.
    probs = np.array(
        [2 / model.add_one_total, 1 / model.add_one_total, model.unigram(RARE)]
    )
    rare_log_prob, unseen_log_prob, pooled_log_prob = _fixed_point_log10(
        probs, SUM_BITS
    ).tolist()
    per_word_score = col("n_rare") * rare_log_prob + col("n_unseen") * unseen_log_prob
    pooled_score = (col("n_rare") + col("n_unseen")) * pooled_log_prob
    return sums.select(
        nullif("doc_id", lit(NO_ID)).alias("doc_id"),
        "n_tokens",
        (col("n_tokens") - col("n_unseen")).alias("n_known"),
        ((col("unigrams") + per_word_score) / 2**SUM_BITS).alias("base_score"),
        ((col("ngrams") + per_word_score - pooled_score) / 2**SUM_BITS).alias("score"),
    )


def count_words(docs: DataFrame) -> DataFrame:
    """Return the `count` of each hashed `word` in the `text` column, pre-aggregating within each batch."""
    batch_counts = docs.select(lit(0).cast("bigint"), "text").mapInArrow(
        _count_words_per_batch, "word bigint, count bigint"
    )
    return batch_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _count_rows_and_bytes(texts: DataFrame) -> tuple[int, int]:
    with small_batches(texts.sparkSession):
        return texts.agg(
            F.count("*"), coalesce(F.sum(octet_length("text")), lit(0))
        ).first()


def _fixed_point_log10(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(np.log10(values) * 2**bits).astype(np.int64)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield document ids and each document's words as non-negative hashes."""
    tokenized_chunks = (
        (ids, word_hashes(texts)) for ids, texts in iter_ids_and_texts(batches)
    )
    for ids, sizes, hashes in coalesce_entries(
        (ids, words.sizes, words.values >> 1) for ids, words in tokenized_chunks
    ):
        yield ids, Ragged(hashes.view(np.int64), sizes_to_offsets(sizes))


def _build_trigrams(word_ids: Ragged) -> Entries:
    """Return the ids `v, w, u` for each token `w` with context `u v`, including each text's end token."""
    tokens = np.insert(
        word_ids.values, np.append([0, 0], word_ids.offsets[1:]), BOUNDARY
    )
    u, v, w = tokens[:-2], tokens[1:-1], tokens[2:]
    return [v, w, np.where(v == BOUNDARY, BOUNDARY, u)]


def _filter_by_missing_ids(
    trigrams: Entries, lacking: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the trigrams with exactly `lacking` unresolved words, and those trigrams as columns."""
    indices = np.flatnonzero(
        sum((ids < 0).view(np.int8) for ids in trigrams) == lacking
    )
    return indices, np.stack([ids[indices] for ids in trigrams])


def _map_unseen_to_rare(ids: np.ndarray) -> np.ndarray:
    return np.where(ids == UNSEEN, RARE, ids)


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of integers into partition keys. These only select a shard, so collisions are harmless."""
    return mix64(first).view(np.int64) ^ second


def _count_words_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, words in _tokenize_batches(batches):
        distinct, counts = np.unique(words.values, return_counts=True)
        yield pa.record_batch({"word": distinct, "count": counts})


def _word_count_histogram(word_counts: DataFrame) -> Entries:
    """Return the distinct counts above one in descending order, and the number of words with each count.

    The result is small enough to collect: `n` tokens produce fewer than `sqrt(2 n)` distinct counts.
    """
    histogram = (
        word_counts.where(col("count") > 1)
        .groupBy("count")
        .agg(F.count("*").alias("words"))
        .toArrow()
    )
    return [
        column.to_numpy()
        for column in histogram.sort_by([("count", "descending")]).columns
    ]


def _ranked(word_counts: DataFrame, num_buckets: int) -> DataFrame:
    """Add each repeated word's rank among words with the same count. Bucketing avoids skew on common counts."""
    repeated = word_counts.where(col("count") > 1).withColumn(
        "bucket", col("word") % num_buckets
    )
    bucket_sizes = repeated.groupBy("count", "bucket").agg(F.count("*").alias("size"))
    bucket_ends = bucket_sizes.withColumn(
        "end", F.sum("size").over(Window.partitionBy("count").orderBy("bucket"))
    )
    rank = col("end") - row_number().over(
        Window.partitionBy("count", "bucket").orderBy("word")
    )
    ranked = repeated.join(bucket_ends, ["count", "bucket"]).select(
        "word", "count", rank.alias("rank")
    )
    return ranked.union(word_counts.where(col("count") == 1).withColumn("rank", lit(0)))


def _partition_words(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    for words, counts, ranks in coalesce_entries(
        [column.to_numpy() for column in batch.columns] for batch in batches
    ):
        first_ids = model.first_ids[
            FIRST_WORD + np.searchsorted(-model.counts[FIRST_WORD:], -counts)
        ]
        yield to_packets(
            words,
            model.shards,
            [words, np.where(counts > 1, first_ids + ranks, RARE)],
            VOCABULARY,
        )


def _resolve_word_ids(
    texts: DataFrame, shared: Broadcast, shards: int, deal: Partitioner
) -> DataFrame:
    """Resolve the ids in trigrams that contain infrequent words, then partition those trigrams with `deal`.

    Each of three shuffles resolves one id per trigram, and a trigram enters at the latest possible stage. The texts
    are rescanned for each stage, so that no trigram goes through an unnecessary shuffle.
    """
    word_partitioner = partial(_partition_by_unresolved_word, shards)
    packets = None
    for num_unresolved, next_partitioner in (
        (3, word_partitioner),
        (2, word_partitioner),
        (1, deal),
    ):
        new_packets = texts.mapInArrow(
            partial(_partition_trigrams, shared, num_unresolved, word_partitioner),
            PACKET_SCHEMA,
        )
        packets = new_packets if packets is None else packets.union(new_packets)
        packets = for_each_shard(
            packets,
            shards,
            partial(_lookup_word_ids, shared, next_partitioner),
            PACKET_SCHEMA,
            whole=False,
        )
    return packets


def _partition_trigrams(
    shared: Broadcast,
    lacking: int,
    deal: Partitioner,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Select the trigrams with exactly `lacking` infrequent words and partition them with `deal`."""
    for ids, words in _tokenize_batches(batches):
        indices, trigrams = _filter_by_missing_ids(
            _build_trigrams(Ragged(shared.value.ids(words.values), words.offsets)),
            lacking,
        )
        yield deal(np.repeat(ids, words.sizes + 1)[indices], trigrams)


def _rotate_trigrams(trigrams: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    return np.take_along_axis(trigrams, (np.arange(3)[:, None] + shifts) % 3, axis=0)


def _partition_by_unresolved_word(
    shards: int, ids: np.ndarray, trigrams: np.ndarray
) -> pa.RecordBatch:
    """Partition trigrams by their first unresolved word. Consecutive repeats of that word are encoded as 0."""
    positions = (trigrams < 0).argmax(axis=0)
    words, *other_words = _rotate_trigrams(trigrams, positions)
    encoded_words = np.where(np.diff(words, prepend=0) == 0, 0, words)
    return to_packets(
        ~words, shards, [ids, positions, encoded_words, *other_words], VOCABULARY
    )


def _lookup_word_ids(
    shared: Broadcast,
    deal: Partitioner,
    _kind: int,
    shard: int,
    chunks: Iterator[Entries],
) -> Iterator[pa.RecordBatch]:
    vocabulary = _VocabularyShard(shared.value, shard)
    for ids, positions, encoded_words, *other_words in chunks:
        word_ids = vocabulary.ids(~encoded_words[encoded_words < 0])[
            np.cumsum(encoded_words < 0) - 1
        ]
        yield deal(
            ids, _rotate_trigrams(np.stack([word_ids, *other_words]), -positions)
        )


def _sum_by_trigram(
    v: np.ndarray, w: np.ndarray, u: np.ndarray, counts: np.ndarray
) -> Entries:
    order, starts = groups(v, w, u)
    first_indices = order[starts]
    return [
        v[first_indices],
        w[first_indices],
        u[first_indices],
        np.add.reduceat(counts[order], starts),
    ]


def _count_trigrams(
    shards: int, ids: np.ndarray, trigrams: np.ndarray
) -> pa.RecordBatch:
    v, w, u, counts = _sum_by_trigram(*trigrams, np.ones_like(ids))
    return to_packets(_hash_pair(_hash_pair(v, w), u), shards, [v, w, u, counts])


def _partition_by_bigram(
    shards: int, _kind: int, _shard: int, chunks: Iterator[Entries]
) -> Iterator[pa.RecordBatch]:
    v, w, u, counts = merged(chunks, _sum_by_trigram)
    yield to_packets(_hash_pair(v, w), shards, [v, w, u, counts], NGRAMS)


def _write_shards(packets: DataFrame, shared: Broadcast, kind: int) -> None:
    shards = shared.value.shards
    with small_batches(packets.sparkSession):
        written_shards = materialize(
            for_each_shard(
                packets, shards, partial(_write_shard, shared), WRITTEN_SHARDS_SCHEMA
            )
        )
    expected_shards = packets.sparkSession.range(shards).select(lit(kind), "id")
    materialize(
        expected_shards.subtract(written_shards).mapInArrow(
            partial(_write_empty_shards, shared), WRITTEN_SHARDS_SCHEMA
        )
    )


def _write_shard(
    shared: Broadcast, kind: int, shard: int, chunks: Iterable[Entries]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    parts = (
        _TrieShard.encode(model, chunks)
        if kind == NGRAMS
        else _VocabularyShard.encode(chunks)
    )
    write_parts(model.file(kind, shard), parts)
    yield pa.record_batch({"kind": [kind], "shard": [shard]})


def _write_empty_shards(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write files for empty shards, so that a missing file raises an error instead of producing wrong scores."""
    for batch in batches:
        for kind, shard in zip(*batch.to_pydict().values()):
            yield from _write_shard(
                shared,
                kind,
                shard,
                [np.zeros((4 if kind == NGRAMS else 2, 0), np.int64)],
            )


class _TrieShard:
    """Memory-mapped trie shard: bigrams `v w`, their preceding words `u` as child nodes, and their log probabilities."""

    def __init__(self, model: NgramModel, shard: int):
        parts = mmap_parts(model.file(NGRAMS, shard))
        self.model = model
        self.roots = TrieLevel.from_parts(parts)
        self.pairs = TrieLevel.from_parts(parts)
        self.pair_logs = next(parts)
        self.triples = TrieLevel.from_parts(parts)
        self.triple_logs = next(parts)

    @staticmethod
    def encode(model: NgramModel, chunks: Iterable[Entries]) -> list[PackedInts]:
        """Encode trigrams and their counts as the packed arrays of a shard file."""
        v, w, u, counts = merged(chunks, _sum_by_trigram)
        starts, sizes = find_runs(v, w)
        v = v[starts]
        w = w[starts]
        bigram_counts = np.add.reduceat(counts, starts)
        bigram_probs = model.after_one(v, w, bigram_counts)
        backoff_weights = np.where(
            w == BOUNDARY, 1.0, model.as_context(v, w, bigram_counts)
        )
        trigram_scores = counts / model.prior(u, np.repeat(v, sizes)) + np.repeat(
            bigram_probs, sizes
        )
        root_starts, root_sizes = find_runs(v)
        return [
            *TrieLevel.of(np.zeros_like(root_starts), v[root_starts], 1).parts(),
            *TrieLevel.of(
                np.repeat(np.arange(len(root_starts)), root_sizes), w, len(root_starts)
            ).parts(),
            PackedInts.of(
                _fixed_point_log10(bigram_probs * backoff_weights, QUANTUM_BITS)
            ),
            *TrieLevel.of(
                np.repeat(np.arange(len(starts)), sizes), u, len(starts)
            ).parts(),
            PackedInts.of(
                _fixed_point_log10(
                    trigram_scores * np.repeat(backoff_weights, sizes), QUANTUM_BITS
                )
            ),
        ]

    def look_up(self, queries: np.ndarray) -> dict[str, np.ndarray]:
        """Return each trigram's contribution to its document's sums, including the unigram term for infrequent words."""
        words = queries[1]
        unigrams = np.zeros_like(words)
        is_infrequent = words >= FIRST_WORD + len(self.model.words)
        unigrams[is_infrequent] = _fixed_point_log10(
            self.model.unigram(words[is_infrequent]), SUM_BITS
        )

        trigrams = _map_unseen_to_rare(queries)
        ngrams = np.empty_like(words)
        order, starts = groups(*trigrams)
        log_probs = self._logs(*trigrams.take(order[starts], axis=1)) << (
            SUM_BITS - QUANTUM_BITS
        )
        ngrams[order] = np.repeat(log_probs, np.diff(starts, append=len(order)))
        return {
            "n_rare": words == RARE,
            "n_unseen": words == UNSEEN,
            "unigrams": unigrams,
            "ngrams": ngrams,
        }

    def _logs(self, v: np.ndarray, w: np.ndarray, u: np.ndarray) -> np.ndarray:
        """Return the log probability of each trigram's longest match in the trie. The trigrams must be sorted."""
        starts, sizes = find_runs(v, w)
        v, w = v[starts], w[starts]
        root_starts, root_sizes = find_runs(v)
        root_nodes = np.repeat(
            self.roots.find(np.zeros_like(root_starts), v[root_starts]), root_sizes
        )
        bigram_nodes = np.full_like(root_nodes, -1)
        bigram_nodes[root_nodes >= 0] = self.pairs.find(
            root_nodes[root_nodes >= 0], w[root_nodes >= 0]
        )
        log_probs = _fixed_point_log10(self.model.after_one(v, w, 0), QUANTUM_BITS)
        log_probs[bigram_nodes >= 0] = self.pair_logs[bigram_nodes[bigram_nodes >= 0]]

        bigram_nodes = np.repeat(bigram_nodes, sizes)
        log_probs = np.repeat(log_probs, sizes)
        matched_indices = np.flatnonzero(bigram_nodes >= 0)
        trigram_nodes = self.triples.find(
            bigram_nodes[matched_indices], u[matched_indices]
        )
        log_probs[matched_indices[trigram_nodes >= 0]] = self.triple_logs[
            trigram_nodes[trigram_nodes >= 0]
        ]
        return log_probs


class _VocabularyShard:
    """Memory-mapped vocabulary shard that maps infrequent words to their ids."""

    def __init__(self, model: NgramModel, shard: int):
        low, high, self.word_ids = mmap_parts(model.file(VOCABULARY, shard))
        self.words = EliasFano(low, high)

    @staticmethod
    def encode(chunks: Iterable[Entries]) -> list[PackedInts]:
        """Encode distinct words and their ids as the packed arrays of a shard file."""
        hashes, word_ids = merged(chunks)
        words = EliasFano.of(np.append(0, hashes))
        return [words.low, words.high, PackedInts.of(np.append(UNSEEN, word_ids))]

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        words, inverse = np.unique(hashes, return_inverse=True)
        positions, is_known = self.words.successor(words)
        return self.word_ids[positions * is_known][inverse]


def _partition_lookups(
    shards: int, ids: np.ndarray, trigrams: np.ndarray
) -> pa.RecordBatch:
    return to_packets(
        _hash_pair(*_map_unseen_to_rare(trigrams[:2])), shards, [ids, *trigrams], NGRAMS
    )


def _emit_lookups(
    shared: Broadcast, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit lookups for trigrams of only frequent words, plus the partial sums computable from the broadcast counts."""
    model = shared.value
    unigram_log_probs = _fixed_point_log10(
        model.unigram(np.arange(FIRST_WORD + len(model.words))), SUM_BITS
    )
    start_log_backoff = _fixed_point_log10(
        model.as_context(BOUNDARY, BOUNDARY, model.counts[BOUNDARY]), SUM_BITS
    )
    for ids, words in _tokenize_batches(batches):
        trigrams = _build_trigrams(Ragged(model.ids(words.values), words.offsets))
        indices, resolved_trigrams = _filter_by_missing_ids(trigrams, 0)
        yield _partition_lookups(
            shards, np.repeat(ids, words.sizes + 1)[indices], resolved_trigrams
        )

        token_log_probs = np.where(
            trigrams[1] < 0, 0, unigram_log_probs.take(trigrams[1], mode="clip")
        )
        unigrams = Ragged(token_log_probs, sizes_to_offsets(words.sizes + 1)).reduce(
            np.add
        )
        unseen_end_tokens = np.full_like(ids, not model.counts[BOUNDARY])
        sums = [
            words.sizes + 1,
            np.zeros_like(ids),
            unseen_end_tokens,
            unigrams,
            np.full_like(ids, start_log_backoff),
        ]
        yield to_packets(ids, shards, [ids, *sums], FINISHED_SUMS)


def _process_lookups(
    shared: Broadcast, sum_shards: int, kind: int, shard: int, chunks: Iterator[Entries]
) -> Iterator[pa.RecordBatch]:
    if kind != FINISHED_SUMS:
        trie = _TrieShard(shared.value, shard)
        chunks = (
            _sum_by_document(ids, trie.look_up(np.stack(trigrams)))
            for ids, *trigrams in chunks
        )
    for entries in coalesce_entries(chunks):
        yield to_packets(entries[0], sum_shards, entries)


def _sum_by_document(ids: np.ndarray, values: dict[str, np.ndarray]) -> Entries:
    starts, _ = find_runs(ids)
    sums = {
        name: np.add.reduceat(column, starts, dtype=np.int64)
        for name, column in values.items()
    }
    return [
        ids[starts],
        *(sums.get(name, np.zeros_like(starts)) for name in SUM_COLUMNS),
    ]
