"""An exact Jaccard self-join on word shingles, using a token-group matrix (based on Li, Yu and Koudas, 2021).

1. Documents with identical shingle sets are deduplicated, with the minimum id as their representative.
2. Sets with too many exclusive shingles cannot match any group, and are pruned before any set is shuffled.
3. The remaining sets are partitioned into bounded-size groups around a similar leader set. Each group is stored with
   the union of its tokens, and is searched for links between its own members.
4. The unions form the rows of the matrix. Its columns, rarest first, identify candidate groups that a group's members
   might match. Each member's overlap with a candidate's union is counted, and only qualifying groups are verified.

The grouping affects performance only, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from libgauge.llm.arrays import Ragged, mix64, find_runs
from libgauge.llm.bloom import bloom_filtered_join, broadcast_bloom_filter
from libgauge.llm.rows import to_record_batches, to_spark_type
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
from libgauge.llm.text import (
    iter_ids_and_texts,
    slice_by_bytes,
    shingle_hashes,
    word_hashes,
)
from libgauge.llm.token_groups import Prefix, TokenGroup
from libgauge.operators.graph import connected_components
from libgauge.operators.skew import skew_join_lookup, attach_splitting, find_hot_keys
from libgauge.session import materialize, materialize_with_metrics

# Target group size in shingles. Each member adds a fixed overhead on top of its own shingle count.
GROUP_SHINGLES = 2**16
SHINGLES_PER_MEMBER = 2**8
GROUPS_PER_BATCH = 64
LINKS_PER_BATCH = 10_000
# Sets that collide under any of these MinHash functions may be assigned to the same leader.
ANCHOR_MULTIPLIERS = mix64(np.arange(1, 7)) | 1
MULTIPLE_OWNERS = 0

SET_KEY = ["set_id", "checksum", "n_shingles"]
INT64_LIST_TYPE = pa.list_(pa.int64())
LINK_SCHEMA = pa.struct(
    {"low": pa.int64(), "high": pa.int64(), "similarity": pa.float64()}
)
GROUP_TYPE = pa.struct(
    {
        "doc_ids": INT64_LIST_TYPE,
        "classes": INT64_LIST_TYPE,
        "sizes": INT64_LIST_TYPE,
        "tokens": INT64_LIST_TYPE,
        "members": pa.list_(pa.int32()),
    }
)
# All documents in the groups of one family are connected to each other.
GROUP_ROW_SCHEMA = pa.struct(
    {
        "group_id": pa.int64(),
        "family": pa.int64(),
        "group": GROUP_TYPE,
        "links": pa.list_(LINK_SCHEMA),
    }
)
CELL_COLUMNS = [*Prefix._fields, "group_id", "family"]


@dataclass(frozen=True)
class SimilarityRule:
    """Two documents are linked if their shingle sets have a Jaccard similarity of at least `percent`.

    A shingle is `shingle_words` consecutive words, split on whitespace and with A-Z lowercased. A text with fewer
    words is a single shingle. A text that is null or has no words has no shingles and is never linked.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs at least one word, and the similarity is a percentage above 0"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        return shingle_hashes(word_hashes(texts), self.shingle_words).distinct()


class JoinResult(NamedTuple):
    """`members (doc_id, n_shingles, representative)`, and `links (low, high, similarity)` between representatives."""

    members: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> JoinResult:
    """Return all links between the distinct shingle sets of `docs (doc_id, text)`, and each row's representative.

    A large near-duplicate cluster has quadratically many links; `cluster_near_duplicates` avoids enumerating them.
    See that function for how null and duplicate ids are handled.
    """
    members, links = _similarity_join(docs, rule, every_link=True)
    return JoinResult(
        members,
        links.groupBy("low", "high").agg(F.max("similarity").alias("similarity")),
    )


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return `n_shingles` and `component_id` (the connected component's minimum id) for each `(doc_id, text)` row.

    Texts are never truncated. Rows that share an id are treated as one document, which can be linked through any of
    its texts. A row with a null id is never linked and has no component. Other columns are ignored.
    """
    members, links = _similarity_join(docs, rule, every_link=False)
    components = connected_components(links.select("high", "low")).withColumnRenamed(
        "node", "representative"
    )
    return _skew_safe_join(members, components, ["representative"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "representative").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep the rows whose id is null or the minimum of their near-duplicate cluster, preserving all columns."""
    duplicates = (
        cluster_near_duplicates(docs, rule)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    return bloom_filtered_join(rows, duplicates, ["doc_id"], "left_anti").select(
        "row.*"
    )


def _similarity_join(
    docs: DataFrame, rule: SimilarityRule, every_link: bool
) -> JoinResult:
    rows = docs.select(col("doc_id").cast("bigint"), "text")
    signatures, signature_metrics = materialize_with_metrics(
        rows.mapInArrow(
            partial(_compute_signatures, rule),
            "doc_id bigint, set_id bigint, checksum bigint, n_shingles bigint",
        ),
        shingles=F.sum("n_shingles"),
    )
    distinct_sets = (
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*SET_KEY)
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    texts = rows.filter(isnotnull("doc_id"))
    exclusive_counts = _count_exclusive_shingles(
        texts, rule, signature_metrics["shingles"] or 0
    )
    is_candidate = 100 * (col("n_shingles") - col("own")) >= rule.percent * col(
        "n_shingles"
    )
    remaining_sets, candidate_metrics = materialize_with_metrics(
        distinct_sets.join(exclusive_counts, "set_id", "left")
        .fillna(0, "own")
        .filter(is_candidate | (col("copies") > 1)),
        sets=count_if(is_candidate),
    )

    groups = _group_sets_by_anchor(
        _build_shingle_sets(
            texts, remaining_sets.filter(is_candidate), candidate_metrics["sets"], rule
        ),
        rule,
        every_link,
    )
    links = groups.select(inline("links")).unionByName(
        _find_cross_family_links(groups, rule, every_link)
    )
    duplicated_sets = remaining_sets.filter("copies > 1").select(
        *SET_KEY, col("doc_id").alias("original")
    )
    representative = when(isnotnull("doc_id"), coalesce("original", "doc_id")).alias(
        "representative"
    )
    members = _skew_safe_join(signatures, duplicated_sets, SET_KEY, "left").select(
        "doc_id", "n_shingles", representative
    )
    return JoinResult(materialize(members), links)


def _skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join with hot keys split, so large duplicate or near-duplicate clusters stay spread across partitions."""
    return attach_splitting(df, lookup, keys, find_hot_keys(df, keys), how)


def _compute_set_ids(sets: Ragged) -> np.ndarray:
    return sets.reduce(np.add).view(np.int64)


def _compute_signatures(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets_per_slice = (
            rule.sets(batch["text"][row_slice])
            for row_slice in slice_by_bytes(batch["text"])
        )
        columns = [
            (
                _compute_set_ids(sets),
                sets.reduce(np.bitwise_xor).view(np.int64),
                sets.sizes,
            )
            for sets in sets_per_slice
        ]
        yield pa.record_batch(
            [batch["doc_id"], *map(np.concatenate, zip(*columns))],
            names=["doc_id", *SET_KEY],
        )


def _count_exclusive_shingles(
    texts: DataFrame, rule: SimilarityRule, total_shingles: int
) -> DataFrame:
    """Return `own` for each `set_id`: a lower bound on the number of its shingles that occur in no other set.

    A set is pruned once that count exceeds the fraction by which it may differ. Sampling twice that fraction of the
    hash range catches nearly all prunable sets, and any that are missed are simply compared in full later. For the
    same reason, 32 bits per shingle suffice within a shard. A common shingle is emitted only once per batch.
    """
    sample_percent = min(100, 2 * (100 - rule.percent) + 5)
    num_shards = choose_shard_count(
        texts.sparkSession, total_shingles * sample_percent // 100
    )

    def sample_shingles(text_slice: pa.Array) -> Entries:
        sets = rule.sets(text_slice)
        sampled_indices = np.flatnonzero(
            sets.values <= np.uint64((2**64 - 1) * sample_percent // 100)
        )
        return (
            sets.values[sampled_indices].view(np.int64),
            np.repeat(_compute_set_ids(sets), sets.sizes)[sampled_indices],
        )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_entries(
            sample_shingles(text_slice) for _, text_slice in iter_ids_and_texts(batches)
        ):
            tokens, owners = _resolve_token_owners(*chunk)
            owner_order = np.argsort(owners)
            yield to_packets(
                tokens[owner_order],
                num_shards,
                [tokens[owner_order] & 0xFFFFFFFF, owners[owner_order]],
            )

    def count_by_owner(
        _kind: int, _shard: int, chunks: Iterator[Entries]
    ) -> Iterator[pa.RecordBatch]:
        _, owners = merged(chunks, _resolve_token_owners)
        owners, counts = np.unique(
            owners[owners != MULTIPLE_OWNERS], return_counts=True
        )
        yield to_packets(owners, num_shards, [owners, counts])

    return totals(
        for_each_shard(
            texts.mapInArrow(partition_shingles, PACKET_SCHEMA),
            num_shards,
            count_by_owner,
            PACKET_SCHEMA,
        ),
        num_shards,
        ["set_id", "own"],
    )


def _resolve_token_owners(tokens: np.ndarray, owners: np.ndarray) -> Entries:
    order = np.argsort(tokens)
    tokens, owners = tokens[order], owners[order]
    starts, _ = find_runs(tokens)
    conflict_indices = np.flatnonzero(
        (tokens[1:] == tokens[:-1]) & (owners[1:] != owners[:-1])
    )
    owners = owners[starts]
    owners[np.searchsorted(starts, conflict_indices, side="right") - 1] = (
        MULTIPLE_OWNERS
    )
    return tokens[starts], owners


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, num_candidates: int, rule: SimilarityRule
) -> DataFrame:
    """Add `shingles` and MinHash `anchors` to the candidates. A Bloom filter on their ids avoids shuffling texts."""
    likely = broadcast_bloom_filter(candidates.select("doc_id"), num_candidates)
    extracted_sets = texts.mapInArrow(
        partial(_extract_candidate_sets, rule, likely),
        "doc_id bigint, set_id bigint, anchors array<bigint>, shingles binary",
    )
    return materialize(
        extracted_sets.dropDuplicates(["doc_id", "set_id"]).join(
            candidates, ["doc_id", "set_id"]
        )
    )


def _extract_candidate_sets(
    rule: SimilarityRule, likely: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filtered_batches = (
        batch.filter(likely.value.may_hold(batch["doc_id"].to_numpy()))
        for batch in batches
    )
    for doc_ids, texts in iter_ids_and_texts(filtered_batches):
        sets = rule.sets(texts)
        anchors = [
            Ragged(sets.values * multiplier, sets.offsets).reduce(np.minimum)
            for multiplier in ANCHOR_MULTIPLIERS
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "set_id": _compute_set_ids(sets),
                "anchors": list(np.stack(anchors, axis=1).view(np.int64)),
                "shingles": [sets.row(row).tobytes() for row in range(len(doc_ids))],
            }
        )


def _group_sets_by_anchor(
    sets: DataFrame, rule: SimilarityRule, every_link: bool
) -> DataFrame:
    """Partition sets into bounded-size blocks by leader: the most typical set with which they share an anchor."""
    leader_rank = struct(
        col("own") / col("n_shingles"), -col("copies"), "doc_id", "set_id"
    )
    set_anchors = sets.select(
        "set_id",
        "n_shingles",
        leader_rank.alias("atypical"),
        explode("anchors").alias("anchor"),
    )
    leader_assignments = materialize(
        _skew_safe_join(
            set_anchors,
            set_anchors.groupBy("anchor").agg(F.min("atypical").alias("best")),
            ["anchor"],
        )
        .groupBy("set_id", "n_shingles")
        .agg(F.min("best")["set_id"].alias("leader"))
    )
    weight = F.sum(col("n_shingles") + SHINGLES_PER_MEMBER)
    block_counts = leader_assignments.groupBy("leader").agg(
        ceil(weight / GROUP_SHINGLES).alias("blocks")
    )
    member_rows = _skew_safe_join(leader_assignments, block_counts, ["leader"]).select(
        "set_id",
        "leader",
        pmod("set_id", "blocks").alias("block"),
        lit(True).alias("is_member"),
    )
    # Replicate the leader only to non-empty blocks: sets that each exceed the block size leave most blocks empty.
    leader_rows = (
        member_rows.select("leader", "block")
        .distinct()
        .select("leader", "leader", "block", lit(False))
    )
    blocks = (
        skew_join_lookup(
            member_rows.union(leader_rows),
            sets.select("set_id", "doc_id", "shingles"),
            ["set_id"],
        )
        .groupBy("leader", "block")
        .agg(
            sort_array(
                collect_list(struct("is_member", "doc_id", "set_id", "shingles"))
            ).alias("seats")
        )
    )
    build_groups = partial(_build_groups, rule, every_link)
    return materialize(
        blocks.select("seats").mapInArrow(build_groups, to_spark_type(GROUP_ROW_SCHEMA))
    )


def _build_groups(
    rule: SimilarityRule, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (block_rows.values for batch in batches for block_rows in batch["seats"])
    group_rows = (
        row
        for block_rows in blocks
        for row in _split_block(block_rows, rule, every_link)
    )
    return to_record_batches(group_rows, GROUP_ROW_SCHEMA, GROUPS_PER_BATCH)


def _split_block(
    block_rows: pa.StructArray, rule: SimilarityRule, every_link: bool
) -> Iterator[tuple]:
    """Find links within a block. Members connected to the leader join its family; the rest form a separate one."""
    doc_ids = block_rows.field("doc_id").to_numpy()
    set_ids = block_rows.field("set_id").to_numpy()
    sets = [
        np.frombuffer(shingles, np.int64)
        for shingles in block_rows.field("shingles").to_pylist()
    ]
    block = TokenGroup.of(doc_ids, doc_ids.copy(), sets)
    links = list(block.links_to(block, rule.percent, every_link))
    for connected_to_leader in (True, False):
        member_indices = 1 + np.flatnonzero(
            (block.classes[1:] == block.classes[0]) == connected_to_leader
        )
        if len(member_indices):
            group = TokenGroup.of(
                doc_ids[member_indices],
                block.classes[member_indices],
                [sets[i] for i in member_indices],
            )
            group_id = set_ids[member_indices[0]]
            yield group_id, (
                set_ids[0] if connected_to_leader else ~group_id
            ), group.to_row(), links
            links = []


def _find_cross_family_links(
    groups: DataFrame, rule: SimilarityRule, every_link: bool
) -> DataFrame:
    """Return the links between groups of different families."""
    with_group = skew_join_lookup(
        _find_candidate_group_pairs(groups, rule),
        groups.select("group_id", "group"),
        ["group_id"],
    )
    with_both_groups = skew_join_lookup(
        with_group,
        groups.selectExpr("group_id AS other_id", "`group` AS other"),
        ["other_id"],
    )
    verify_pairs = partial(_verify_candidate_pairs, rule, every_link)
    return with_both_groups.select("group", "other").mapInArrow(
        verify_pairs, to_spark_type(LINK_SCHEMA)
    )


def _find_candidate_group_pairs(groups: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the distinct group pairs that the token-group matrix cannot prune.

    The right side of the join represents the smaller set of a link, so it requires non-negative headroom, and it is
    aggregated by family. This avoids pairwise comparisons among the many groups of a large cluster, and among the
    groups of its members that fall just below the threshold.
    """
    cells = _build_token_group_matrix(groups, rule)
    smaller_side = cells.filter("headroom >= 0").groupBy(
        "token", col("family").alias("other_family")
    )
    family_bounds = smaller_side.agg(
        F.min("smallest").alias("other_smallest"),
        F.max("largest_partner").alias("other_allows"),
    )
    candidates = (
        skew_join_lookup(cells, family_bounds, ["token"])
        .filter(
            "family != other_family AND smallest <= other_allows AND other_smallest <= largest_partner"
        )
        .select("group_id", "other_family")
        .distinct()
    )
    other_groups = groups.select(
        col("family").alias("other_family"), col("group_id").alias("other_id")
    )
    ordered_ids = least("group_id", "other_id").alias("group_id"), greatest(
        "group_id", "other_id"
    ).alias("other_id")
    return materialize(
        skew_join_lookup(candidates, other_groups, ["other_family"])
        .select(*ordered_ids)
        .distinct()
    )


def _build_token_group_matrix(groups: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the matrix's prefix cells, where a cross-family link can first be detected, with their bounds."""
    matrix = groups.select(explode("group.tokens").alias("token"), "group_id", "family")
    shared_tokens = (
        matrix.groupBy("token")
        .agg(
            count("*").alias("groups"),
            (F.min("family") != F.max("family")).alias("is_shared"),
        )
        .filter("is_shared")
    )
    rarest_first = sort_array(collect_list(struct("groups", "token")))["token"]
    shared_tokens_by_group = (
        skew_join_lookup(matrix, materialize(shared_tokens), ["token"])
        .groupBy("group_id")
        .agg(rarest_first.alias("shared"))
    )
    return materialize(
        groups.drop("links")
        .join(shared_tokens_by_group, "group_id")
        .mapInArrow(
            partial(_emit_prefix_cells, rule),
            ", ".join(f"{name} bigint" for name in CELL_COLUMNS),
        )
    )


def _emit_prefix_cells(
    rule: SimilarityRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_cells(
        group_id: pa.Scalar,
        family: pa.Scalar,
        group: pa.Scalar,
        shared_tokens: pa.Scalar,
    ) -> Entries:
        tokens, *bounds = TokenGroup.from_row(group).prefix(
            shared_tokens.values.to_numpy(), rule.percent
        )
        return (
            tokens,
            *bounds,
            np.full(len(tokens), group_id.as_py()),
            np.full(len(tokens), family.as_py()),
        )

    for chunk in coalesce_entries(
        build_cells(*row) for batch in batches for row in zip(*batch.columns)
    ):
        yield pa.record_batch(chunk, names=CELL_COLUMNS)


def _verify_candidate_pairs(
    rule: SimilarityRule, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pairs = (
        map(TokenGroup.from_row, pair)
        for batch in batches
        for pair in zip(*batch.columns)
    )
    links = (
        link
        for group, other in pairs
        for link in group.links_to(other, rule.percent, every_link)
    )
    return to_record_batches(links, LINK_SCHEMA, LINKS_PER_BATCH)
