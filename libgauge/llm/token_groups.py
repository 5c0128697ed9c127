"""One row of the token-group matrix: a bounded group of shingle sets, stored as their union."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from libgauge.llm.arrays import Ragged, find_sorted, sizes_to_offsets, find_runs


class Prefix(NamedTuple):
    """Prefix-filter tokens, each with size bounds over the members whose prefix contains it.

    `smallest` is the minimum member size, `largest_partner` is the maximum size of a matching set, and `headroom` is
    the maximum amount by which a matching set's size can exceed its member's.
    """

    token: np.ndarray
    smallest: np.ndarray
    largest_partner: np.ndarray
    headroom: np.ndarray


@dataclass(frozen=True)
class TokenGroup:
    """A group of document token sets, dictionary-encoded as indices into their sorted union, `tokens`.

    Members with the same value in `classes` are already known to be in the same connected component.
    """

    doc_ids: np.ndarray
    classes: np.ndarray
    tokens: np.ndarray
    members: Ragged

    @classmethod
    def of(
        cls, doc_ids: np.ndarray, classes: np.ndarray, sets: Sequence[np.ndarray]
    ) -> "TokenGroup":
        tokens, positions = np.unique(np.concatenate(sets), return_inverse=True)
        return cls(
            doc_ids,
            classes,
            tokens,
            Ragged(positions.astype(np.int32), sizes_to_offsets(list(map(len, sets)))),
        )

    @classmethod
    def from_row(cls, row: Mapping) -> "TokenGroup":
        doc_ids, classes, sizes, tokens, positions = (
            field.values.to_numpy() for field in row.values()
        )
        return cls(
            doc_ids, classes.copy(), tokens, Ragged(positions, sizes_to_offsets(sizes))
        )

    def to_row(self) -> tuple[np.ndarray, ...]:
        return (
            self.doc_ids,
            self.classes,
            self.members.sizes,
            self.tokens,
            self.members.values,
        )

    def qualifying(
        self, other: "TokenGroup", threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate members that overlap the other group's union enough to match one of its sets.

        Overlap with the union is an upper bound on overlap with any set in it. Return the candidate indices and an
        indicator matrix with one row per candidate and one column per token common to both unions.
        """
        _, is_common = find_sorted(other.tokens, self.tokens)
        columns = Ragged(
            np.where(is_common, np.cumsum(is_common), 0).take(self.members.values),
            self.members.offsets,
        )
        max_overlap = np.add.reduceat(
            columns.values > 0, columns.offsets[:-1], dtype=np.int64
        )
        sizes = columns.sizes
        min_union = sizes + np.maximum(other.members.sizes.min() - max_overlap, 0)
        candidates = np.flatnonzero(100 * max_overlap >= threshold_pct * min_union)
        indicators = np.zeros((len(candidates), 1 + np.count_nonzero(is_common)))
        indicators[
            np.repeat(np.arange(len(candidates)), sizes[candidates]),
            columns.take(candidates).values,
        ] = 1
        return candidates, indicators[:, 1:]

    def links_to(
        self, other: "TokenGroup", threshold_pct: int, all_links: bool
    ) -> Iterator[tuple[int, int, float]]:
        """Yield `(low id, high id, Jaccard similarity)` links to `other`, which may be this group.

        The other group's sets are only scanned if this group has a candidate. Links within a component are skipped.
        Unless `all_links` is set, each link merges two components by updating `classes` in place.
        """
        queries, query_matrix = self.qualifying(other, threshold_pct)
        if not len(queries):
            return
        candidates, candidate_matrix = (
            (queries, query_matrix)
            if other is self
            else other.qualifying(self, threshold_pct)
        )
        overlap = query_matrix @ candidate_matrix.T
        union = (
            self.members.sizes[queries, None]
            + other.members.sizes[candidates]
            - overlap
        )
        is_similar = 100 * overlap >= threshold_pct * union

        for row in np.flatnonzero(is_similar.any(axis=1)):
            doc_id = self.doc_ids[queries[row]]
            query_class = self.classes[queries[row]]
            for column in np.flatnonzero(
                is_similar[row] & (other.classes[candidates] != query_class)
            ):
                if (
                    candidate_class := other.classes[candidates[column]]
                ) == query_class:
                    continue
                yield *sorted((doc_id, other.doc_ids[candidates[column]])), overlap[
                    row, column
                ] / union[row, column]
                if not all_links:
                    self.classes[self.classes == candidate_class] = query_class
                    other.classes[other.classes == candidate_class] = query_class

    def prefix(self, shared_tokens: np.ndarray, threshold_pct: int) -> Prefix:
        """Return the prefix tokens: those that can be a member's first match with a similar set in another group.

        `shared_tokens` lists the tokens that also occur in other groups, in a globally consistent order. Overlap is
        limited to the member's tokens from the first match onward, which bounds the size of the matching set (Xiao
        et al., 2008).
        """
        token_ranks = np.full(len(self.tokens), -1)
        token_ranks[np.searchsorted(self.tokens, shared_tokens)] = np.arange(
            len(shared_tokens)
        )
        ranks = token_ranks[self.members.values]
        ranks = Ragged(ranks, self.members.offsets).without(ranks < 0).distinct()
        sizes = np.repeat(self.members.sizes, ranks.sizes)
        remaining = np.repeat(ranks.offsets[1:], ranks.sizes) - np.arange(len(sizes))
        in_prefix = 100 * remaining >= threshold_pct * sizes
        sizes, max_match_sizes = (
            sizes[in_prefix],
            ((100 + threshold_pct) * remaining // threshold_pct - sizes)[in_prefix],
        )

        order = np.argsort(ranks.values[in_prefix])
        prefix_ranks = ranks.values[in_prefix][order]
        starts, _ = find_runs(prefix_ranks)
        return Prefix(
            shared_tokens[prefix_ranks[starts]],
            np.minimum.reduceat(sizes[order], starts),
            np.maximum.reduceat(max_match_sizes[order], starts),
            np.maximum.reduceat((max_match_sizes - sizes)[order], starts),
        )
