"""Align two tokenizations, A and B, of the same texts by merging overlapping byte ranges.

The texts in a batch are concatenated. Every text boundary is a token boundary in both
tokenizations, so a single sweep aligns the whole batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class TokenSpans(NamedTuple):
    """Token ``i`` spans ``offsets[i]:offsets[i + 1]``; text ``t`` starts at token ``firsts[t]``."""

    ids: np.ndarray
    offsets: np.ndarray
    firsts: np.ndarray


class Alignment(NamedTuple):
    """Two tokenizations, their minimal groups covering the same bytes, and their overlapping pairs.

    ``a_ends`` and ``b_ends`` hold the cumulative token count at the end of each group.
    ``overlap_a`` and ``overlap_b`` hold the token indices of each overlapping pair, in text order.
    """

    a: TokenSpans
    b: TokenSpans
    a_ends: np.ndarray
    b_ends: np.ndarray
    overlap_a: np.ndarray
    overlap_b: np.ndarray

    @property
    def first_groups(self) -> np.ndarray:
        """The index of each text's first group, followed by the total number of groups."""
        return np.searchsorted(self.a_ends, self.a.firsts, "right")

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the overlapping tokens that end at the same byte offset."""
        has_same_end = (
            self.a.offsets[1:][self.overlap_a] == self.b.offsets[1:][self.overlap_b]
        )
        pair_indices = np.flatnonzero(has_same_end)
        return self.overlap_a[pair_indices], self.overlap_b[pair_indices]

    def overlap_bytes(self) -> np.ndarray:
        a, b = self.a.offsets, self.b.offsets
        ends = np.minimum(a[self.overlap_a + 1], b[self.overlap_b + 1])
        return ends - np.maximum(a[self.overlap_a], b[self.overlap_b])


def coalesce(a: TokenSpans, b: TokenSpans) -> Alignment:
    """Merge overlapping token spans into aligned groups.

    Tokens are sorted by start offset. A new group begins when a token starts at or after the
    maximum end offset of the preceding tokens.
    """
    starts = np.concatenate([a.offsets[:-1], b.offsets[:-1]])
    ends = np.concatenate([a.offsets[1:], b.offsets[1:]])
    is_b = np.repeat([False, True], [len(a.ids), len(b.ids)])
    order = np.lexsort((is_b, starts))
    running_max_end = np.maximum.accumulate(ends[order])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = starts[order[1:]] >= running_max_end[:-1]

    b_seen = np.cumsum(order >= len(a.ids))
    a_seen = np.arange(1, len(order) + 1) - b_seen
    # Every token after the first in a group starts inside the other tokenization's latest token.
    # This enumerates each overlap once, so a group of m and n tokens yields m + n - 1 pairs.
    group_ends = np.flatnonzero(np.roll(is_group_start, -1))
    overlaps = np.flatnonzero(~is_group_start)
    return Alignment(
        a,
        b,
        a_seen[group_ends],
        b_seen[group_ends],
        a_seen[overlaps] - 1,
        b_seen[overlaps] - 1,
    )
