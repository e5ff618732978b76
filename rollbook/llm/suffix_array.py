"""Suffix array over one shard of documents, with batched pattern search.

Tokens are positive integers. Every sequence ends with the ``STOP`` sentinel, which matches nothing, not even itself.
"""

import numpy as np

from rollbook.llm.arrays import run_start_mask

STOP = 0
_COMPARISONS_PER_BATCH = 1 << 20


class SuffixArray:
    """A suffix array whose ``starts`` holds the position of every non-``STOP`` token, in sorted suffix order."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.starts = _sort_suffixes(tokens)

    def longest_matches(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each slice of ``patterns``, return the length and one shard position of its longest matching prefix."""
        if not len(self.starts):
            return np.zeros_like(starts), np.zeros_like(starts)
        insertion_point, lcp_before, lcp_after = self._bisect(
            patterns, starts, lengths, past_equals=False
        )
        nearest = np.clip(
            insertion_point - (lcp_before > lcp_after), 0, len(self.starts) - 1
        )
        return np.maximum(lcp_before, lcp_after), self.starts[nearest]

    def occurrences(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each slice of ``patterns``, return the suffix array index of its first match and the match count."""
        first = self._bisect(patterns, starts, lengths, past_equals=False)[0]
        return (
            first,
            self._bisect(patterns, starts, lengths, past_equals=True)[0] - first,
        )

    def _bisect(
        self,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equals: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pattern's insertion point and its common prefix lengths with the suffixes on either side."""
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.starts))
        lcp_before = np.zeros_like(starts)
        lcp_after = np.zeros_like(starts)
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            suffix = self.starts[middle]
            start = starts[active]
            length = lengths[active]
            lcp = self._shared(
                suffix,
                patterns,
                start,
                length,
                known=np.minimum(lcp_before[active], lcp_after[active]),
            )
            is_below = np.where(
                lcp == length,
                past_equals,
                self.tokens[suffix + lcp] < patterns[start + lcp],
            )
            go_right = active[is_below]
            go_left = active[~is_below]
            low[go_right], lcp_before[go_right] = middle[is_below] + 1, lcp[is_below]
            high[go_left], lcp_after[go_left] = middle[~is_below], lcp[~is_below]
        return low, lcp_before, lcp_after

    def _shared(
        self,
        suffixes: np.ndarray,
        patterns: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        known: np.ndarray,
    ) -> np.ndarray:
        """Return the common prefix length of each suffix and pattern, scanning from ``known`` in doubling strides."""
        lcp = known
        active = np.arange(len(known))
        stride = 1
        while len(active):
            offsets = lcp[active, None] + np.arange(stride)
            suffix_tokens = self.tokens.take(
                suffixes[active, None] + offsets, mode="clip"
            )
            pattern_tokens = patterns.take(starts[active, None] + offsets, mode="clip")
            matches = (suffix_tokens == pattern_tokens) & (
                offsets < lengths[active, None]
            )
            all_match = matches.all(axis=1)
            lcp[active] += np.where(all_match, stride, matches.argmin(axis=1))
            active = active[all_match]
            stride = min(2 * stride, 1 + _COMPARISONS_PER_BATCH // (1 + len(active)))
        return lcp


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only groups that are still tied (Larsson and Sadakane, 2007)."""
    positions = np.flatnonzero(tokens != STOP)
    by_token = np.sort(tokens[positions].astype(np.int64) << 32 | positions)
    order = by_token & 0xFFFFFFFF
    keys = by_token >> 32
    tied = np.arange(len(positions))
    # Each STOP has a unique rank below all tokens, so reaching one always breaks a tie.
    rank, depth = np.arange(len(tokens)), 1
    while len(tied):
        is_group_start = run_start_mask(keys)
        rank[order[tied]] = len(tokens) + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank[suffixes + depth]
        by_key = np.argsort(keys)
        order[tied], keys, depth = suffixes[by_key], keys[by_key], 2 * depth
    return order
