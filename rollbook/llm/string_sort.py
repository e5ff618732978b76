"""Multikey quicksort of byte strings (Bentley and Sedgewick, 1997), vectorised across all unsorted partitions."""

import numpy as np
import pyarrow as pa

from rollbook.llm.arrays import to_byte_buffer, sizes_to_offsets, owners, concat_ranges

# A sort key packs up to this many bytes followed by the byte count, so a prefix sorts before longer strings.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * count) for count in range(_KEY_BYTES + 1)], np.uint64
)


class SortedStrings:
    """The sort ``order`` of a string array, with the common prefix length in bytes of adjacent pairs in ``shared``."""

    def __init__(self, strings: pa.Array) -> None:
        data, offsets = to_byte_buffer(strings)
        self._eight_bytes_at = np.ndarray(
            len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=1
        )
        self._starts = offsets[:-1]
        self.sizes = np.diff(offsets)
        self.order = self._sort()
        self.shared = self._common_prefixes(self.order[:-1], self.order[1:])
        self._places = np.argsort(self.order)

    def prefix_classes(
        self, indices: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group the strings at ``indices`` by their first ``length`` bytes.

        Return each string's class ID and whether that class is the first or last in the overall sort order.
        """
        class_by_rank = sizes_to_offsets(self.shared < length)
        classes = class_by_rank[self._places[indices]]
        return classes, (classes == 0) | (classes == class_by_rank[-1])

    def _keys(self, indices: np.ndarray, depths: np.ndarray) -> np.ndarray:
        counts = np.minimum(self.sizes[indices] - depths, _KEY_BYTES)
        return self._eight_bytes_at[self._starts[indices] + depths] & _KEY_MASKS[
            counts
        ] | counts.astype(np.uint64)

    def _sort(self) -> np.ndarray:
        order = np.arange(len(self.sizes))
        rng = np.random.default_rng(0)
        starts = np.array([0])
        sizes = np.array([len(order)])
        depths = np.array([0])
        while sizes.any():
            positions = concat_ranges(starts, sizes)
            partition_ids = owners(sizes)
            keys = self._keys(order[positions], depths[partition_ids])
            pivots = keys[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)]
            buckets = (
                3 * partition_ids
                + (keys >= pivots[partition_ids])
                + (keys > pivots[partition_ids])
            )
            order[positions] = order[positions[np.argsort(buckets, kind="stable")]]

            # The partition equal to the pivot advances to the next key, unless its strings are exhausted.
            sizes = np.bincount(buckets, minlength=3 * len(sizes)).reshape(-1, 3)
            starts = starts[:, None] + np.cumsum(sizes, axis=1) - sizes
            depths = depths[:, None] + [0, _KEY_BYTES, 0]
            needs_sort = sizes > 1
            needs_sort[:, 1] &= (pivots & 0xFF) == _KEY_BYTES
            starts = starts[needs_sort]
            sizes = sizes[needs_sort]
            depths = depths[needs_sort]
        return order

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_sizes = np.minimum(self.sizes[left], self.sizes[right])
        lcp = np.zeros_like(min_sizes)
        active = np.flatnonzero(min_sizes)
        while len(active):
            diff_bits = self._keys(left[active], lcp[active]) ^ self._keys(
                right[active], lcp[active]
            )
            equal_bytes = ((diff_bits[:, None] & _KEY_MASKS[1:]) == 0).sum(axis=1)
            lcp[active] += equal_bytes
            active = active[
                (equal_bytes == _KEY_BYTES) & (lcp[active] < min_sizes[active])
            ]
        return np.minimum(lcp, min_sizes)
