"""Select representative suffixes for all windows of a text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The **prefix** of a suffix is its first few bytes. A window's **anchor** is the position within it with the minimum
prefix hash. This depends only on the window's bytes, so identical windows have their anchors at the same offset.
Adjacent windows usually share an anchor: 400-byte windows produce one about every 170 bytes.
"""

from dataclasses import dataclass

import numpy as np

from rollbook.llm.arrays import run_start_mask

_WINDOWS_PER_BATCH = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=32, dtype=np.uint64
) | np.uint64(1)


@dataclass(frozen=True)
class Anchors:
    """Each anchor's ``text`` index, ``position``, prefix hash (``lead``) and the span covered by its windows."""

    text: np.ndarray
    position: np.ndarray
    lead: np.ndarray
    start: np.ndarray
    end: np.ndarray


def get_prefix_length(window_size: int) -> int:
    """Return the largest power of two up to ``window_size / 4``. Longer prefixes repeat less but need more anchors."""
    return 1 << max(window_size.bit_length() - 3, 0)


def find_anchors(data: np.ndarray, offsets: np.ndarray, window_size: int) -> Anchors:
    """Find the anchors of all windows contained in a single text. Positions are relative to the start of ``data``."""
    batches = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(data) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_prefixes(
            data[start : start + _WINDOWS_PER_BATCH + window_size - 1],
            get_prefix_length(window_size),
        )
        argmins = _sliding_argmin(
            hashes, window_size - get_prefix_length(window_size) + 1
        )
        run_starts = np.flatnonzero(run_start_mask(argmins))
        batches.append(
            np.stack(
                (
                    start + run_starts,
                    start + argmins[run_starts],
                    hashes[argmins[run_starts]].view(np.int64),
                )
            )
        )
    candidates = np.concatenate(batches, axis=1)
    first_window, position, prefix_hash = candidates[:, run_start_mask(candidates[1])]

    text_index = np.searchsorted(offsets, position, "right") - 1
    start = np.maximum(first_window, offsets[text_index])
    end = np.minimum(
        np.append(first_window, len(data))[1:] - 1 + window_size,
        offsets[text_index + 1],
    )
    is_valid = end - start >= window_size
    return Anchors(
        text_index[is_valid],
        position[is_valid],
        prefix_hash[is_valid],
        start[is_valid],
        end[is_valid],
    )


def _hash_prefixes(data: np.ndarray, length: int) -> np.ndarray:
    hashes = data.astype(np.uint64)
    for level in range(length.bit_length() - 1):
        hashes = hashes[: -(1 << level)] * _MULTIPLIERS[level] + hashes[1 << level :]
    return hashes * _MULTIPLIERS[-1]


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each sliding window of ``width`` hashes, comparing only the upper 32 bits."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)
