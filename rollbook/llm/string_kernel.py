"""A subsequence string kernel (Lodhi et al., 2002) and a support vector machine on its Nystroem features.

Two words are similar if they share three-character subsequences, contiguous or not. Each skipped character multiplies
the weight by ``DECAY``, so a word with an inserted or deleted letter stays close to the original. The kernel is
normalised and raised to the power ``DEGREE`` to suppress chance similarity between unrelated words.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm import arrays

DECAY = 0.7
MAX_SKIPS = 2
DEGREE = 3
_CHUNK_BYTES = 1 << 14


class LandmarkKernel:
    """Evaluates the kernel between arbitrary words and a fixed list of ``landmarks``."""

    def __init__(self, landmarks: pa.Array) -> None:
        self.landmarks = landmarks
        landmark_indices, subsequences, weights = _subsequences(landmarks)
        sort_order = np.argsort(subsequences)
        self._subsequences, counts = np.unique(subsequences, return_counts=True)
        self._offsets = arrays.sizes_to_offsets(counts)
        self._owners = landmark_indices[sort_order]
        self._weights = weights[sort_order]

    def rows(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word, one column per landmark and values from 0 to 1."""
        word_indices, subsequences, weights = _subsequences(words)
        indexer = pd.Index(self._subsequences).get_indexer(subsequences)
        matched = np.flatnonzero(indexer >= 0)
        match_counts = np.diff(self._offsets)[indexer[matched]]
        word_entries = np.repeat(matched, match_counts)
        landmark_entries = arrays.concat_ranges(
            self._offsets[indexer[matched]], match_counts
        )
        shape = len(words), len(self.landmarks)
        flat_indices = (
            word_indices[word_entries] * shape[1] + self._owners[landmark_entries]
        )
        cosines = np.bincount(
            flat_indices,
            weights[word_entries] * self._weights[landmark_entries],
            shape[0] * shape[1],
        ).astype(np.float32)
        return np.prod([cosines] * DEGREE, axis=0).reshape(shape)

    def weighted_sums(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute ``rows(words) @ weights`` in chunks, without materialising the full kernel matrix."""
        chunks = arrays.bounded_slices(arrays.to_byte_buffer(words)[1], _CHUNK_BYTES)
        return np.concatenate(
            [
                np.zeros(0),
                *(
                    np.einsum("ij,j", self.rows(words[chunk]), weights)
                    for chunk in chunks
                ),
            ]
        )

    def fit_svm(
        self, kernel_rows: np.ndarray, is_positive: np.ndarray, cost: float
    ) -> tuple[np.ndarray, float]:
        """Fit an SVM with squared hinge loss on the examples' kernel rows and return the landmark weights and bias.

        The Nystroem map transforms the rows into features whose inner products approximate the kernel (Williams and
        Seeger, 2001). A linear SVM is fitted to those features with Newton's method (Keerthi and DeCoste, 2005).
        """
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.rows(self.landmarks).astype(float)
        )
        nystroem_map = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )
        features = np.column_stack(
            (kernel_rows @ nystroem_map, np.ones(len(kernel_rows)))
        )
        features[~is_positive] *= -1

        def objective(weights: np.ndarray) -> float:
            return (
                weights @ weights
                + cost * np.square(np.maximum(1 - features @ weights, 0)).sum()
            )

        weights = np.zeros(features.shape[1])
        for _ in range(50):
            active_set = features[features @ weights < 1]
            step = (
                np.linalg.solve(
                    np.eye(len(weights)) / cost + active_set.T @ active_set,
                    active_set.sum(axis=0),
                )
                - weights
            )
            while objective(weights + step) > objective(weights):
                step /= 2
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return nystroem_map @ weights[:-1], weights[-1]


def _subsequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word index, code and L2-normalised weight of each distinct subsequence of each space-padded word."""
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    code_points, lengths = arrays.to_code_points(
        pc.binary_join_element_wise(space, words, space, empty)
    )
    word_indices = arrays.owners(lengths)

    codes, tags = [], []
    for skips in range(MAX_SKIPS + 1):
        last = 2 + skips
        starts = np.flatnonzero(word_indices[:-last] == word_indices[last:])
        for middle in range(1, last):
            codes.append(
                code_points[starts] << 42
                | code_points[starts + middle] << 21
                | code_points[starts + last]
            )
            tags.append(word_indices[starts] << 36 | skips)
    code_indices, unique_codes = pd.factorize(np.concatenate(codes))
    packed_keys = np.sort(np.concatenate(tags) | code_indices << 4)

    is_first = arrays.run_start_mask(packed_keys >> 4)
    weights = np.bincount(
        np.cumsum(is_first) - 1, (DECAY ** np.arange(MAX_SKIPS + 1))[packed_keys & 0xF]
    )
    word_indices = packed_keys[is_first] >> 36
    code_indices = packed_keys[is_first] >> 4 & 0xFFFFFFFF
    return (
        word_indices,
        unique_codes[code_indices],
        weights / np.sqrt(np.bincount(word_indices, weights * weights))[word_indices],
    )
