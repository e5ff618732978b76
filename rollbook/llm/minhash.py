"""Word shingling, MinHash signatures, and a sequential test for pruning candidate pairs.

The test is BayesLSH-Lite (Satuluri and Parthasarathy, VLDB 2012). It compares a pair's signatures one batch at a
time and prunes the pair as soon as its similarity is below the threshold with high probability. It never accepts a
pair: the remaining candidates are verified on their full shingle sets.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from rollbook.llm import arrays
from rollbook.llm.words import NON_SPACE, split_words

HASHES_PER_BATCH = 32
NUM_BATCHES = 8
MAX_BANDS = 40


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: Jaccard similarity of at least ``threshold`` on shingles of ``shingle_words`` words.

    ``miss_probability`` bounds both the probability that a pair exactly at the threshold shares no LSH band and the
    posterior probability that a pruned pair was a near-duplicate. Both fall quickly as similarity increases. There
    are no false positives.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_probability < 1
            and self.shingle_words > 0
        ):
            raise ValueError(f"out of range: {self}")

    def banding(self) -> tuple[int, int]:
        """Return (bands, hashes per band) for the longest bands that meet ``miss_probability`` within ``MAX_BANDS``."""
        for band_size in range(16, 0, -1):
            for num_bands in range(1, MAX_BANDS + 1):
                if (
                    1 - self.threshold**band_size
                ) ** num_bands <= self.miss_probability:
                    return num_bands, band_size
        raise ValueError(f"{MAX_BANDS} bands are too few for {self}")

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative number of matching hashes a pair needs after each batch to avoid pruning."""
        return [
            self._least_matches(HASHES_PER_BATCH * (batch + 1))
            for batch in range(NUM_BATCHES)
        ]

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as (numerator, denominator), so rounding cannot drop a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator().as_integer_ratio()

    def _least_matches(self, num_hashes: int) -> int:
        # With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its mass above the
        # threshold equals the CDF of Binomial(n + 1, threshold) at m.
        trials, tail_mass = num_hashes + 1, 0.0
        for matches in range(num_hashes):
            tail_mass += (
                math.comb(trials, matches)
                * self.threshold**matches
                * (1 - self.threshold) ** (trials - matches)
            )
            if tail_mass >= self.miss_probability / NUM_BATCHES:
                return matches
        return num_hashes


class Shingles:
    """Shingles of ``length`` words for a batch of texts. A shorter text has one shingle, or none if it has no words."""

    def __init__(self, texts: pa.Array, length: int) -> None:
        words = split_words(texts, NON_SPACE)
        padding = np.maximum(length - words.sizes, 0)
        self._length = length
        self._vocabulary = words.vocabulary.cast(pa.large_binary())
        self._tokens = np.insert(
            words.ids + 1, np.repeat(words.offsets[1:], padding), 0
        )
        self._counts = np.where(words.sizes > 0, words.sizes + padding - length + 1, 0)
        self._starts = arrays.concat_ranges(
            arrays.sizes_to_offsets(words.sizes + padding)[:-1], self._counts
        )

    def sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle ids and the count per text. Ids are collision-free."""
        codes = np.zeros(len(self._starts), np.int64)
        limit = 1
        base = len(self._vocabulary) + 1
        for offset in range(self._length):
            if limit * base >= 1 << 63:
                codes, limit = pd.factorize(codes)[0], len(codes)
            codes = codes * base + self._tokens[self._starts + offset]
            limit = limit * base
        text_indices, shingle_ids = arrays.distinct_pairs(
            arrays.owners(self._counts), pd.factorize(codes)[0]
        )
        return shingle_ids, np.bincount(text_indices, minlength=len(self._counts))

    def hashes(self, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a 64-bit hash of every shingle, including duplicates, and the shingle count per text."""
        vocabulary_hashes = (
            xxhash.xxh3_64_intdigest(word, seed)
            for word in self._vocabulary.to_pylist()
        )
        word_hashes = np.array([0, *vocabulary_hashes], np.uint64)[self._tokens]
        shingle_hashes = np.zeros(len(self._starts), np.uint64)
        for offset in range(self._length):
            shingle_hashes = pd.util.hash_array(
                shingle_hashes + word_hashes[self._starts + offset]
            )
        return shingle_hashes, self._counts

    def signatures(self, num_hashes: int, seed: int) -> np.ndarray:
        """Return each text's MinHash signature, using ``num_hashes`` random permutations."""
        shingle_hashes = self.hashes(seed)[0].astype(np.uint32)
        permuted = np.empty_like(shingle_hashes)
        non_empty = np.flatnonzero(self._counts)
        starts = arrays.sizes_to_offsets(self._counts)[non_empty]
        signatures = np.zeros((len(self._counts), num_hashes), np.uint32)
        for column, factor in enumerate(
            np.random.default_rng(seed).integers(
                1 << 32, size=num_hashes, dtype=np.uint32
            )
        ):
            signatures[non_empty, column] = np.minimum.reduceat(
                np.multiply(shingle_hashes, factor | 1, out=permuted), starts
            )
        return signatures


def sketch(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return each text's ``n_shingles`` and its LSH ``buckets``, one hash per signature band."""
    num_bands, band_size = similarity.banding()
    shingles = Shingles(texts, similarity.shingle_words)
    bands = shingles.signatures(num_bands * band_size, 2 * similarity.seed).reshape(
        -1, band_size
    )
    buckets = np.zeros(len(bands), np.uint64)
    for column in bands.T:
        buckets = pd.util.hash_array(buckets + column)
    bucket_lists = arrays.to_list_array(
        buckets.view(np.int64), np.arange(len(buckets)) // num_bands, len(texts)
    )
    return arrays.to_struct_array(n_shingles=shingles.sets()[1], buckets=bucket_lists)


class CandidateVerifier:
    """Verifies near-duplicate candidates within a batch of texts, using hashes independent of the LSH bands."""

    def __init__(self, similarity: SimilarityConfig, texts: pa.Array) -> None:
        shingles = Shingles(texts, similarity.shingle_words)
        signatures = shingles.signatures(
            NUM_BATCHES * HASHES_PER_BATCH, 2 * similarity.seed + 1
        )
        self._batches = list(
            zip(np.hsplit(signatures, NUM_BATCHES), similarity.least_matches())
        )
        self._numerator, self._denominator = similarity.ratio()
        self._members, self._sizes = shingles.sets()
        self._offsets = arrays.sizes_to_offsets(self._sizes)
        self._holder = np.full(len(self._members), -1, np.int32)

    def linked(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the sequential test and whose exact Jaccard similarity meets the threshold."""
        unpruned = self.survivors(text_index, candidates)
        if not len(unpruned):
            return unpruned
        sizes = self._sizes[unpruned]
        self._holder[
            self._members[self._offsets[text_index] : self._offsets[text_index + 1]]
        ] = text_index
        is_shared = (
            self._holder[
                self._members[arrays.concat_ranges(self._offsets[unpruned], sizes)]
            ]
            == text_index
        )
        intersection_sizes = np.add.reduceat(
            is_shared, arrays.sizes_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return unpruned[
            intersection_sizes * self._denominator
            >= (self._sizes[text_index] + sizes - intersection_sizes) * self._numerator
        ]

    def survivors(self, text_index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that the sequential test does not prune."""
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in self._batches:
            if not len(candidates):
                break
            matches += (batch[candidates] == batch[text_index]).sum(axis=1)
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates
