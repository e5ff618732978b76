"""Count the tokens of a unigram tokenizer (Kudo, 2018) without materialising them.

A text is tokenized into the sequence of pieces with the highest total score. The best segmentation of a prefix does
not depend on what follows it, so each task builds a trie of its distinct pre-tokens, runs one Viterbi forward step
per node in level order, and reads each pre-token's count from its terminal node.
"""

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rollbook.llm import arrays
from rollbook.llm.columns import apply_text_udf
from rollbook.llm.words import Words

TRIE_BYTES = 4 << 20
# SentencePiece's space marker, and its penalty for an unknown character relative to the lowest piece score.
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
# The smallest code points that take one, two, three and four bytes in UTF-8.
_UTF8_STEPS = (0, 0x80, 0x800, 0x10000)
_NODES_PER_BATCH = 1 << 14


def get_piece_scores(model: bytes) -> dict[str, float]:
    """Return the log probability of each non-special piece in a SentencePiece model, with space markers decoded.

    Unigram models store these directly. BPE models store only integer merge ranks, which follow piece frequency, so
    probabilities are estimated with Zipf's law. Token counts are then those of a unigram tokenizer with the same
    vocabulary, and only approximate the true BPE counts.
    """
    processor = SentencePieceProcessor(model_proto=model)
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    scores = {
        processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): processor.get_score(
            piece_id
        )
        for piece_id in range(processor.get_piece_size())
        if not any(check(piece_id) for check in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {piece: -math.log(rank * harmonic) for rank, piece in enumerate(scores, 1)}


def count_tokens(
    docs: DataFrame,
    scores: Mapping[str, float],
    text_column: str = "text",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, the length of each full text's best segmentation into the pieces in ``scores``.

    As in SentencePiece, a space is prepended to the text and unknown characters fall back to one token per UTF-8 byte.
    No normalisation is applied and no special tokens are added. Null and empty texts have 0 tokens. Ties go to the
    segmentation with the longer last piece. ``trie_bytes`` limits the text batched per trie and does not affect counts.
    """
    return docs.withColumn(
        "n_tokens",
        apply_text_udf(
            UnigramCounter(scores).count_texts, text_column, "bigint", trie_bytes
        ),
    )


class PrefixTrie:
    """A trie with one node per distinct prefix, numbered in level order. Node 0 is the root (the empty prefix).

    ``characters`` holds the sorted, concatenated strings. Each node has a ``depth`` and the ``position`` of one
    occurrence of its last character in that array. ``terminals`` holds the terminal node of each input string.
    """

    def __init__(self, strings: pa.Array) -> None:
        order = pc.sort_indices(strings).to_numpy()
        self.characters, sizes = arrays.to_code_points(strings.take(order))
        offsets = arrays.sizes_to_offsets(sizes)
        string_ids = arrays.owners(sizes)
        positions = np.arange(len(self.characters))
        depths = positions - offsets[string_ids] + 1

        # Each string reuses the previous string's path up to the first mismatch, then adds new nodes.
        prev_size = np.append(0, sizes)[string_ids]
        differs = (depths > prev_size) | (
            self.characters != self.characters[positions - prev_size]
        )
        is_new = (
            np.maximum.accumulate(np.where(differs, positions, -1))
            >= offsets[string_ids]
        )
        by_level = np.sort(depths << 32 | positions) & 0xFFFFFFFF
        self._node_at = np.empty_like(positions)
        self._node_at[by_level] = np.cumsum(is_new[by_level])

        self.position = np.append(-1, by_level[is_new[by_level]])
        self.depth = np.append(0, depths[self.position[1:]])
        self.terminals = self._node_at[offsets[1:] - 1][np.argsort(order)]

    def __len__(self) -> int:
        return len(self.position)

    def ancestors(self, nodes: np.ndarray, steps: int) -> np.ndarray:
        """Return the ancestor ``steps`` levels above each node."""
        return np.where(
            self.depth[nodes] > steps, self._node_at[self.position[nodes] - steps], 0
        )


class UnigramCounter:
    """A token counter that stores its vocabulary as a state machine over reversed pieces."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        suffixes = sorted(
            {piece[start:] for piece in scores for start in range(len(piece))}
        )
        states = {suffix: state for state, suffix in enumerate(["", *suffixes], -1)}
        self._steps = pd.Index(
            [states[suffix[1:]] << 21 | ord(suffix[0]) for suffix in suffixes], np.int64
        )
        self._scores = np.array([scores.get(suffix, -math.inf) for suffix in suffixes])
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._longest = max(map(len, scores), default=1)
        self._is_spanned = np.zeros(1 << 16, bool)
        self._is_spanned[
            [
                left << 8 | right
                for piece in scores
                for left, right in pairwise(piece.encode())
            ]
        ] = True

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        pre_tokens = self._pre_tokens(texts)
        trie = PrefixTrie(pre_tokens.vocabulary)
        counts = self._forward(trie)[trie.terminals]
        return pa.array(
            np.diff(arrays.sizes_to_offsets(counts[pre_tokens.ids])[pre_tokens.offsets])
        )

    def _pre_tokens(self, texts: pa.Array) -> Words:
        """Split texts at character boundaries that no piece can span, typically before a space or punctuation."""
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        data, offsets = arrays.to_byte_buffer(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_start = data & 0xC0 != 0x80
        is_start[1:] &= ~self._is_spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(is_start)
        return Words.of(
            arrays.to_string_array(data, np.append(starts, len(data))),
            np.searchsorted(starts, offsets),
        )

    def _forward(self, trie: PrefixTrie) -> np.ndarray:
        """Run the Viterbi forward pass and return the token count of the best segmentation of each node's prefix."""
        best = np.zeros(len(trie))
        counts = np.zeros(len(trie), np.int64)
        for batch_start in range(1, len(trie), _NODES_PER_BATCH):
            nodes = np.arange(
                batch_start, min(batch_start + _NODES_PER_BATCH, len(trie))
            )
            prev_nodes, scores, tokens = self._last_pieces(trie, nodes)
            for start, end in pairwise(
                [
                    *np.flatnonzero(arrays.run_start_mask(trie.depth[nodes])).tolist(),
                    len(nodes),
                ]
            ):
                best_idx = np.arange(start, end), (
                    best[prev_nodes[start:end]] + scores[start:end]
                ).argmax(axis=1)
                level = slice(batch_start + start, batch_start + end)
                prev_node = prev_nodes[best_idx]
                best[level], counts[level] = (
                    best[prev_node] + scores[best_idx],
                    counts[prev_node] + tokens[best_idx],
                )
        return counts

    def _last_pieces(
        self, trie: PrefixTrie, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predecessor, score and token count of each node's candidate last pieces, longest first."""
        shape = (len(nodes), self._longest)
        positions = trie.position[nodes]
        prev_nodes = np.zeros(shape, np.int64)
        scores = np.full(shape, -math.inf)
        tokens = np.ones(shape, np.int8)
        prev_nodes[:, -1], scores[:, -1] = trie.ancestors(nodes, 1), self._unknown_score
        tokens[:, -1] = np.searchsorted(
            _UTF8_STEPS, trie.characters[positions], "right"
        )

        rows = np.arange(len(nodes))
        states = np.full(len(nodes), -1)
        for length in range(1, self._longest + 1):
            states = self._steps.get_indexer(
                states << 21 | trie.characters[positions[rows] - length + 1]
            )
            is_active = (states >= 0) & (trie.depth[nodes[rows]] >= length)
            rows, states = rows[is_active], states[is_active]
            is_piece = self._scores[states] > -math.inf
            match_idx = rows[is_piece], -length
            prev_nodes[match_idx] = trie.ancestors(nodes[rows[is_piece]], length)
            scores[match_idx], tokens[match_idx] = self._scores[states[is_piece]], 1
        return prev_nodes, scores, tokens
