"""Sentence splitting and word tokenisation, with normalisation of simple word obfuscation."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm import arrays
from rollbook.llm.words import NON_SPACE, Words, split_long_words, split_words

MAX_SENTENCE_WORDS = 32
MAX_WORD_BYTES = 64


@dataclass(frozen=True)
class Sentences:
    """The distinct ``words`` of each sentence and the index of its source ``text``."""

    words: Words
    text: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts at line breaks, after words ending in ``.``, ``!`` or ``?``, and at ``MAX_SENTENCE_WORDS`` words.

    Words are split on whitespace, stripped of non-letters and lowercased, so ``W.o-r*d`` becomes ``word``. So does
    ``w o r d``: three or more consecutive single letters are joined. Words are split after ``MAX_WORD_BYTES`` bytes.
    """
    tokens = split_words(pc.replace_substring(texts, "\n", " . "), NON_SPACE)
    normalised_vocab = pc.utf8_lower(
        pc.replace_substring_regex(tokens.vocabulary, r"\PL+", "")
    )
    ends_sentence = pc.match_substring_regex(tokens.vocabulary, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )
    lengths = pc.utf8_length(normalised_vocab).to_numpy()[tokens.ids]
    nonempty_indices = np.flatnonzero(lengths)
    text_indices = tokens.owners[nonempty_indices]
    sentence_ids = (
        arrays.sizes_to_offsets(ends_sentence[tokens.ids])[nonempty_indices]
        + text_indices
    )

    is_single_letter = lengths[nonempty_indices] == 1
    continues_run = (
        is_single_letter
        & np.roll(is_single_letter, 1)
        & ~arrays.run_start_mask(text_indices)
    )
    word_starts = np.flatnonzero(
        ~(continues_run & (np.roll(continues_run, 1) | np.roll(continues_run, -1)))
    )
    data, offsets = arrays.to_byte_buffer(
        normalised_vocab.take(tokens.ids[nonempty_indices])
    )
    offsets, source_indices = split_long_words(
        data, np.append(offsets[word_starts], len(data)), MAX_WORD_BYTES
    )
    words = arrays.to_string_array(data, offsets).dictionary_encode()
    word_starts = word_starts[source_indices]

    positions = np.arange(len(word_starts))
    starts_sentence = (
        positions
        - np.maximum.accumulate(
            positions * arrays.run_start_mask(sentence_ids[word_starts])
        )
    ) % MAX_SENTENCE_WORDS == 0
    sentence_indices, word_ids = arrays.distinct_pairs(
        np.cumsum(starts_sentence) - 1, words.indices.to_numpy()
    )
    return Sentences(
        Words(
            words.dictionary,
            word_ids,
            arrays.sizes_to_offsets(np.bincount(sentence_indices)),
        ),
        text_indices[word_starts][starts_sentence],
    )
