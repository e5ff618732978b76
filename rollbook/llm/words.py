"""Split a batch of texts into words without creating a Python object per word."""

from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import to_string_array, to_byte_buffer, owners, concat_ranges

# Sets of UTF-8 bytes allowed in a word.
_NON_ASCII = bytes(range(0x80, 0x100))
NON_SPACE = bytes(byte for byte in range(0x100) if byte not in b" \t\n\v\f\r")
ALPHANUMERIC = (ascii_letters + digits).encode() + _NON_ASCII
_ALPHABETIC = ascii_letters.encode() + _NON_ASCII


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts: a ragged array of ``ids`` that index into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a ragged array of strings."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return owners(self.sizes)


def split_words(
    texts: pa.Array, alphabet: bytes, max_bytes: int | None = None
) -> Words:
    """Split texts into runs of bytes from ``alphabet``, lowercasing ASCII letters. See :func:`split_long_words`."""
    data, offsets = to_byte_buffer(pc.ascii_lower(texts))
    in_word = np.frombuffer(
        data.tobytes().translate(bytes(byte in alphabet for byte in range(0x100))), bool
    )
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]

    positions = np.flatnonzero(in_word)
    data = data[positions]
    word_offsets = np.append(np.flatnonzero(is_start[positions]), len(positions))
    if max_bytes:
        word_offsets = split_long_words(data, word_offsets, max_bytes)[0]
    return Words.of(
        to_string_array(data, word_offsets),
        np.searchsorted(positions[word_offsets[:-1]], offsets),
    )


def split_letter_words(texts: pa.Array, max_bytes: int) -> Words:
    """Split texts into lowercased runs of Unicode letters and combining marks. See :func:`split_long_words`."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM]+", " "
    )
    return split_words(normalised, _ALPHABETIC, max_bytes)


def split_long_words(
    data: np.ndarray, offsets: np.ndarray, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split words at character boundaries, roughly every ``max_bytes`` bytes.

    Return the offsets of the pieces and the index of each piece's source word.
    """
    counts = -(-np.diff(offsets) // max_bytes)
    word_indices = owners(counts)
    starts = offsets[word_indices] + max_bytes * concat_ranges(
        np.zeros_like(counts), counts
    )
    while len(within_character := np.flatnonzero(data[starts] & 0xC0 == 0x80)):
        starts[within_character] -= 1
    return np.append(starts, len(data)), word_indices


def get_vocabulary_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()
