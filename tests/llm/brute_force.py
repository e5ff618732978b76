"""Brute-force reference implementations for inputs that fit in memory."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import combinations, groupby


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def alphanumeric_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def spaced_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)))


def word_shingles(words: Sequence, length: int) -> set:
    """Return the set of ``length``-word shingles. A shorter, non-empty input is a single shingle."""
    return (
        {
            words[start : start + length]
            for start in range(max(1, len(words) - length + 1))
        }
        if words
        else set()
    )


def find_consecutive_spans(positions: Iterable[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into half-open spans."""
    groups = (
        list(group)
        for _, group in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(group[0][1], group[-1][1] + 1) for group in groups]


def overlap(
    texts: Sequence[str | None], items: Sequence[tuple], window: int
) -> list[tuple]:
    """Return each text's word count, contaminated spans and matching benchmark item ids."""
    item_ids_by_shingle = defaultdict(set)
    for item_id, text in items:
        for words in word_shingles(alphanumeric_words(text), window):
            item_ids_by_shingle[words].add("" if item_id is None else str(item_id))
    lengths = set(map(len, item_ids_by_shingle))
    results = []
    for words in map(alphanumeric_words, texts):
        matched_positions, matched_item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_shingle.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results.append(
            (
                len(words),
                find_consecutive_spans(matched_positions),
                sorted(matched_item_ids),
            )
        )
    return results


def remove_repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[tuple[list, bytes]]:
    """Return each text's repeated byte spans and the bytes left after removing them."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + window]
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    results = []
    for data in encoded_texts:
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                repeat_mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(data, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return results


def find_repeated_word_positions(
    texts: Sequence[str | None], window: int
) -> list[set[int]]:
    """Return, for each text, the word positions covered by a repeated n-gram of ``window`` words."""
    ngrams_per_text = [
        [words[start : start + window] for start in range(len(words) - window + 1)]
        for words in map(spaced_words, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    return [
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        for ngrams in ngrams_per_text
    ]


def near_copy_classes(
    docs: Sequence[tuple[int, str | None]], threshold: str, shingle_length: int = 5
) -> dict[int, tuple]:
    """Map each id to its shingle count and the smallest id in its connected component of near-duplicates."""
    shingles = {
        doc_id: word_shingles(spaced_words(text), shingle_length)
        for doc_id, text in docs
    }
    min_jaccard = Fraction(threshold)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        num_shared = len(shingles[left_id] & shingles[right_id])
        if (
            num_shared
            and Fraction(
                num_shared,
                len(shingles[left_id]) + len(shingles[right_id]) - num_shared,
            )
            >= min_jaccard
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    }
