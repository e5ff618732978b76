"""Word-based language identification with character n-gram backoff (HeLI: Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language, with a fixed floor where it is
absent. An out-of-vocabulary word gets the mean score of its known n-grams, using the largest n with a match. The
predicted language is the one with the highest total score over the text's words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import arrays
from rollbook.llm.columns import CHUNK_BYTES, chunks, apply_text_udf, expand_struct
from rollbook.llm.words import split_letter_words, get_vocabulary_indices
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import stage, stage_with_count

UNDETERMINED = "und"
# Runs of letters longer than this many bytes are split into multiple words.
MAX_WORD_BYTES = 128
# Feature levels in backoff order: whole words, then n-grams from longest to shortest.
_WORD_LEVEL = 0
_FEATURE_LEVELS = (_WORD_LEVEL, 5, 4, 3, 2, 1)
_COUNTS_SCHEMA = "lang string, level int, feature string, count bigint"


@dataclass(frozen=True)
class _Level:
    """Maps each feature of one backoff level to (language, gain) entries. Gain is log frequency above the floor."""

    features: pa.Array
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table, languages: pa.Array) -> "_Level":
        entries = entries.sort_by("feature")
        encoded = (
            entries["feature"]
            .combine_chunks()
            .cast(pa.large_string())
            .dictionary_encode()
        )
        offsets = arrays.sizes_to_offsets(np.bincount(encoded.indices.to_numpy()))
        return cls(
            encoded.dictionary,
            offsets,
            get_vocabulary_indices(languages, entries["lang"]),
            entries["gain"].to_numpy(),
        )

    def add_means(
        self, scores: np.ndarray, word_indices: np.ndarray, features: pa.Array
    ) -> np.ndarray:
        """Add each word's mean gain over its known features to ``scores`` in place. Return a mask of updated rows."""
        feature_ids = get_vocabulary_indices(self.features, features)
        word_indices = word_indices[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        known_counts = np.bincount(word_indices, minlength=len(scores))
        sizes = np.diff(self.offsets)[feature_ids]
        word_indices = np.repeat(word_indices, sizes)
        entries = arrays.concat_ranges(self.offsets[feature_ids], sizes)
        flat_indices = word_indices * scores.shape[1] + self.languages[entries]
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            self.gains[entries] / known_counts[word_indices],
        )
        return known_counts > 0


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model returned by :func:`train_language_model`."""

    languages: pa.Array
    levels: dict[int, _Level]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for each text."""
        if not len(self.languages):
            return arrays.to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        words = split_letter_words(texts, MAX_WORD_BYTES)
        text_indices = words.owners
        scores = self._word_scores(words.vocabulary)
        predictions = np.argmax(
            [
                np.bincount(text_indices, column[words.ids], len(texts))
                for column in scores.T
            ],
            axis=0,
        )

        max_scores = scores.max(axis=1, keepdims=True)
        likelihood_ratios = (np.exp(scores - max_scores) * (max_scores > 0))[
            words.ids, predictions[text_indices]
        ]
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        weighted_letters, total_letters = (
            np.bincount(text_indices, weights, len(texts))
            for weights in (word_lengths * likelihood_ratios, word_lengths)
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        return arrays.to_struct_array(
            lang_pred=pc.if_else(
                has_letter, self.languages.take(predictions), UNDETERMINED
            ),
            score=pc.if_else(
                has_letter, weighted_letters / np.maximum(total_letters, 1), 0.0
            ),
        )

    def _word_scores(self, vocabulary: pa.Array) -> np.ndarray:
        scores = np.zeros((len(vocabulary), len(self.languages)))
        for chunk in arrays.bounded_slices(
            arrays.to_byte_buffer(vocabulary)[1], CHUNK_BYTES // 2
        ):
            unscored = np.arange(chunk.stop - chunk.start)
            for level, level_model in self.levels.items():
                features, word_indices = _extract_features(
                    vocabulary[chunk].take(unscored), level
                )
                unscored = unscored[
                    ~level_model.add_means(
                        scores[chunk], unscored[word_indices], features
                    )[unscored]
                ]
        return scores


def train_language_model(
    docs: DataFrame,
    docs_per_language: int | None = 10_000,
    max_entries: int = 4_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model from per-language word and n-gram counts, skipping rows with a null text or language.

    Trains on the full text of about ``docs_per_language`` rows per language, sampled by a hash of id and text, or on
    all rows if it is None. Features below a minimum relative frequency within their language and level are pruned,
    so that at most ``max_entries`` remain. This bounds the broadcast size.
    """
    sample_value = F.shiftrightunsigned(F.xxhash64(id_column, text_column), 11) / float(
        1 << 53
    )
    text = F.make_valid_utf8(text_column)
    lang = F.col(language_column).cast("string")
    labelled = docs.select(
        lang.alias("lang"), text.alias("text"), sample_value.alias("draw")
    ).filter(F.col("lang").isNotNull())
    languages, language_count = stage_with_count(
        labelled.groupBy("lang").count(), "languages"
    )
    if docs_per_language is not None:
        labelled = lookup_join(labelled, languages, ["lang"]).filter(
            F.col("draw") * F.col("count") < docs_per_language
        )

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("lang", "level", "feature").agg(
            F.sum("count").alias("count")
        )

    word_counts = sum_counts(
        labelled.select("lang", "text")
        .dropna()
        .mapInArrow(_count_words, _COUNTS_SCHEMA)
    )
    feature_counts = stage(
        sum_counts(word_counts.mapInArrow(_count_features, _COUNTS_SCHEMA)), "features"
    )
    totals = stage(
        feature_counts.groupBy("lang", "level").agg(F.sum("count").alias("total")),
        "totals",
    )

    min_frequency = max(language_count, 1) * len(_FEATURE_LEVELS) / max_entries
    frequency = F.col("count") / F.col("total")
    floor = min_frequency / 10
    frequent_features = lookup_join(feature_counts, totals, ["lang", "level"]).filter(
        frequency >= min_frequency
    )
    entries = frequent_features.select(
        "lang", "level", "feature", F.log(frequency / floor).alias("gain")
    ).toArrow()
    labels = entries["lang"].unique().sort()
    levels = {
        level: _Level.of(entries.filter(pc.field("level") == level), labels)
        for level in _FEATURE_LEVELS
    }
    return LanguageModel(labels, levels)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language of each full text as ``lang_pred``, with a confidence ``score``.

    The score is the length-weighted mean of each word's likelihood in the predicted language relative to its most
    likely language. Words with no known letters contribute 0. Monolingual text therefore scores close to 1, an even
    mix of two languages about 0.5, and an unknown script 0. Ties are broken by language name, in ascending order.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is empty.
    """
    return expand_struct(docs, _predict_language(model, text_column))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose :func:`identify_language` score exceeds ``threshold``.

    The default keeps texts that are mostly in one language. An empty model drops only texts without letters.
    """
    if not len(model.languages):
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    return docs.filter(_predict_language(model, text_column)["score"] > threshold)


def _predict_language(model: LanguageModel, text_column: str) -> Column:
    return apply_text_udf(model.predict, text_column, "lang_pred string, score double")


def _extract_features(words: pa.Array, level: int) -> tuple[pa.Array, np.ndarray]:
    """Return one level's features and the word index of each. For n > 1, words are padded with a space on each side."""
    if level == _WORD_LEVEL:
        return words, np.arange(len(words))
    padding = pa.scalar(" " if level > 1 else "", words.type)
    separator = pa.scalar("", words.type)
    data, offsets = arrays.to_byte_buffer(
        pc.binary_join_element_wise(padding, words, padding, separator)
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_starts) - level + 1, 0)
    ngram_starts = arrays.concat_ranges(word_starts[:-1], counts)
    sizes = char_offsets[ngram_starts + level] - char_offsets[ngram_starts]
    ngrams = arrays.to_string_array(
        data[arrays.concat_ranges(char_offsets[ngram_starts], sizes)],
        arrays.sizes_to_offsets(sizes),
    )
    return ngrams, arrays.owners(counts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, batch in _batch_by_language(batches, "text"):
        words = split_letter_words(batch["text"], MAX_WORD_BYTES)
        yield _counts(lang, _WORD_LEVEL, words.vocabulary, np.bincount(words.ids))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, word_counts in _batch_by_language(batches, "feature"):
        for level in _FEATURE_LEVELS:
            features, word_indices = _extract_features(word_counts["feature"], level)
            encoded = features.dictionary_encode()
            counts = np.bincount(
                encoded.indices.to_numpy(),
                word_counts["count"].to_numpy()[word_indices],
            )
            yield _counts(lang, level, encoded.dictionary, counts)


def _batch_by_language(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    """Yield ``(lang, batch)`` pairs, each batch holding one language and a bounded number of bytes in ``column``."""
    for batch in batches:
        for lang in batch["lang"].unique():
            yield from (
                (lang, chunk)
                for chunk in chunks(
                    [batch.filter(pc.equal(batch["lang"], lang))], column
                )
            )


def _counts(
    lang: pa.Scalar, level: int, features: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(features)),
            "level": np.full(len(features), level, np.int32),
            "feature": features.cast(pa.string()),
            "count": counts.astype(np.int64),
        }
    )
