"""Tests for language identification against a reference scorer and held-out documents. Short texts are synthetic."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.llm.language import (
    identify_language,
    filter_by_language_score,
    train_language_model,
)
from rollbook.llm.queries import document_languages, read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import collect_by_id, documents, make_df

LABELLED = {
    "en": "the weather is rather warm and the other brothers gather there",
    "de": "die mädchen sprechen über schöne geschichten und die sachen warm",
    "el": "ο καιρός είναι καλός και τα παιδιά παίζουν",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, text in LABELLED.items()] + [
        (None, "zzz qqq", None),
        (2, None, "en"),
    ]
    return train_language_model(
        corpora.with_clashing_columns(make_df(spark, "documents", rows))
    )


def reference_word_scores(word: str) -> dict[str, float]:
    def extract_features(word, level):
        padded = f" {word} " if level > 1 else word
        return (
            [padded[start : start + level] for start in range(len(padded) - level + 1)]
            if level
            else [word]
        )

    probability_floor = len(LABELLED) * 6 / 4_000_000 / 10
    for level in (0, 5, 4, 3, 2, 1):
        counts_by_lang = {
            lang: Counter(
                feature
                for sample_word in sample.split()
                for feature in extract_features(sample_word, level)
            )
            for lang, sample in LABELLED.items()
        }
        if known_features := [
            feature
            for feature in extract_features(word, level)
            if any(feature in counts for counts in counts_by_lang.values())
        ]:
            return {
                lang: sum(
                    math.log(counts[feature] / counts.total() or probability_floor)
                    for feature in known_features
                )
                / len(known_features)
                for lang, counts in counts_by_lang.items()
            }
    return {}


def plain_prediction(text: str) -> tuple:
    scored_words = [
        (word, scores)
        for word in text.split()
        if (scores := reference_word_scores(word))
    ]
    best_lang = max(
        sorted(LABELLED),
        key=lambda lang: sum(scores[lang] for _, scores in scored_words),
    )
    weighted_chars = sum(
        len(word) * math.exp(scores[best_lang] - max(scores.values()))
        for word, scores in scored_words
    )
    return best_lang, pytest.approx(weighted_chars / len(text.replace(" ", "")))


def test_scores_match_reference_backoff_model(spark, model):
    texts = [
        "warm",
        "feather",
        "rechnen",
        "καλημέρα",
        "xax",
        "die the the",
        "warm ix",
        "weathers sachenx",
        "xx the",
    ]
    predictions = collect_by_id(
        identify_language(documents(spark, texts), model), "lang_pred", "score"
    )
    assert predictions == list(map(plain_prediction, texts))
    assert [lang for lang, _ in predictions[:4]] == ["de", "en", "de", "el"]


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 + 3!",
        "🙂",
        "漢字",
        "THE,WEATHER",
        "the " * 1000 + "über " * 300_000,
        "ä" * 200_000,
    ]
    assert collect_by_id(
        identify_language(documents(spark, texts), model), "lang_pred", "score"
    ) == [
        *[("und", 0.0)] * 4,
        ("de", 0.0),
        ("en", 1.0),
        ("de", pytest.approx(1_200_000 / 1_203_000)),
        ("de", 1.0),
    ]


def test_filter_drops_low_scoring_rows_and_leaves_others_unchanged(spark, model):
    rows = [
        (1, "the weather"),
        (1, "the weather"),
        (None, "die sachen"),
        (2, "漢字"),
        (3, "123"),
        (4, None),
    ]
    rows.append((5, "weather mädchen καιρός"))
    docs_df = corpora.with_clashing_columns(
        make_df(spark, "documents", rows)
    ).withColumn("score", F.lit("mine"))
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert_same_rows(filtered_df.select("doc_id", "text"), rows[:3])
    corpora.assert_clashing_columns_survive(identify_language(docs_df, model))


def test_model_without_labels_predicts_undetermined_and_rejects_only_letterless_texts(
    spark,
):
    docs_df = make_df(spark, "documents", [(0, "words"), (1, "123")])
    empty_model = train_language_model(docs_df)
    assert (
        collect_by_id(identify_language(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_by_id(filter_by_language_score(docs_df, empty_model), "text") == [
        ("words",)
    ]


def test_model_respects_size_limit_and_stays_accurate(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    small_model = train_language_model(docs_df, docs_per_language=20, max_entries=6000)
    assert 0 < sum(len(level.gains) for level in small_model.levels.values()) <= 6000
    assert (
        identify_language(docs_df, small_model).filter("lang = lang_pred").count()
        > 0.93 * docs_df.count()
    )


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    predictions_df = document_languages(spark, medium_dir).filter("held_out")
    rows = predictions_df.join(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    ).collect()
    assert 150 < len(rows) < 250
    assert sum(row.lang == row.lang_pred for row in rows) > 0.95 * len(rows)
