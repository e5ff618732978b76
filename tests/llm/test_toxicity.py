"""Tests for the string kernel against its definition and the classifier on held-out texts. All insults are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import toxicity
from rollbook.llm.queries import read_corpus_table, toxicity_scores
from rollbook.llm.sentences import split_sentences
from rollbook.llm.string_kernel import DECAY, DEGREE, MAX_SKIPS, LandmarkKernel
from rollbook.llm.toxicity import train_toxicity_model, score_toxicity
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    random_text,
)

INSULTS = ["blockhead", "nincompoop", "dunderpate"]
BENIGN_WORDS = random_text(0, 300).split()


def sentence(seed: int, *inserted: str) -> str:
    words = random.Random(seed).choices(BENIGN_WORDS, k=8)
    return " ".join([*words[:4], *inserted, *words[4:]]) + "."


def scores(spark, model, texts) -> list[float]:
    return [
        score
        for (score,) in collect_by_id(
            score_toxicity(documents(spark, texts), model), "score"
        )
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        sentence(seed, INSULTS[seed % 3]) if seed < 90 else sentence(seed)
        for seed in range(400)
    ]
    labels = [(seed, int(seed < 90)) for seed in range(400)] + [
        (0, 0),
        (None, 1),
        (200, None),
        (999, 1),
    ]
    docs_df = corpora.with_clashing_columns(
        make_df(spark, "documents", [*enumerate(texts), (5, None), (None, "x")])
    )
    return train_toxicity_model(docs_df, make_df(spark, "labels", labels))


def test_kernel_matches_definition():
    def extract_features(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            if (skips := indices[2] - indices[0] - 2) <= MAX_SKIPS:
                weights[tuple(f" {word} "[index] for index in indices)] += DECAY**skips
        return weights

    def dot(left, right):
        return sum(
            weight * extract_features(right)[trigram]
            for trigram, weight in extract_features(left).items()
        )

    words = ["cat", "cart", "a", "banana", "ñandú", "zzzzzz"]
    landmarks = ["cat", "bandana", "ñandu", "z"]
    expected = [
        [dot(a, b) / math.sqrt(dot(a, a) * dot(b, b)) for b in landmarks] for a in words
    ]
    assert LandmarkKernel(pa.array(landmarks)).rows(pa.array(words)) == pytest.approx(
        np.power(expected, DEGREE)
    )


def test_svm_meets_optimality_conditions_when_all_examples_are_landmarks():
    words = pa.array(sorted(set(random_text(1, 60, "abc").split())))
    cost = 5.0
    kernel = LandmarkKernel(words)
    signs = np.where(np.arange(len(words)) % 3 == 0, 1, -1)
    weights, bias = kernel.fit_svm(kernel.rows(words), signs > 0, cost)
    slack = np.maximum(1 - signs * (kernel.weighted_sums(words, weights) + bias), 0)
    assert weights == pytest.approx(cost * signs * slack, abs=1e-3)


def test_splits_sentences_at_terminators_and_normalizes_obfuscated_words():
    sentences = split_sentences(
        pa.array(
            [
                "One t.w*o one. T h r e e!\nfour a b\nfive",
                "",
                "12 ...",
                "x" + " yy" * 32,
            ]
        )
    )
    words = np.split(
        np.array(sentences.words.vocabulary.to_pylist())[sentences.words.ids],
        sentences.words.offsets[1:-1],
    )
    assert list(zip(sentences.text, map(set, words))) == [
        (0, {"one", "two"}),
        (0, {"three"}),
        (0, {"four", "a", "b"}),
        (0, {"five"}),
        (3, {"x", "yy"}),
        (3, {"yy"}),
    ]


def test_flags_obfuscated_and_misspelled_insults_but_not_clean_sentences(spark, model):
    obfuscated = [
        "BLOCKHEAD",
        "b.l.o.c.k.head",
        "d u n d e r p a t e",
        "blocckhead",
        "nincomxpoop",
        "dunderpates",
    ]
    assert (
        min(scores(spark, model, [sentence(1000, word) for word in obfuscated])) >= 0.7
    )
    assert (
        max(
            scores(
                spark, model, [sentence(seed, "unheard") for seed in range(1000, 1050)]
            )
        )
        < 0.3
    )


def test_detects_insult_at_end_of_very_long_text(spark, model):
    clean_text = " ".join(map(sentence, range(1000, 31_000)))
    clean_score, toxic_score = scores(
        spark, model, [clean_text, f"{clean_text} {sentence(1, 'blockhead')}"]
    )
    assert clean_score < 0.3 and toxic_score >= 0.7


def test_edge_case_texts_score_low_and_other_columns_are_preserved(spark, model):
    actual = scores(spark, model, [*EDGE_CASE_TEXTS, "q" * 300_000])
    assert actual[:4] == [0.0] * 4 and all(0 <= score < 0.5 for score in actual)
    docs_df = corpora.with_clashing_columns(documents(spark, ["x"]))
    corpora.assert_clashing_columns_survive(score_toxicity(docs_df, model))


def test_learns_toxic_sentence_shared_by_many_documents(spark):
    texts = [
        f"{sentence(seed)} {sentence(seed + 500)}" + " What a blockhead." * (seed < 30)
        for seed in range(200)
    ]
    labels_df = make_df(
        spark, "labels", [(seed, int(seed < 30)) for seed in range(200)]
    )
    trained_model = train_toxicity_model(documents(spark, texts), labels_df)
    toxic_score, clean_score = scores(
        spark, trained_model, [f"{sentence(900)} What a blockhead.", sentence(900)]
    )
    assert clean_score < 0.7 <= toxic_score


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_flags_nothing_without_toxic_training_examples(spark, labels):
    texts = [sentence(1), sentence(2, "blockhead")]
    assert (
        max(
            scores(
                spark,
                train_toxicity_model(
                    documents(spark, texts), make_df(spark, "labels", labels)
                ),
                texts,
            )
        )
        < 0.7
    )


def test_training_sample_size_is_bounded(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, is_toxic, *_: (texts.to_pylist(), is_toxic)
    )
    tables = [
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    ]
    assert Counter(train_toxicity_model(*tables, texts_per_class=7)[1]) == {
        True: 7,
        False: 7,
    }
    assert (
        20_000
        < len(
            "".join(train_toxicity_model(*tables, bytes_per_class=30_000)[0]).encode()
        )
        <= 60_000
    )


def test_recall_and_precision_on_held_out_documents(spark, large_dir):
    scored_df = toxicity_scores(spark, large_dir).filter("held_out")
    rows = scored_df.join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives > 0.75 * sum(row.toxic for row in rows)
    assert true_positives > 0.9 * sum(row.predicted for row in rows)
