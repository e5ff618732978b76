"""Tests for near-duplicate clustering against brute-force and hand-computed results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rollbook.llm import near_duplicates
from rollbook.llm.minhash import (
    HASHES_PER_BATCH,
    NUM_BATCHES,
    Shingles,
    SimilarityConfig,
    CandidateVerifier,
)
from rollbook.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_df, random_text


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def collect_duplicate_classes(docs_df, *args, **options) -> dict[int, tuple]:
    return {
        row[0]: tuple(row[1:])
        for row in cluster_near_duplicates(docs_df, *args, **options).collect()
    }


@pytest.mark.parametrize("length", [1, 5, 30])
def test_shingle_sets_match_brute_force(length):
    texts = [
        random_text(1, 60),
        "la " * 50,
        "A b",
        "a B",
        "a b",
        random_text(1, 80),
        *EDGE_CASE_TEXTS[1:],
    ]
    members, sizes = Shingles(pa.array(texts), length).sets()
    actual = [set(part) for part in np.split(members, np.cumsum(sizes)[:-1])]
    expected = [
        brute_force.word_shingles(brute_force.spaced_words(text), length)
        for text in texts
    ]
    assert [[len(a & b) for b in actual] for a in actual] == [
        [len(a & b) for b in expected] for a in expected
    ]


def test_minhash_match_counts_have_binomial_mean_and_variance():
    texts = [
        text
        for seed in range(600)
        for text in (random_text(seed, 104), random_text(seed, 84))
    ]
    signatures = Shingles(pa.array(texts), 5).signatures(256, seed=1)
    match_counts = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(256 * 0.8, abs=1)
    assert match_counts.var() == pytest.approx(256 * 0.8 * 0.2, rel=0.2)


def test_pruning_bounds_match_posterior_probability():
    config = SimilarityConfig(0.85, miss_probability=1e-3)
    grid = np.linspace(0, 1, 400_001)[1:-1]

    def compute_tail_probability(num_matches, num_hashes):
        density = np.exp(
            num_matches * np.log(grid) + (num_hashes - num_matches) * np.log1p(-grid)
        )
        return density[grid >= 0.85].sum() / density.sum()

    for batch, min_matches in enumerate(config.least_matches(), 1):
        num_hashes = batch * HASHES_PER_BATCH
        assert (
            compute_tail_probability(min_matches - 1, num_hashes)
            < 1e-3 / NUM_BATCHES
            <= compute_tail_probability(min_matches, num_hashes)
        )
    num_bands, rows_per_band = config.banding()
    assert (1 - 0.85**rows_per_band) ** num_bands <= 1e-3


def test_prunes_dissimilar_candidates_and_verifies_borderline_ones_exactly():
    verifier = CandidateVerifier(
        SimilarityConfig(0.85),
        pa.array(
            [random_text(1, num_shingles + 4) for num_shingles in (100, 85, 84, 40)]
        ),
    )
    assert list(verifier.survivors(0, np.arange(1, 4))) == [1, 2]
    assert list(verifier.linked(0, np.arange(1, 4))) == [1]


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    texts = [
        random_text(1, 104),
        random_text(1, 89),
        random_text(1, 77),
        random_text(2, 104),
        random_text(2, 88),
        "Two Words",
        "two\twords",
        "two",
    ]
    assert collect_duplicate_classes(
        documents(spark, [*texts, None, "", ""]), SimilarityConfig(0.85)
    ) == dict(
        enumerate(
            [
                (100, 0),
                (85, 0),
                (73, 0),
                (100, 3),
                (84, 4),
                (1, 5),
                (1, 5),
                (1, 7),
                (0, 8),
                (0, 9),
                (0, 10),
            ]
        )
    )


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 20])
def test_large_bucket_near_threshold_matches_brute_force_regardless_of_block_size(
    spark, as_on_a_cluster, block_bytes
):
    variants = [
        apply_random_edits(random_text(0, 120), seed, 1 + seed % 4)
        for seed in range(150)
    ]
    edited_variants = [
        apply_random_edits(text, 1000 + seed, 1)
        for seed, text in enumerate(variants[3::4])
    ]
    texts = (
        variants
        + edited_variants
        + [random_text(seed, 30) for seed in range(1, 40)] * 2
        + EDGE_CASE_TEXTS
    )
    random.Random(0).shuffle(texts)
    expected = brute_force.near_copy_classes(list(enumerate(texts)), "0.85")
    assert (
        collect_duplicate_classes(
            documents(spark, texts), SimilarityConfig(0.85), block_bytes=block_bytes
        )
        == expected
    )


@pytest.fixture
def seats(monkeypatch):
    """Record the number of texts sent to the tasks in each comparison pass."""
    counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: counts.append(args[0].count()) or original_links(*args),
    )
    return counts


def test_large_bucket_of_near_duplicates_skips_tiling(spark, seats):
    texts = [f"{random_text(0, 200)} {doc_id}" for doc_id in range(600)]
    assert set(
        collect_duplicate_classes(documents(spark, texts), block_bytes=50_000).values()
    ) == {(197, 0)}
    assert len(seats) == 1 and seats[0] < 3 * len(texts)


def test_large_bucket_sharing_only_boilerplate_skips_tiling(spark, seats):
    texts = [
        f"{random_text(0, 140)} {random_text(1 + doc_id // 2, 60)} {doc_id}"
        for doc_id in range(1200)
    ]
    actual = collect_duplicate_classes(documents(spark, texts), block_bytes=50_000)
    assert actual == {doc_id: (197, doc_id - doc_id % 2) for doc_id in range(1200)}
    assert seats[1:] == [0]


def test_large_bucket_of_templated_texts_just_below_threshold_skips_tiling(
    spark, seats
):
    texts = [
        f"{random_text(0, 160)} {random_text(1 + doc_id, 21)}" for doc_id in range(600)
    ]
    assert collect_duplicate_classes(documents(spark, texts), block_bytes=50_000) == {
        doc_id: (177, doc_id) for doc_id in range(600)
    }
    assert seats[1:] == [0]


def test_templated_texts_with_long_suffixes_cluster_through_shorter_ones(
    spark, as_on_a_cluster
):
    suffix_lengths = [18, 19, *[20, 21, 22, 23, 45] * 20]
    texts = [
        f"{random_text(template_id, 160)} {random_text(1000 * template_id + i, length)}"
        for template_id in (1, 2)
        for i, length in enumerate(suffix_lengths)
    ]
    texts += [f"{text} again" for text in texts[::7]]
    expected = brute_force.near_copy_classes(list(enumerate(texts)), "0.8")
    assert [expected[doc_id][1] for doc_id in range(2, 7)] == [0, 0, 4, 5, 6]
    assert (
        collect_duplicate_classes(documents(spark, texts), block_bytes=12_000)
        == expected
    )


def test_compares_very_long_texts_without_truncation(spark):
    prefix = random_text(1, 150_000)
    texts = [
        f"{prefix} {random_text(2, 150_000)}",
        f"{prefix} {random_text(3, 150_000)}",
        f"x {prefix} {random_text(2, 149_000)}",
    ]
    actual = collect_duplicate_classes(documents(spark, texts))
    assert [actual[doc_id][1] for doc_id in range(3)] == [0, 1, 0]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a = random_text(1, 100)
    text_b = random_text(2, 100)
    text_c = random_text(3, 100)
    rows = [
        (5, text_a),
        (3, apply_random_edits(text_a, 1, 1)),
        (None, text_a),
        (3, text_b),
        (3, text_b),
        (None, text_c),
        (8, None),
        (9, None),
    ]
    docs_df = corpora.with_clashing_columns(make_df(spark, "documents", rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [rows[1], *rows[4:]])
    corpora.assert_clashing_columns_survive(deduplicated_df)
