"""Tests for the generic operators, validated against brute-force implementations."""

import math
from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.operators import clustering, isotonic
from rollbook.operators.components import connected_components
from rollbook.operators.edit_distance import find_similar_pairs
from rollbook.operators.isotonic import isotonic_fit
from rollbook.operators.ordered import SLICE, order_within_groups
from rollbook.operators.overlap import jaccard_similarities
from rollbook.sources.scratch import stage
from tests.comparing import assert_same_rows, collect_tuples

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_staged_df(spark, rows, schema):
    return stage(spark.createDataFrame(rows, schema), "input")


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_running_totals_and_previous_values_span_slices_of_hot_key(spark, configure):
    configure({"spark.sql.shuffle.partitions": "12"})
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + ["a", "z", None, str(step)]),
            step,
            step if rng.random() < 0.02 else None,
        )
        for step in range(600)
    ]
    ordered = order_within_groups(
        make_staged_df(spark, rows, "key string, step int, mark int"),
        ["key"],
        [F.desc("step")],
    )
    assert ordered.sliced.filter("key = 'hot'").select(SLICE).distinct().count() > 5

    row_numbers = Counter()
    totals = Counter()
    last_marks = {}
    expected = []
    for key, step, mark in reversed(rows):
        row_numbers[key] += 1
        totals[key] += step
        expected.append(
            (key, step, mark, totals[key], last_marks.get(key), row_numbers[key])
        )
        last_marks[key] = last_marks.get(key) if mark is None else mark
    result = ordered.with_running_totals(total=F.col("step")).with_previous(
        "last_mark", F.col("mark")
    )
    assert_same_rows(result.with_row_numbers("number").rows, expected)


@pytest.mark.parametrize("edges_per_chunk", [1, 10_000])
def test_connected_components_handles_long_chains_and_large_stars(
    spark, configure, edges_per_chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    chain = range(300)
    star = range(1000, 1200)
    extremes = (-(2**63), 2**63 - 1)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        extremes,
        extremes[::-1],
        (5000, 5000),
    ]
    Random(2).shuffle(edges)

    members = defaultdict(list)
    for node, root in collect_tuples(
        connected_components(
            make_staged_df(spark, edges, "left bigint, right bigint"), edges_per_chunk
        )
    ):
        members[root].append(node)
    assert sorted(map(sorted, members.values())) == [
        list(extremes),
        list(chain),
        list(star),
        [5000],
    ]


@pytest.mark.parametrize("segment_counts", [[2], [3], [5], [17], [2, 3, 9]], ids=str)
def test_all_similar_pairs_are_found_for_any_segment_count(spark, segment_counts):
    rng = Random(3)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("abé😀 ", k=length))
        for length in (0, 1, 2, 3, 5, 8, 13, 47, 48, 49, 50, 52)
    ]
    blocks = ["hot"] * 12 + ["warm"] * 3 + ["cold"]
    rows = [
        (row_id, rng.choice(blocks), add_typos(rng.choice(originals)))
        for row_id in range(200)
    ]
    expected = [
        (left[0], right[0], distance)
        for left, right in combinations(rows, 2)
        if left[1] == right[1] and abs(len(left[2]) - len(right[2])) <= 2
        if (distance := edit_distance(left[2], right[2])) <= 2
    ]
    texts = make_staged_df(spark, rows, "id bigint, block string, text string")
    assert_same_rows(
        find_similar_pairs(
            texts, ["block"], segment_counts, crowded_texts=3, rows_per_tile=2
        ),
        expected,
    )


@pytest.mark.parametrize("sets_per_tile", [4, 100])
def test_jaccard_similarities_are_independent_of_tile_size(spark, sets_per_tile):
    rng = Random(4)
    names = ["", "😀", "～", "a", "a\0", *"bcdefghij"]
    sets = {
        name: {"everywhere", *map(str, rng.sample(range(40), 9))} for name in names
    } | {"apart": {"own"}}
    memberships = make_staged_df(
        spark,
        [(name, item) for name in sets for item in sets[name]] * 2,
        "set string, item string",
    )
    expected = [
        (
            left,
            right,
            len(intersection),
            len(intersection) / len(sets[left] | sets[right]),
        )
        for left, right in permutations(sets, 2)
        if (intersection := sets[left] & sets[right])
    ]
    assert_same_rows(jaccard_similarities(memberships, sets_per_tile), expected)


@pytest.mark.parametrize("chunk_bits", [2, 20])
def test_isotonic_fit_matches_min_max_formula(spark, chunk_bits):
    rng = Random(5)
    trials = [rng.choice([1, 1, 2, 50]) for _ in range(80)]
    hits = [
        sum(rng.random() < x / 100 for _ in range(count))
        for x, count in enumerate(trials)
    ]

    def compute_expected_rate(x):
        ends = range(x + 1, len(trials) + 1)
        return max(
            min(sum(hits[start:end]) / sum(trials[start:end]) for end in ends)
            for start in range(x + 1)
        )

    points = list(zip(range(80), trials, hits))
    fit = isotonic_fit(
        make_staged_df(spark, points, "x int, trials bigint, hits bigint"),
        "x",
        chunk_bits,
    )
    assert_same_rows(
        fit, [(*point, compute_expected_rate(point[0])) for point in points]
    )


@pytest.fixture
def pooling_passes(monkeypatch):
    """Record the largest chunk size in each pass of the isotonic fit."""
    max_chunk_sizes = []

    def stage_spy(df, label):
        pooled = stage(df, label)
        max_chunk_sizes.append(
            max(row["count"] for row in pooled.groupBy("chunk").count().collect())
        )
        return pooled

    monkeypatch.setattr(isotonic, "stage", stage_spy)
    return max_chunk_sizes


def test_increasing_rates_are_fitted_in_one_pass(spark, pooling_passes):
    points = [(x, 5000, x) for x in range(5000)]
    fit = isotonic_fit(
        make_staged_df(spark, points, "x int, trials bigint, hits bigint"),
        "x",
        chunk_bits=6,
    )
    assert_same_rows(fit, [(*point, point[0] / 5000) for point in points])
    assert pooling_passes == [64]


def test_pooling_across_many_chunks_takes_two_passes_with_bounded_chunk_size(
    spark, pooling_passes
):
    points = [(x, 5000, x + 1) for x in range(4000)] + [
        (4000, 10**12, 0),
        (4001, 10**13, 10**13),
    ]
    fit = isotonic_fit(
        make_staged_df(spark, points, "x int, trials bigint, hits bigint"),
        "x",
        chunk_bits=6,
    )
    pooled_rate = 8_002_000 / (20_000_000 + 10**12)
    assert_same_rows(
        fit, [*((*point, pooled_rate) for point in points[:-1]), (*points[-1], 1.0)]
    )
    assert pooling_passes == [64, 64]


def test_clustering_converges_with_no_empty_clusters_from_degenerate_centroids(
    spark, monkeypatch
):
    degenerate_model = SimpleNamespace(
        clusterCenters=lambda: [np.array([9.0, 9.0])] * 3
    )
    monkeypatch.setattr(clustering.KMeans, "fit", lambda *_: degenerate_model)
    points = [([x / 10, x % 3 / 10],) for x in range(10)]
    assignments, centroids = clustering.cluster_points(
        make_staged_df(spark, points, "point array<double>"), "point", 3, slack=0.01
    )

    members = defaultdict(list)
    for point, cluster, distance in collect_tuples(assignments):
        members[cluster].append(point)
        assert distance == pytest.approx(math.dist(point, centroids[cluster - 1]))
        assert (
            distance <= min(math.dist(point, centroid) for centroid in centroids) + 0.01
        )
    assert np.allclose(
        [np.mean(members[cluster], axis=0) for cluster in (1, 2, 3)], centroids
    )
