"""Tests for source mixing: target sizes against hand-computed and iterative references, and resampling to meet them."""

import random
from collections import Counter

import pytest

from rollbook.llm.columns import word_count
from rollbook.llm.mixing import (
    mix,
    weights_by_source,
    round_robin_weights,
    compute_targets,
    compute_source_sizes,
    with_copy_counts,
)
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_df


def targets(spark, sizes, weight, **options) -> dict:
    sources_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size bigint"
    )
    return {
        row.source: row.target
        for row in compute_targets(sources_df, weight, **options).collect()
    }


def test_assigns_weights_in_code_point_order_and_redistributes_excess_over_cap(spark):
    sizes = {None: 1000, "é": 1000, "b": 400, "B": 100}
    actual = targets(
        spark, sizes, round_robin_weights([5, 2, 1]), epochs=1.5, max_epochs=2
    )
    assert actual == pytest.approx({"B": 200, "b": 800, "é": 750, None: 2000})


def test_targets_match_iterative_redistribution(spark):
    rng = random.Random(3)
    sizes = {
        f"s{i:02}": rng.choice([0, 5, 5, 300, rng.randrange(9000)]) for i in range(40)
    }
    weights, capped_targets = {source: rng.choice([1, 2.5, 7]) for source in sizes}, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        size_per_weight = (
            1.7 * sum(sizes.values()) - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped_weights
                if uncapped_weights[source] * size_per_weight > 2 * sizes[source]
            }
        ):
            break
        capped_targets |= newly_capped
    expected = capped_targets | {
        source: weight * size_per_weight for source, weight in uncapped_weights.items()
    }
    assert targets(
        spark, sizes, weights_by_source(weights), epochs=1.7, max_epochs=2
    ) == pytest.approx(expected)


def test_unweighted_or_empty_sources_get_zero_target_even_when_others_are_capped(spark):
    sizes = {"a": 10, "b": 990, "c": 0}
    assert targets(spark, sizes, weights_by_source({"a": 1, "c": 1})) == {
        "a": 40,
        "b": 0,
        "c": 0,
    }
    assert targets(spark, sizes, weights_by_source({})) == {"a": 0, "b": 0, "c": 0}


def test_copy_counts_use_seeded_stochastic_rounding_of_rate(spark):
    docs_df = make_df(
        spark,
        "documents",
        [(doc_id, "two words", None, "ab"[doc_id % 2]) for doc_id in range(20_000)],
    )
    rates_df = compute_targets(
        compute_source_sizes(docs_df, word_count("text")),
        weights_by_source({"a": 9, "b": 1}),
        epochs=1.25,
    )
    copy_counts = Counter(
        row.doc_id for row in mix(docs_df, rates_df).select("doc_id").collect()
    )
    assert Counter(
        (doc_id % 2, copy_counts[doc_id]) for doc_id in range(20_000)
    ) == pytest.approx(
        {(0, 2): 7500, (0, 3): 2500, (1, 0): 7500, (1, 1): 2500}, abs=200
    )
    repartitioned_df = with_copy_counts(docs_df.repartition(5), rates_df).filter(
        "copies > 0"
    )
    assert dict(repartitioned_df.select("doc_id", "copies").collect()) == copy_counts
    assert (
        Counter(
            row.doc_id
            for row in mix(docs_df, rates_df, seed=1).select("doc_id").collect()
        )
        != copy_counts
    )
    assert "hashpartitioning" not in corpora.physical_plan(mix(docs_df, rates_df))


def test_upsampling_handles_edge_case_rows(spark):
    rows = [
        *[(1, "a b", None, None)] * 2,
        (None, None, None, None),
        (None, "c " * 400_000, None, None),
    ]
    docs_df = corpora.with_clashing_columns(
        make_df(spark, "documents", [*rows, (2, " \n", None, "wordless")])
    )
    mixed_df = mix(
        docs_df,
        compute_targets(
            compute_source_sizes(docs_df, word_count("text")),
            round_robin_weights([1]),
            epochs=2,
        ),
    )
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(mixed_df.select("doc_id", "text", "lang", "source"), rows * 2)
    corpora.assert_clashing_columns_survive(mixed_df)


def test_rows_with_null_id_are_sampled_by_text_only(spark):
    docs_df = make_df(spark, "documents", [(None, f"text {i}") for i in range(400)])
    rates_df = compute_targets(
        compute_source_sizes(docs_df, word_count("text")),
        round_robin_weights([1]),
        epochs=0.5,
    )
    sampled_df = mix(docs_df, rates_df).select("text")
    assert 160 < sampled_df.count() < 240
    assert_same_rows(
        mix(corpora.with_clashing_columns(docs_df), rates_df).select("text"), sampled_df
    )
