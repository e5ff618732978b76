"""End-to-end tests for the documents-to-shards pipeline, using a corpus with a test case for each stage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.sources.scratch import stage
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import make_df, random_text

QUESTION = random_text(99, 12)
CLEAN = [
    (i, random_text(i, 120), "en", ["web", "books", None][i % 3]) for i in range(60)
]
CLEAN_EDGE_CASES = [
    (None, random_text(70, 50), None, "web"),
    (60, random_text(71, 60_000), "en", "web"),
]
WITHOUT_LANGUAGE = [
    (100, None, "en", "web"),
    (101, "12 34", "en", "web"),
    (102, "", None, None),
]
DUPLICATES = [
    CLEAN[0],
    (110, CLEAN[1][1], "en", "web"),
    (111, f"{CLEAN[2][1]} with more", "en", "web"),
]
CONTAMINATED = [(120, f"{random_text(80, 50)} {QUESTION.upper()}!", "en", "web")]
ROWS = CLEAN + CLEAN_EDGE_CASES + WITHOUT_LANGUAGE + DUPLICATES + CONTAMINATED


@pytest.fixture
def corpus_dir(tmp_path):
    return corpora.write_corpus(tmp_path, documents=ROWS, benchmark=[(1, QUESTION)])


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    docs_df = corpora.with_clashing_columns(make_df(spark, "documents", ROWS))
    docs_df = docs_df.selectExpr(
        "*", "map('k', array(1)) AS `odd ``name`` (1)`", "parse_json('{}') AS Score"
    )
    # Deliberately append an invalid UTF-8 byte to two texts.
    docs_df = docs_df.withColumn(
        "text", F.expr("if(doc_id IN (111, 120), text || string(x'20ff'), text)")
    )
    input_columns, id_counts = docs_df.columns, []
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(transform(spark, docs_df, corpus_dir), stage_name)
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))

    clean_rows = CLEAN + CLEAN_EDGE_CASES
    assert id_counts[:3] == [
        Counter(row[0] for row in rows)
        for rows in (
            clean_rows + DUPLICATES + CONTAMINATED,
            clean_rows + CONTAMINATED,
            clean_rows,
        )
    ]
    assert id_counts[3].keys() <= id_counts[2].keys() and set(
        id_counts[3].values()
    ) == {1, 2}
    assert id_counts[4] == id_counts[3] and docs_df.columns == [
        *input_columns,
        "shard",
        "slot",
    ]
    corpora.assert_clashing_columns_survive(docs_df)

    assignment_columns = ("shard", "slot", "doc_id")
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).select(*assignment_columns),
        docs_df.select(*assignment_columns),
    )


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, corpora.write_corpus(tmp_path))
    assert (
        result_df.columns
        == [*corpora.TABLE_SCHEMAS["documents"].names, "shard", "slot"]
        and result_df.count() == 0
    )
