"""Build training shards from raw documents.

Each stage takes the previous stage's output and the corpus directory, from which it reads any other tables. All
stages except the last preserve the input schema, so each can be run, inspected or rerun independently.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm.columns import word_count
from rollbook.llm.decontamination import decontaminate
from rollbook.llm.language import filter_by_language_score, train_language_model
from rollbook.llm.mixing import mix
from rollbook.llm.near_duplicates import drop_near_duplicates
from rollbook.llm.queries import (
    SHARD_COUNT,
    read_corpus_table,
    compute_standard_targets,
)
from rollbook.llm.sharding import assign_shards, write_shards
from rollbook.session import build_session
from rollbook.sources.scratch import own_scratch, stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and drop documents not mostly in one known language."""
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (0.8 similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source reaches its target share of the word count."""
    return mix(docs, compute_standard_targets(docs, word_count("text")))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` so that all shards have the same source distribution."""
    return assign_shards(docs, SHARD_COUNT)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_quotes),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write its shards."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    with build_session() as spark, own_scratch(spark):
        write_shards(run(spark, options.corpus), options.output)


if __name__ == "__main__":
    main()
