"""Report queries that run the corpus operators with their production settings on a corpus directory.

A corpus directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text), ``labels``
(doc_id, toxic) and ``conversations`` (conv_id, turn, role, text), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.columns import null_to_empty, total_length, word_count
from rollbook.llm.decontamination import find_overlap
from rollbook.llm.exact_duplicates import DigestIndex
from rollbook.llm.language import identify_language, train_language_model
from rollbook.llm.minhash import SimilarityConfig
from rollbook.llm.mixing import (
    round_robin_weights,
    compute_targets,
    compute_source_sizes,
    with_copy_counts,
)
from rollbook.llm.near_duplicates import cluster_near_duplicates
from rollbook.llm.repeated_passages import remove_repeated_passages
from rollbook.llm.sharding import assign_shards
from rollbook.llm.token_counts import count_tokens, get_piece_scores
from rollbook.llm.toxicity import train_toxicity_model, score_toxicity
from rollbook.llm.vocabularies import read_vocabulary
from rollbook.sources.datasets import table_path
from rollbook.sources.scratch import scratch_path, stage

SHARD_COUNT = 24
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a table in the corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def compute_standard_targets(docs: DataFrame, size: Column) -> DataFrame:
    """Compute the standard mix targets: round-robin weights 5, 2, 1, with 1.5 epochs in total, at most 2 per source."""
    return compute_targets(
        compute_source_sizes(docs, size),
        round_robin_weights([5, 2, 1]),
        epochs=1.5,
        max_epochs=2,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items they match."""
    overlap = find_overlap(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        total_length("hit_spans").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("item_ids") > 0).alias("contaminated"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix, with its source's size and target."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = stage(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    return with_copy_counts(
        doc_sizes,
        compute_standard_targets(doc_sizes, F.col("size")),
        identity=["doc_id", "size"],
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "copies",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing every 400-byte passage that occurs more than once in the corpus.

    ``n_repeated_words`` counts the words in repeated passages of over 50 words, including those too short to remove.
    """
    return remove_repeated_passages(
        _read_texts(spark, data_dir), word_window=51
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        total_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        total_length("repeated_word_spans").alias("n_repeated_words"),
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's position in 24 row-balanced shards, its checksum, and its size including an 8-byte id."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(null_to_empty("text")).cast("bigint") + 8).alias("size"),
        F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(
        doc_metadata, SHARD_COUNT, identity=["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the documents to a new digest index and report which of each document's exact duplicates is kept."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return index.add(_read_texts(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is held out from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(5, 0)
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag probabilities of 0.7 or more. A third is held out from training."""
    docs = _read_texts(spark, data_dir).select("*", _is_held_out(3, 1))
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out(3, 1)
    )
    scored = score_toxicity(docs, train_toxicity_model(docs, train_labels))
    return scored.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster at a similarity threshold of 0.85, and whether it is kept."""
    clusters = cluster_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(threshold=0.85)
    )
    return clusters.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def tokens_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte length and its unigram token count under the 32,000-piece vocabulary."""
    token_counts = count_tokens(
        _read_texts(spark, data_dir),
        get_piece_scores(read_vocabulary(PIECE_VOCABULARY)),
    )
    return token_counts.select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
    )


def _is_held_out(fold_count: int, fold: int) -> Column:
    """Return whether a document is in the given fold. Documents with a null id are in no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % fold_count)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
