"""Document-level toxicity scoring with the string-kernel SVM from :mod:`rollbook.llm.toxicity_model`."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.columns import apply_text_udf
from rollbook.llm.toxicity_model import ToxicityModel, train
from rollbook.sources.scratch import stage

_CLASS_FILTERS = ("is_toxic", "NOT is_toxic")


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    texts_per_class: int = 10_000,
    bytes_per_class: int = 6_000_000,
    num_landmarks: int = 256,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on a seeded sample of the texts (documents or single sentences) labelled 0 or 1 in ``labels``.

    Each class is capped at ``texts_per_class`` untruncated texts and ``bytes_per_class`` bytes. Texts larger than half
    the byte limit are excluded, as are null labels and texts. An ID with both labels counts as toxic, and an ID with
    several texts uses the one that sorts first. With no toxic examples, the model classifies nothing as toxic.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    raw_labels = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("int") > 0).alias("is_toxic"),
    )
    doc_labels = (
        raw_labels.dropna().groupBy("id").agg(F.max("is_toxic").alias("is_toxic"))
    )
    doc_labels = doc_labels.join(texts.select("id").distinct(), "id", "left_semi")
    doc_labels = stage(
        doc_labels.withColumn("draw", F.xxhash64(F.lit(seed), "id")), "labels"
    )

    toxic, clean = (
        doc_labels.filter(condition).orderBy("draw").limit(texts_per_class)
        for condition in _CLASS_FILTERS
    )
    sampled = texts.filter(F.octet_length("text") <= bytes_per_class // 2).join(
        F.broadcast(toxic.union(clean)), "id"
    )
    deduped = stage(
        sampled.groupBy("is_toxic", "draw").agg(
            F.make_valid_utf8(F.min("text")).alias("text")
        ),
        "sample",
    )
    toxic, clean = (
        _limit_by_bytes(deduped.filter(condition), bytes_per_class)
        for condition in _CLASS_FILTERS
    )
    train_set = toxic.union(clean).toArrow().sort_by("draw")
    return train(
        train_set["text"].combine_chunks(),
        train_set["is_toxic"].to_numpy().astype(bool),
        num_landmarks,
        seed,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic based on all its sentences. Texts with no letters score 0."""
    return docs.withColumn("score", apply_text_udf(model.score, text_column, "double"))


def _limit_by_bytes(df: DataFrame, max_bytes: int) -> DataFrame:
    """Return the first texts in ``draw`` order whose total size fits in ``max_bytes``.

    Sizes are collected to the driver, so ``df`` must have a bounded number of rows.
    """
    sizes = (
        df.select("draw", F.octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    num_rows = np.searchsorted(np.cumsum(sizes["bytes"].to_numpy()), max_bytes, "right")
    return (
        df.filter(F.col("draw") <= sizes["draw"][num_rows - 1].as_py())
        if num_rows
        else df.limit(0)
    )
