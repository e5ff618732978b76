"""Mix data sources to target weights by upsampling and downsampling their documents.

The steps are :func:`compute_source_sizes`, :func:`compute_targets` and :func:`mix`. Only per-source aggregates are
shuffled, and all window functions run over that summary, which has one row per source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.columns import pack_rows, unpack_rows
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import stage


def compute_source_sizes(
    docs: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``. Null sources form their own group, and null sizes count as 0."""
    doc_sizes = docs.select(
        F.col(source_column).alias("source"), F.coalesce(size, F.lit(0)).alias("size")
    )
    return doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Build a weight column for :func:`compute_targets`, keyed by source name. Unlisted sources get weight 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Build a weight column for :func:`compute_targets` that assigns ``weights`` to sources round-robin.

    Sources are ordered by code point, with null last.
    """
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def compute_targets(
    sources: DataFrame, weight: Column, epochs: float = 1.0, max_epochs: float = 4.0
) -> DataFrame:
    """Allocate a budget of ``epochs`` times the total size by weight, adding each source's ``target`` and ``rate``.

    Each target is capped at ``max_epochs`` times its source's size. The excess is redistributed by weight among any
    sources still below their cap. A source with zero size or without a positive weight gets a target and rate of 0.
    """
    weighted = sources.select(
        "source", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
    )
    size = F.col("source_size")
    weight = F.col("weight")
    cap = F.when(weight > 0, size * float(max_epochs)).otherwise(0.0)

    # Water-filling: sources reach their caps in order of cap / weight. Each row assumes that exactly the preceding
    # sources are capped. The assumption holds for the row with the largest remaining budget per unit of weight.
    cap_order = Window.orderBy(F.try_divide(cap, weight), "source")
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_budget = F.sum(size).over(all_rows) * float(epochs) - F.coalesce(
        F.sum(cap).over(preceding_rows), F.lit(0.0)
    )
    remaining_weight = F.sum(weight).over(all_rows) - F.coalesce(
        F.sum(weight).over(preceding_rows), F.lit(0.0)
    )
    shares = weighted.withColumn(
        "share", F.try_divide(remaining_budget, remaining_weight)
    )

    target = F.least(cap, weight * F.max("share").over(all_rows))
    targets = shares.select("source", "source_size", target.alias("target"))
    rate = F.coalesce(F.try_divide("target", size), F.lit(0.0))
    return stage(targets.withColumn("rate", rate), "targets")


def with_copy_counts(
    docs: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id", "text"),
    source_column: str = "source",
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and the ``source_size`` and ``target`` of its source.

    The count is the integer part of the source's rate, plus one with probability equal to the fractional part.
    Sampling hashes the seed and the first non-null ``identity`` column, so it is deterministic across reruns and
    duplicate rows. Sources missing from ``targets`` get no copies. ``targets`` is broadcast if its actual size allows.
    """
    sampled_df = _sample_copy_counts(docs, targets, seed, identity, source_column)
    return unpack_rows(
        sampled_df,
        **{name: F.col(name) for name in ("source_size", "target", "copies")},
    )


def mix(
    docs: DataFrame,
    targets: DataFrame,
    seed: int = 0,
    identity: Sequence[str] = ("doc_id", "text"),
    source_column: str = "source",
) -> DataFrame:
    """Return each document unchanged, repeated according to its count from :func:`with_copy_counts`."""
    sampled_df = _sample_copy_counts(docs, targets, seed, identity, source_column)
    return unpack_rows(
        sampled_df.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _sample_copy_counts(
    docs: DataFrame,
    targets: DataFrame,
    seed: int,
    identity: Sequence[str],
    source_column: str,
) -> DataFrame:
    sample_key = F.coalesce(*(F.col(name).cast("string") for name in identity))
    sample_value = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"mix-{seed}"), sample_key), 11
    ) / float(1 << 53)
    docs_with_rates = lookup_join(
        pack_rows(docs, source=F.col(source_column), draw=sample_value),
        targets,
        ["source"],
    )
    rate = F.coalesce("rate", F.lit(0.0))
    return docs_with_rates.withColumn(
        "copies", F.floor(rate).cast("int") + (F.col("draw") < rate % 1).cast("int")
    )
