"""Similarity self-join: find row pairs in the same block whose texts are within Levenshtein distance 2.

When a text is split into segments, two edits change at most two of them. Each choice of two segments to
omit therefore gives a signature, and a similar text matches at least one of these at slightly shifted
offsets. Only texts that share a signature are compared. With three segments this is Pass-Join (Li, Deng,
Wang and Feng, VLDB 2011).

More segments produce more signatures, but each is more selective. The search starts with two segments,
where the signature is just the length. Texts that share a hot signature are deferred to the next, finer
segmentation. No pair is missed, and a heavily skewed block never needs a full pairwise comparison.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import ceil_div
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import stage, stage_with_count

MAX_EDITS = 2
SEGMENT_COUNTS = (2, 3, 5, 9, 17)
HOT_SIGNATURE_THRESHOLD = 48
ROWS_PER_TILE = 256


def find_similar_pairs(
    df: DataFrame,
    blocking_keys: Sequence[str],
    segment_counts: Sequence[int] = SEGMENT_COUNTS,
    crowded_texts: int = HOT_SIGNATURE_THRESHOLD,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return each pair of similar rows as ``left_id`` < ``right_id``, with its edit distance in ``edits``.

    ``df`` must have a unique ``id`` and a ``text`` column. Texts are deduplicated before the search.
    The last three arguments only affect performance.
    """
    distinct_texts = df.groupBy(*blocking_keys, "text").agg(
        F.min("id").alias("text_id"), F.count("*").alias("copies")
    )
    texts = stage(distinct_texts, "texts")
    matches = reduce(
        DataFrame.union,
        _find_similar_texts(
            texts.drop("copies"), blocking_keys, segment_counts, crowded_texts
        ),
    )

    duplicate_texts = texts.filter(F.col("copies") > 1)
    text_pairs = matches.distinct().union(
        duplicate_texts.select("text_id", "text_id", F.lit(0))
    )
    tile = F.pmod(F.xxhash64("id"), ceil_div(F.col("copies"), rows_per_tile))
    duplicate_rows = lookup_join(df, duplicate_texts, [*blocking_keys, "text"], "inner")
    tiles = (
        duplicate_rows.groupBy("text_id", tile)
        .agg(F.collect_list("id").alias("ids"))
        .select("text_id", "ids")
    )
    return _expand_to_row_pairs(text_pairs, tiles)


def _find_similar_texts(
    texts: DataFrame,
    blocking_keys: Sequence[str],
    segment_counts: Sequence[int],
    crowded_texts: int,
) -> Iterator[DataFrame]:
    """Yield the similar text pairs found at each segmentation level."""
    join_keys = [*blocking_keys, "signature"]
    for num_segments in segment_counts:
        index_df = _with_signatures(
            texts,
            num_segments,
            [(*omitted, 0, 0) for omitted in combinations(range(num_segments), 2)],
        )
        probe_df = _with_signatures(
            texts, num_segments, _list_signature_variants(num_segments)
        )
        signature_counts = index_df.groupBy(*join_keys).count()
        hot_signatures, hot_count = stage_with_count(
            signature_counts.filter(F.col("count") > crowded_texts),
            "crowded-signatures",
        )
        if not hot_count:
            yield _compare_candidates(index_df, probe_df, join_keys)
            return
        if num_segments == segment_counts[-1]:
            yield _compare_in_tiles(
                index_df, probe_df, hot_signatures, join_keys, crowded_texts
            )
            return
        yield _compare_candidates(
            *(
                lookup_join(df, hot_signatures, join_keys, "left_anti")
                for df in (index_df, probe_df)
            ),
            join_keys,
        )
        texts = stage(
            lookup_join(probe_df, hot_signatures, join_keys, "left_semi")
            .drop("signature")
            .distinct(),
            "texts",
        )


def _compare_in_tiles(
    index_df: DataFrame,
    probe_df: DataFrame,
    hot_signatures: DataFrame,
    join_keys: Sequence[str],
    texts_per_tile: int,
) -> DataFrame:
    """Compare candidates with a salted join, spreading signatures still hot at the finest level across tasks."""
    num_tiles = ceil_div(F.coalesce("count", F.lit(1)), texts_per_tile)
    index_df = lookup_join(index_df, hot_signatures, join_keys).withColumn(
        "tile", F.pmod(F.xxhash64("text_id"), num_tiles)
    )
    probe_df = lookup_join(probe_df, hot_signatures, join_keys).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return _compare_candidates(
        index_df.drop("count"), probe_df.drop("count"), [*join_keys, "tile"]
    )


def _list_signature_variants(num_segments: int) -> list[tuple[int, int, int, int]]:
    """List the signature variants needed to match a text against texts of equal or shorter length.

    Each variant holds the two omitted segments, the length difference, and the offset by which an edit in
    the first omitted segment shifts the text between the two. Two edits in one segment are covered by also
    omitting an adjacent segment, which leaves nothing between them to shift.
    """
    return [
        (first, second, length_diff, shift)
        for first, second in combinations(range(num_segments), 2)
        for length_diff in range(MAX_EDITS + 1)
        for shift in ([0] if second == first + 1 else range(length_diff - 1, 2))
    ]


def _with_signatures(
    texts: DataFrame, num_segments: int, variants: Sequence[tuple[int, int, int, int]]
) -> DataFrame:
    """Explode each text into one row per variant and add its ``signature``."""
    exploded = texts.selectExpr(
        "*",
        f"inline(array({', '.join(map(str, variants))})) AS (one, two, shorter_by, shift)",
    )
    length = F.length("text") - F.col("shorter_by")

    def segment_start(segment_index: Column) -> Column:
        return F.floor(length * segment_index / num_segments).cast("int")

    first, second = F.col("one"), F.col("two")
    prefix = F.left("text", segment_start(first))
    middle = F.substr(
        "text",
        segment_start(first + 1) + 1 + F.col("shift"),
        segment_start(second) - segment_start(first + 1),
    )
    suffix = F.right("text", length - segment_start(second + 1))
    return exploded.select(
        *texts.columns,
        F.xxhash64(length, first, second, prefix, middle, suffix).alias("signature"),
    )


def _compare_candidates(
    index_df: DataFrame, probe_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    other_df = probe_df.withColumnsRenamed(
        {"text_id": "other_id", "text": "other_text"}
    )
    is_ordered_pair = (F.col("text_id") < F.col("other_id")) | (
        F.length("text") < F.length("other_text")
    )
    # Force a sort-merge join: Spark's size estimate ignores the signatures per text, so a broadcast is unsafe.
    candidates = (
        index_df.hint("merge").join(other_df, list(join_keys)).filter(is_ordered_pair)
    )
    return candidates.select(
        F.least("text_id", "other_id").alias("left_text"),
        F.greatest("text_id", "other_id").alias("right_text"),
        F.levenshtein("text", "other_text", MAX_EDITS).alias("edits"),
    ).filter(F.col("edits") >= 0)


def _expand_to_row_pairs(text_pairs: DataFrame, tiles: DataFrame) -> DataFrame:
    """Expand text pairs to row pairs by tile, so that a heavily duplicated text is spread across tasks.

    A text without tiles has a single row, whose ``id`` is the ``text_id``.
    """
    with_left_ids = text_pairs.join(
        tiles.toDF("left_text", "left_ids"), "left_text", "left"
    )
    with_both_ids = with_left_ids.join(
        tiles.toDF("right_text", "right_ids"), "right_text", "left"
    )
    pairs = (
        with_both_ids.repartition(tiles.sparkSession.sparkContext.defaultParallelism)
        .withColumn("one", F.explode(F.coalesce("left_ids", F.array("left_text"))))
        .withColumn("other", F.explode(F.coalesce("right_ids", F.array("right_text"))))
    )
    unique_pairs = pairs.filter((F.col("edits") > 0) | (F.col("one") < F.col("other")))
    return unique_pairs.select(
        F.least("one", "other").alias("left_id"),
        F.greatest("one", "other").alias("right_id"),
        "edits",
    )
