"""Exact substring deduplication: remove every passage that repeats in a corpus, using a distributed suffix sort.

Emitting a window of bytes for every suffix would shuffle hundreds of times the corpus size. Instead, a suffix is
shuffled only if it starts at an anchor (see :mod:`rollbook.llm.anchors`) and shares its prefix (``lead``) with another
suffix. It carries just the bytes ``ahead`` of it and ``behind`` it that its windows need. This misses no repeats, and
window equality is never decided by hashes.

Suffixes are range-partitioned by prefix using sampled splitters, and each task splits its partition into buckets of
bounded size. Each bucket is sorted forwards and backwards with multikey quicksort, and two windows are equal if their
common prefix is long enough in both orders. A very common passage has a **hot prefix** (``is_crowded``), which is split
across many buckets by the bytes that follow it. Its windows that could have a match across a bucket boundary are
deduplicated and deferred to the next pass, where buckets are split by the preceding bytes.

A passage of many short words may be shorter than the byte window. To report these, the same sort runs over each text's
words, encoded as 64-bit hashes. This is the only place where a hash collision could cause a false match.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm import arrays
from rollbook.llm.anchors import find_anchors, get_prefix_length
from rollbook.llm.columns import (
    SPANS_TYPE,
    chunks,
    merge_spans,
    null_to_empty,
    pack_rows,
    apply_text_udf,
    unpack_rows,
)
from rollbook.llm.string_sort import SortedStrings
from rollbook.llm.words import NON_SPACE, split_words
from rollbook.operators.joins import lookup_join
from rollbook.sources.scratch import own_scratch, scratch_path, stage, write_counted

WINDOW = 400
BUCKET_BYTES = 16 << 20

# A prefix is hot if its suffixes fill more than this fraction of a bucket.
_HOT_PREFIX_FRACTION = 1 / 128
# Positions of a suffix in its text. In a periodic run it recurs throughout the range from ``first`` to ``last``.
_POSITION_RANGES_TYPE = "array<struct<first: bigint, last: bigint>>"
_POSITION_RANGES_ARROW_TYPE = pa.list_(
    pa.struct({"first": pa.int64(), "last": pa.int64()})
)
_HASH_BYTES = 8


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    word_window: int | None = None,
) -> DataFrame:
    """Add ``removed_spans``, the repeated UTF-8 byte ranges of each text, and ``kept_bytes``, the remaining bytes.

    A byte is removed if it is in a run of ``window`` bytes that also occurs elsewhere, in the same or another row,
    overlaps included. Every occurrence is removed, and duplicate rows count as repeats. Null and shorter texts have no
    removals. Spans are half-open, merged and sorted; they may split a character, so ``kept_bytes`` is binary.

    If ``word_window`` is set, also add ``repeated_word_spans``: the positions of words in runs of that many words that
    repeat by the same rule. These are for reporting only and do not affect what is removed. Words are split on ASCII
    whitespace and compared with A to Z lowercased.
    """
    if window < 1:
        raise ValueError("window must be positive")
    if word_window is not None and word_window < 1:
        raise ValueError("word_window must be positive")
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("hash"))
    texts = docs.select(key.alias("key"), _as_bytes(F.col(text_column)).alias("bytes"))
    if word_window:
        word_hashes = docs.select(
            key.alias("key"),
            apply_text_udf(_hash_words, text_column, "binary").alias("bytes"),
        )
        word_spans = _find_word_spans(word_hashes, word_window, bucket_bytes)
        spans = stage(
            _find_spans(texts, window, bucket_bytes).join(word_spans, "key", "full"),
            "both-spans",
        )
        extra_columns = {
            "repeated_word_spans": F.coalesce("word_spans", F.array().cast(SPANS_TYPE))
        }
    else:
        spans = _find_spans(texts, window, bucket_bytes)
        extra_columns = {}

    # Only texts with spans to remove are sent to the Python worker.
    text_bytes = _as_bytes(F.col("row")[text_column])
    removed_spans = F.col("spans")
    remaining_bytes = F.arrow_udf(_remove_spans, "binary")(
        F.when(removed_spans.isNotNull(), text_bytes), removed_spans
    )
    return unpack_rows(
        lookup_join(pack_rows(docs, key=key), spans, ["key"]),
        removed_spans=F.coalesce(removed_spans, F.array().cast(SPANS_TYPE)),
        kept_bytes=F.coalesce(remaining_bytes, text_bytes),
        **extra_columns,
    )


def _as_bytes(text: Column) -> Column:
    return null_to_empty(text).cast("binary")


def _hash_words(texts: pa.Array) -> pa.Array:
    """Encode each text as the concatenated hashes of its words."""
    words = split_words(texts, NON_SPACE)
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, vocabulary)), np.uint64)[
        words.ids
    ]
    return pa.array(
        (row.tobytes() for row in np.split(hashes, words.offsets[1:-1])),
        pa.binary(),
        size=len(texts),
    )


def _find_spans(texts: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    bucket_size = max(bucket_bytes // (2 * window), 1)
    return _find_repeated_spans(
        _find_candidate_suffixes(texts, window, bucket_size), window, bucket_size
    )


def _find_word_spans(
    word_hashes: DataFrame, word_window: int, bucket_bytes: int
) -> DataFrame:
    """Return ``word_spans`` per ``key`` with repeats. Frees the sort's scratch files so only one sort uses the disk."""

    def to_word_span(span: Column) -> Column:
        # Round inwards: a repeat may extend a few bytes into the hashes of adjacent words that differ.
        start = F.ceil(span["start"] / _HASH_BYTES)
        end = F.floor(span["end"] / _HASH_BYTES)
        return F.struct(start.alias("start"), end.alias("end"))

    spark = word_hashes.sparkSession
    path = scratch_path(spark, "word-spans")
    with own_scratch(spark):
        byte_spans = _find_spans(word_hashes, word_window * _HASH_BYTES, bucket_bytes)
        word_spans = byte_spans.select(
            "key", F.transform("spans", to_word_span).alias("word_spans")
        )
        write_counted(word_spans, path)
    return spark.read.schema(word_spans.schema).parquet(path)


def _find_candidate_suffixes(
    texts: DataFrame, window: int, bucket_size: int
) -> DataFrame:
    """Return the anchored suffixes whose prefix hash occurs more than once."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    prefix_counts = stage(
        texts.mapInArrow(
            partial(_count_prefixes, window), f"{key_ddl}, lead bigint, count bigint"
        ),
        "leads",
    )
    repeated_prefixes = (
        prefix_counts.groupBy("lead")
        .agg(F.sum("count").alias("total"))
        .filter(F.col("total") > 1)
    )
    prefixes_by_key = (
        lookup_join(prefix_counts, repeated_prefixes, ["lead"], "inner")
        .groupBy("key")
        .agg(
            F.collect_set("lead").alias("leads"),
            F.collect_set(
                F.when(
                    F.col("total") > bucket_size * _HOT_PREFIX_FRACTION, F.col("lead")
                )
            ).alias("crowded_leads"),
        )
    )
    candidate_texts = lookup_join(
        texts, stage(prefixes_by_key, "repeated-leads"), ["key"], "inner"
    )
    schema = f"{key_ddl}, places {_POSITION_RANGES_TYPE}, is_crowded boolean, ahead binary, behind binary"
    return candidate_texts.mapInArrow(partial(_extract_suffixes, window), schema)


def _find_repeated_spans(
    suffixes: DataFrame, window: int, bucket_size: int
) -> DataFrame:
    """Return the merged ``spans`` for each ``key`` that has repeats."""
    prefix = F.substring("ahead", 1, get_prefix_length(window))
    tiebreaker = F.xxhash64("key", "places")
    columns = suffixes.columns
    schema = f"{suffixes.schema.toDDL()}, nearest bigint, farthest bigint"
    pass_results = []
    # A window still unresolved after two passes matches bucket-boundary suffixes in both directions. The number of
    # these depends on the bucket count, not the row count, so the last pass can keep each prefix in one bucket.
    for side in ("ahead", "behind", None):
        sort_keys = (
            [prefix, F.when(F.col("is_crowded"), F.struct(side, tiebreaker))]
            if side
            else [prefix]
        )
        sorted_suffixes = (
            stage(suffixes, "suffixes")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        compared = sorted_suffixes.mapInArrow(
            partial(_compare_partition, window, bucket_size, side), schema
        )
        pass_results.append(stage(compared, "compared"))
        suffixes = pass_results[-1].filter(F.col("ahead").isNotNull()).select(*columns)

    def to_byte_span(position_range: Column) -> Column:
        start = position_range["first"] - F.col("farthest")
        end = position_range["last"] - F.col("nearest") + window
        return F.struct(start.alias("start"), end.alias("end"))

    repeated = reduce(DataFrame.union, pass_results).filter(
        F.col("nearest").isNotNull()
    )
    raw_spans = repeated.groupBy("key").agg(
        F.flatten(F.collect_set(F.transform("places", to_byte_span))).alias("spans")
    )
    return stage(
        raw_spans.select("key", merge_spans(F.col("spans")).alias("spans")), "spans"
    )


def _count_prefixes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "bytes"):
        anchors = find_anchors(*arrays.to_byte_buffer(chunk["bytes"]), window)
        prefix_hashes = anchors.lead[np.lexsort((anchors.lead, anchors.text))]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(anchors.text) | arrays.run_start_mask(prefix_hashes)
        )
        counts = np.diff(run_starts, append=len(prefix_hashes))
        yield pa.record_batch(
            {
                "key": chunk["key"].take(anchors.text[run_starts]),
                "lead": prefix_hashes[run_starts],
                "count": counts,
            }
        )


def _extract_suffixes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct suffixes whose prefix hash is in ``leads``. The ``behind`` bytes are reversed."""
    for chunk in chunks(batches, "bytes"):
        data, offsets = arrays.to_byte_buffer(chunk["bytes"])
        anchors = find_anchors(data, offsets, window)
        content = data.tobytes()
        is_candidate = np.isin(anchors.lead, chunk["leads"].flatten().to_numpy())
        hot_flags = np.isin(anchors.lead, chunk["crowded_leads"].flatten().to_numpy())
        fields = (anchors.text, hot_flags, anchors.start, anchors.position, anchors.end)
        ranges_by_suffix = {}
        for row, is_hot, start, position, end in zip(
            *(memoryview(field[is_candidate]) for field in fields)
        ):
            ranges = ranges_by_suffix.setdefault(
                (row, is_hot, content[position:end], content[start:position][::-1]), []
            )
            text_position = position - offsets[row]
            if ranges and text_position - ranges[-1]["last"] <= window:
                ranges[-1]["last"] = text_position
            else:
                ranges.append({"first": text_position, "last": text_position})
        rows, hot_flags, ahead, behind = zip(*ranges_by_suffix)
        yield pa.record_batch(
            {
                "key": chunk["key"].take(np.array(rows)),
                "places": pa.array(
                    ranges_by_suffix.values(), _POSITION_RANGES_ARROW_TYPE
                ),
                "is_crowded": pa.array(hot_flags),
                "ahead": pa.array(ahead, pa.binary()),
                "behind": pa.array(behind, pa.binary()),
            }
        )


class _WindowRange:
    """Tracks each suffix's nearest and farthest marked window, by how many bytes before the anchor they start."""

    def __init__(self, count: int) -> None:
        self.nearest = np.full(count, -1)
        self.farthest = np.full(count, -1)

    @property
    def is_marked(self) -> np.ndarray:
        return self.nearest >= 0

    def mark(self, suffix_indices: np.ndarray, distance: int) -> None:
        self.nearest[suffix_indices[self.nearest[suffix_indices] < 0]] = distance
        self.farthest[suffix_indices] = distance


def _compare_partition(
    window: int, bucket_size: int, side: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare a partition's suffixes bucket by bucket. Only a hot prefix sorted by ``side`` may span buckets."""
    pending = []
    for batch in batches:
        remaining = pa.concat_batches([*pending, batch])
        while len(remaining) > (end := bucket_size):
            if not (side and remaining["is_crowded"][end].as_py()):
                prefixes = pc.binary_slice(
                    remaining["ahead"][end - 1 :], 0, get_prefix_length(window)
                )
                end += pc.equal(prefixes[1:], prefixes[0]).true_count
            if end == len(remaining):
                break
            yield _compare_bucket(remaining[:end], window, side)
            remaining = remaining[end:]
        pending = [remaining]
    yield from (_compare_bucket(bucket, window, side) for bucket in pending)


def _compare_bucket(
    bucket: pa.RecordBatch, window: int, side: str | None
) -> pa.RecordBatch:
    """Return each suffix's range of repeated windows, keeping only the bytes its unresolved windows need.

    All windows of a suffix overlap, so the outermost repeated windows cover the same bytes as the full set.
    """
    repeated, unresolved = _compare_windows(bucket, window, side)

    ahead = [None] * len(bucket)
    behind = [None] * len(bucket)
    for row in np.flatnonzero(unresolved.is_marked):
        ahead[row] = bucket["ahead"][row].as_py()[: window - unresolved.nearest[row]]
        behind[row] = bucket["behind"][row].as_py()[: unresolved.farthest[row]]
    output_columns = {
        **{name: bucket[name] for name in ("key", "places", "is_crowded")},
        "ahead": pa.array(ahead, pa.binary()),
        "behind": pa.array(behind, pa.binary()),
        "nearest": pa.array(repeated.nearest, mask=~repeated.is_marked),
        "farthest": repeated.farthest,
    }
    return pa.record_batch(output_columns).filter(
        repeated.is_marked | unresolved.is_marked
    )


def _compare_windows(
    bucket: pa.RecordBatch, window: int, side: str | None
) -> tuple[_WindowRange, _WindowRange]:
    """Return the windows repeated within the bucket, and the distinct hot-prefix windows at its boundaries."""
    prefix_length = get_prefix_length(window)
    ahead = bucket["ahead"].cast(pa.binary())
    behind = bucket["behind"].cast(pa.binary())
    forwards = SortedStrings(ahead)
    backwards = SortedStrings(
        pc.binary_join_element_wise(
            pc.binary_slice(ahead, 0, prefix_length), behind, b""
        )
    )
    first, last = (
        field.to_numpy() for field in pc.list_element(bucket["places"], 0).flatten()
    )
    repeats_within_text = (first != last) | (
        bucket["places"].value_lengths().to_numpy() > 1
    )
    is_hot = bucket["is_crowded"].to_numpy(zero_copy_only=False)

    repeated = _WindowRange(len(bucket))
    unresolved = _WindowRange(len(bucket))
    for distance in range(window - prefix_length + 1):
        eligible_rows = np.flatnonzero(
            (forwards.sizes >= window - distance)
            & (backwards.sizes >= prefix_length + distance)
        )
        forward_classes, forward_at_boundary = forwards.prefix_classes(
            eligible_rows, window - distance
        )
        backward_classes, backward_at_boundary = backwards.prefix_classes(
            eligible_rows, prefix_length + distance
        )
        window_keys = forward_classes << 32 | backward_classes
        sort_order = np.argsort(window_keys, kind="stable")
        is_first = arrays.run_start_mask(window_keys[sort_order])
        suffix_indices = eligible_rows[sort_order]
        is_unique = is_first & np.roll(is_first, -1)
        repeated.mark(
            suffix_indices[~is_unique | repeats_within_text[suffix_indices]], distance
        )
        if side:
            at_boundary = (
                forward_at_boundary if side == "ahead" else backward_at_boundary
            )
            unresolved.mark(
                suffix_indices[
                    is_first & at_boundary[sort_order] & is_hot[suffix_indices]
                ],
                distance,
            )
    return repeated, unresolved


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(offset for span in text_spans for offset in (span["start"], span["end"])),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
        )

    cleaned_texts = (
        remove_from_text(text.as_py(), text_spans.as_py()) if text.is_valid else None
        for text, text_spans in zip(texts, spans)
    )
    return pa.array(cleaned_texts, pa.binary(), size=len(texts))
