"""Finding and removing training documents that quote a benchmark.

Each task cuts its documents into shards, builds the suffix array of each shard's words, and looks up every suffix
of every benchmark item in it by binary search. The documents are never shuffled.

Words are runs of ASCII letters, digits and any characters beyond ASCII, with A to Z in lower case. The benchmark is
broadcast in blocks of at most ``block_bytes``, or of one larger item, with one pass over the documents per block.
Item ids are read as text, null as empty text, and rows with the same id are wordings of one item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm import arrays
from rollbook.llm.columns import (
    SPANS_TYPE,
    chunks,
    merge_spans,
    null_to_empty,
    pack_rows,
    apply_text_udf,
    unpack_rows,
)
from rollbook.llm.suffix_array import STOP, SuffixArray
from rollbook.llm.words import ALPHANUMERIC, Words, get_vocabulary_indices, split_words
from rollbook.sources.scratch import stage

WINDOW = 10
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 8 << 20
_OVERLAP_SCHEMA = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add each document's ``n_words``, the ``hit_spans`` of words that it quotes, and their sorted ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. A quote is ``window`` consecutive words of an item, or all words of a
    shorter one. Texts without words quote nothing and are quoted by nothing. Spans are half-open and merged.
    """
    searched = _compute_overlap(
        docs, benchmark, window, text_column, shard_bytes, block_bytes
    )
    return unpack_rows(
        searched,
        **{
            name: F.col("overlap")[name]
            for name in ("n_words", "hit_spans", "item_ids")
        },
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    text_column: str = "text",
) -> DataFrame:
    """The rows in which :func:`find_overlap` finds no quote, unchanged. An empty benchmark removes none."""
    searched = _compute_overlap(
        docs, benchmark, window, text_column, SHARD_BYTES, BLOCK_BYTES
    )
    return unpack_rows(searched.filter(F.size("overlap.item_ids") == 0))


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """For each suffix of each item, the longest verbatim match in any document, if it has ``min_words``.

    The columns are ``item_id``, ``item_start``, ``length``, and ``doc_id`` and ``doc_start`` of one place where the
    match stands. Positions count words from 0.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"),
        F.make_valid_utf8(null_to_empty(text_column)).alias("text"),
    )
    schema = f"item_id string, item_start bigint, length bigint, doc_id {texts.dtypes[0][1]}, doc_start bigint"
    passes = (
        stage(
            texts.mapInArrow(
                partial(_match_shards, block, max(min_words, 1), shard_bytes), schema
            ),
            "matches",
        )
        for block in _iter_benchmark_blocks(benchmark, block_bytes)
    )
    best = F.max(F.struct("length", "doc_id", "doc_start")).alias("best")
    by_suffix = reduce(DataFrame.union, passes).groupBy("item_id", "item_start")
    return by_suffix.agg(best).select("item_id", "item_start", "best.*")


@dataclass(frozen=True)
class _Sequence:
    """Texts as one sequence of tokens, with a stop after each text and in place of each word that no item has."""

    tokens: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words, vocabulary: pa.Array) -> "_Sequence":
        tokens = (get_vocabulary_indices(vocabulary, words.vocabulary) + 1)[words.ids]
        return cls(
            np.insert(tokens, words.offsets[1:], STOP),
            arrays.sizes_to_offsets(words.sizes + 1),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text in which each position lies, and the number of its word there."""
        texts = np.searchsorted(self.offsets, positions, "right") - 1
        return texts, positions - self.offsets[texts]


@dataclass(frozen=True)
class _Block:
    item_ids: pa.Array
    vocabulary: pa.Array
    items: _Sequence

    @classmethod
    def of(cls, item_ids: list[str], texts: list[str]) -> "_Block":
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        return cls(
            pa.array(item_ids, pa.string()),
            words.vocabulary,
            _Sequence.of(words, words.vocabulary),
        )


class _ShardSearch:
    """The longest match in one shard for every suffix of a block's items."""

    def __init__(self, texts: pa.Array, block: _Block) -> None:
        self.items = block.items
        self.docs = _Sequence.of(split_words(texts, ALPHANUMERIC), block.vocabulary)
        self.index = SuffixArray(self.docs.tokens)
        self.suffixes = np.flatnonzero(self.items.tokens != STOP)
        self.item, self.item_start = self.items.locate(self.suffixes)
        remaining = self.items.sizes[self.item] - self.item_start
        self.length, self.position = self.index.longest_matches(
            self.items.tokens, self.suffixes, remaining
        )

    def quotes(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each token of the shard lies in a quote, and the distinct pairs of document and quoted item."""
        needed = np.minimum(self.items.sizes[self.item], window)
        found = np.flatnonzero(self.length >= needed)
        first, count = self.index.occurrences(
            self.items.tokens, self.suffixes[found], needed[found]
        )
        # Windows with the same words have the same occurrences, which are listed only once.
        _, distinct, wording = np.unique(
            first << 32 | needed[found], return_index=True, return_inverse=True
        )
        starts = self.index.starts[
            arrays.concat_ranges(first[distinct], count[distinct])
        ]
        quoted = arrays.owners(count[distinct])
        ends = starts + needed[found][distinct][quoted]
        size = len(self.docs.tokens)
        is_hit = (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
            )
            > 0
        )

        quoted, docs = arrays.distinct_pairs(quoted, self.docs.locate(starts)[0])
        wording, items = arrays.distinct_pairs(wording, self.item[found])
        first_item, item_count = arrays.find_key_ranges(wording, quoted)
        return is_hit, *arrays.distinct_pairs(
            np.repeat(docs, item_count),
            items[arrays.concat_ranges(first_item, item_count)],
        )


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    text_column: str,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Packed rows with their ``overlap``, gathered block by block."""
    if window < 1:
        raise ValueError("window must be positive")
    nothing = F.struct(
        F.array().cast(SPANS_TYPE).alias("hit_spans"),
        F.array().cast("array<string>").alias("item_ids"),
    )
    rows = pack_rows(docs, overlap=nothing)
    gathered = F.struct(
        "found.n_words",
        merge_spans(F.concat("overlap.hit_spans", "found.hit_spans")).alias(
            "hit_spans"
        ),
        F.sort_array(F.array_union("overlap.item_ids", "found.item_ids")).alias(
            "item_ids"
        ),
    )
    for number, block in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        if number:
            # Otherwise the passes would run as one, and a task would hold every block.
            rows = stage(rows, "overlap")
        found = apply_text_udf(
            partial(_compute_shard_overlap, block, window),
            F.col("row")[text_column],
            _OVERLAP_SCHEMA,
            shard_bytes,
        )
        rows = rows.withColumn("found", found).select("row", gathered.alias("overlap"))
    return rows


def _iter_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[_Block]:
    """The items in blocks of bounded size. An empty benchmark is one empty block."""
    items = benchmark.select(
        null_to_empty(F.col("item_id").cast("string")), null_to_empty("text")
    )
    item_ids, texts, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        item_bytes = len(item_id.encode()) + len(text.encode()) + 1
        if texts and size + item_bytes > block_bytes:
            yield _Block.of(item_ids, texts)
            item_ids, texts, size = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        size += item_bytes
    yield _Block.of(item_ids, texts)


def _compute_shard_overlap(block: _Block, window: int, texts: pa.Array) -> pa.Array:
    search = _ShardSearch(texts, block)
    is_hit, quoting_docs, quoted_items = search.quotes(window)
    edge_docs, edges = search.docs.locate(
        np.flatnonzero(np.diff(is_hit, prepend=False))
    )
    return arrays.to_struct_array(
        n_words=search.docs.sizes,
        hit_spans=arrays.to_list_array(
            arrays.to_struct_array(start=edges[0::2], end=edges[1::2]),
            edge_docs[0::2],
            len(texts),
        ),
        item_ids=arrays.to_list_array(
            block.item_ids.take(quoted_items), quoting_docs, len(texts)
        ),
    )


def _match_shards(
    block: _Block, min_words: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a match only if it beats those in the task's earlier shards."""
    to_beat = np.full(len(block.items.tokens), min_words - 1)
    for shard in chunks(batches, "text", shard_bytes):
        search = _ShardSearch(shard["text"], block)
        better = search.length > to_beat[search.suffixes]
        to_beat[search.suffixes[better]] = search.length[better]
        docs, doc_starts = search.docs.locate(search.position[better])
        yield pa.record_batch(
            {
                "item_id": block.item_ids.take(search.item[better]),
                "item_start": search.item_start[better],
                "length": search.length[better],
                "doc_id": shard["doc_id"].take(docs),
                "doc_start": doc_starts,
            }
        )
