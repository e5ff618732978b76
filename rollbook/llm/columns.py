"""Shared column expressions for corpus operators, and text batching for Python UDFs."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import bounded_slices, to_byte_buffer

CHUNK_BYTES = 2 << 20
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def text_digest(text: str | Column) -> Column:
    """Return the 32-byte SHA-256 digest of a string."""
    return F.unhex(F.sha2(null_to_empty(text), 256))


def word_count(text: str | Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(null_to_empty(text), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: str | Column,
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of up to ``chunk_bytes``. An oversized text is passed alone, unsplit.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in bounded_slices(to_byte_buffer(texts)[1], chunk_bytes):
                yield func(texts[chunk])

    return F.arrow_udf(apply_in_chunks, result_type)(
        F.make_valid_utf8(null_to_empty(text))
    )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most ``max_bytes`` in ``column``. An oversized row gets its own chunk."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in bounded_slices(to_byte_buffer(batch[column])[1], max_bytes)
        )


def pack_rows(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct and add ``temp_columns`` alongside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items())
    )


def unpack_rows(df: DataFrame, **added: Column) -> DataFrame:
    """Expand the ``row`` struct and append the ``added`` columns, which replace any of the same name."""
    retained_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in retained_columns),
        *(value.alias(name) for name, value in added.items())
    )


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed_df = pack_rows(df, added=struct)
    return unpack_rows(
        packed_df,
        **{
            name: F.col("added")[name]
            for name in packed_df.schema["added"].dataType.names
        }
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    # With both arrays sorted, a merged span ends wherever the next start is greater than the current end.
    merged_starts = F.zip_with(
        starts,
        F.array_prepend(ends, -1),
        lambda start, prev_end: F.when(start > prev_end, start),
    )
    merged_ends = F.zip_with(
        ends,
        F.slice(starts, 2, F.size(spans)),
        lambda end, next_start: F.when(next_start.isNull() | (next_start > end), end),
    )
    return F.zip_with(
        F.array_compact(merged_starts),
        F.array_compact(merged_ends),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def total_length(spans: str | Column) -> Column:
    """Sum the lengths of half-open spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
