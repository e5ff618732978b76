"""Decode tokenized conversations to audit a model's inputs and training targets."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.chat import ChatEncoder, parse

_METRICS_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ROWS_PER_BATCH = 1000


def audit_chats(chats_df: DataFrame, encoder: ChatEncoder) -> DataFrame:
    """Compute one row of metrics per ``conv_id`` in ``format_chats`` output, using only token ids and loss masks.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text selected by the mask, and ``formatted_chars`` is the full rendered length.
    The parts of a long conversation are streamed in order, because a digest cannot be merged from partial results.
    """
    schema = StructType.fromDDL(
        f"conv_id {chats_df.schema['conv_id'].dataType.simpleString()}, {_METRICS_SCHEMA}"
    )
    audit = partial(_audit_batches, encoder, to_arrow_schema(schema))
    parts_df = chats_df.drop("formatted")
    sorted_parts_df = (
        parts_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        parts_df.where("is_whole")
        .mapInArrow(audit, schema)
        .union(sorted_parts_df.mapInArrow(audit, schema))
    )


def _audit_batches(
    encoder: ChatEncoder, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in batches
        for part in zip(batch["conv_id"], batch["input_ids"], batch["loss_mask"])
    )
    rows = (
        (
            conv_id,
            *_compute_metrics(
                encoder,
                (
                    (np.asarray(ids.values), np.asarray(mask.values))
                    for _, ids, mask in group
                ),
            ),
        )
        for conv_id, group in groupby(parts, lambda part: part[0].as_py())
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _compute_metrics(
    encoder: ChatEncoder, parts: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for input_ids, loss_mask in parts:
        formatted = encoder.decode(input_ids)
        formatted_chars += len(formatted)
        for role, text in parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            turn_count += 1
        for text in encoder.trained_texts(input_ids, loss_mask):
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        turn_count,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
