"""Tokenize conversations into token ids with a loss mask.

Each conversation is rendered in full and encoded once, tracking token byte offsets. The loss spans and the token
spans are both sorted, so binary search finds the tokens of each turn.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. The delimiters are special tokens, so no token
crosses a text boundary. Roles and texts are escaped by adding a backslash between any ``<`` and ``|`` separated by
zero or more backslashes. This prevents special token injection, and :func:`unescape` reverses it exactly.
"""

import re
from base64 import b64decode
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm import arrays
from rollbook.llm.columns import null_to_empty
from rollbook.operators.joins import lookup_join
from rollbook.operators.ordered import order_within_groups
from rollbook.sources.scratch import stage, stage_with_count

# Chat template delimiters.
START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"
# Special token ids follow the vocabulary ids, with the first reserved for the end-of-text token.
SPECIAL_TOKENS = ("<|endoftext|>", START, SEPARATOR, END)
# The standard byte-level BPE pattern, with whitespace runs capped because unbounded ones overflow the regex engine.
PRE_TOKENIZER_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s{1,100000}(?!\S)|\s+"

PART_BYTES = 512 << 10
_ENCODED_SCHEMA = "formatted string, input_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """Escape text so that it contains no ``<|`` sequence."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Parse a rendered conversation into one ``(role, text)`` pair per turn."""
    turns = (
        turn.removeprefix(START).split(SEPARATOR) for turn in formatted.split(END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


class ChatEncoder:
    """Apply the chat template and a byte-level BPE tokenizer built from the contents of a ``tiktoken`` rank file.

    The loss mask covers the text of ``trained_roles`` turns, plus their end tokens if ``learn_to_stop`` is set.
    ``pre_tokens`` is the pre-tokenizer pattern the vocabulary was trained with. It must match every character.
    """

    def __init__(
        self,
        rank_file: bytes,
        trained_roles: Collection[str] = ("assistant",),
        learn_to_stop: bool = False,
        pre_tokens: str = PRE_TOKENIZER_PATTERN,
    ) -> None:
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        special_ids = {
            token: token_id
            for token_id, token in enumerate(SPECIAL_TOKENS, max(ranks.values()) + 1)
        }
        self.tokenizer = tiktoken.Encoding(
            "chat",
            pat_str=pre_tokens,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        self.trained_roles = frozenset(trained_roles)
        self.learn_to_stop = learn_to_stop
        self._token_bytes = np.zeros(self.tokenizer.n_vocab, np.int32)
        self._token_bytes[[*ranks.values(), *special_ids.values()]] = [
            len(token) for token in (*ranks, *special_ids)
        ]

    def encode(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered conversation, its token ids and its loss mask."""
        formatted, loss_spans = self._render(turns)
        input_ids, offsets = self._encode_with_offsets(formatted)
        starts = np.searchsorted(offsets[1:], loss_spans[:, 0], "right")
        ends = np.searchsorted(offsets[:-1], loss_spans[:, 1])
        loss_mask = np.zeros(len(input_ids), bool)
        for start, end in zip(starts, ends):
            loss_mask[start:end] = True
        return formatted, input_ids, loss_mask

    def decode(self, input_ids: np.ndarray) -> str:
        """Decode token ids into rendered text."""
        return self.tokenizer.decode(input_ids.tolist())

    def trained_texts(self, input_ids: np.ndarray, loss_mask: np.ndarray) -> list[str]:
        """Return the unescaped text of each contiguous run of tokens where ``loss_mask`` is true."""
        boundaries = np.flatnonzero(np.diff(loss_mask, prepend=False, append=False))
        return [
            unescape(self.decode(input_ids[start:end]))
            for start, end in boundaries.reshape(-1, 2)
        ]

    def _render(self, turns: Iterable[tuple[str, str]]) -> tuple[str, np.ndarray]:
        """Return the rendered conversation and the half-open UTF-8 byte spans that contribute to the loss."""
        rendered, loss_spans = bytearray(), []
        for role, text in turns:
            rendered += (START + escape(role) + SEPARATOR).encode()
            start = len(rendered)
            rendered += (escape(text) + END).encode()
            if role in self.trained_roles:
                loss_spans.append(
                    (
                        start,
                        (
                            len(rendered)
                            if self.learn_to_stop
                            else len(rendered) - len(END)
                        ),
                    )
                )
        return rendered.decode(), np.array(loss_spans, np.int64).reshape(-1, 2)

    def _encode_with_offsets(self, formatted: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and byte offsets. Each byte is in exactly one token, so offsets are cumulative lengths."""
        input_ids = self.tokenizer.encode_to_numpy(
            formatted, allowed_special="all"
        ).astype(np.int32)
        offsets = arrays.sizes_to_offsets(self._token_bytes[input_ids])
        if offsets[-1] != len(formatted.encode()):
            raise ValueError(
                "pre_tokens skips characters, so the mask would not fit the tokens"
            )
        return input_ids, offsets


def format_chats(
    turns_df: DataFrame, encoder: ChatEncoder, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Encode each conversation, returning its ``conv_id``, ``formatted`` text, ``input_ids`` and ``loss_mask``.

    ``turns_df`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every row is a turn,
    including duplicates. Turns are ordered by ``turn`` (nulls last), then by role and text. Null roles and texts are
    treated as empty strings, and rows with a null ``conv_id`` form a single conversation.

    A conversation of up to ``part_bytes`` yields one row, with ``part`` 0 and ``is_whole`` true. Longer ones are split
    at turn boundaries into rows of about that size, so they can be encoded in parallel. Concatenating those rows in
    ``part`` order gives exactly the text, tokens and mask of the unsplit conversation.
    """
    df = turns_df.select(
        "conv_id",
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    turn_bytes = (
        F.octet_length("role").cast("bigint")
        + F.octet_length("text")
        + len(START + SEPARATOR + END)
    )
    sizes_df = df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("size"))
    long_chats_df, long_chat_count = stage_with_count(
        sizes_df.filter(F.col("size") > part_bytes), "long-chats"
    )

    unsplit_df = lookup_join(df, long_chats_df, ["conv_id"], "left_anti").withColumn(
        "part", F.lit(0).cast("bigint")
    )
    parts_df = _collect_turns(unsplit_df).withColumn("is_whole", F.lit(True))
    if long_chat_count:
        # The arrival column only spreads duplicate rows across slices. Their relative order cannot affect the result.
        long_chat_turns_df = lookup_join(df, long_chats_df, ["conv_id"], "left_semi")
        numbered_df = stage(
            long_chat_turns_df.withColumn("arrival", F.monotonically_increasing_id()),
            "long-turns",
        )
        ordered = order_within_groups(
            numbered_df,
            ["conv_id"],
            [F.asc_nulls_last("turn"), "role", "text", "arrival"],
        )
        offsets_df = ordered.with_running_totals(end=turn_bytes).rows
        split_df = offsets_df.withColumn(
            "part", F.floor((F.col("end") - turn_bytes) / part_bytes)
        )
        parts_df = parts_df.union(
            _collect_turns(split_df).withColumn("is_whole", F.lit(False))
        )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chats in batches:
            turn_offsets = arrays.sizes_to_offsets(chats.value_lengths().to_numpy())
            byte_offsets = arrays.to_byte_buffer(chats.flatten().field("text"))[1][
                turn_offsets
            ]
            for chunk in arrays.bounded_slices(byte_offsets, PART_BYTES):
                chat_turns = (
                    [(turn["role"], turn["text"]) for turn in chat]
                    for chat in chats[chunk].to_pylist()
                )
                formatted, input_ids, loss_mask = map(
                    pa.array, zip(*map(encoder.encode, chat_turns))
                )
                yield arrays.to_struct_array(
                    formatted=formatted, input_ids=input_ids, loss_mask=loss_mask
                )

    encoded_df = parts_df.withColumn(
        "encoded", F.arrow_udf(encode, _ENCODED_SCHEMA)("turns")
    )
    return encoded_df.select("conv_id", "part", "is_whole", "encoded.*")


def _collect_turns(df: DataFrame) -> DataFrame:
    role = F.make_valid_utf8("role").alias("role")
    text = F.make_valid_utf8("text").alias("text")
    turn = F.struct(F.col("turn").isNull().alias("is_last"), "turn", role, text)
    return df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
