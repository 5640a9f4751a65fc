r"""Format conversations for training using only native Spark expressions.

A block is ``<|im_start|>role\ntext<|im_end|>\n``. Consecutive turns with the same role share a block, separated by
``<|im_sep|>``. Every special token starts with ``<|``. In texts and roles, ``<|`` is escaped as ``<\|``, which is
itself escaped as ``<\\|``, and so on. This prevents special token injection and keeps the formatting reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
# Placeholder for a newline inside a role, where a literal newline would terminate the header.
ROLE_BREAK = "<|nl|>"


def format_chats(
    turns_df: DataFrame, loss_role: str = "assistant", turns_per_example: int = 1024
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``: the code point ranges (zero-based, end
    exclusive) containing the texts of ``loss_role``. Each conversation produces one example with ``part`` 0, unless its
    turn numbers reach ``turns_per_example``. It is then split into parts of that many turn numbers, so that no task
    has to collect an unbounded conversation.

    A null text or role is treated as empty. Rows with a null ``conv_id`` form one conversation. Rows with a null
    ``turn`` come last, in a null part. Rows with the same turn number are all retained, ordered by role and text.
    Other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    turn = F.col("turn").cast("long")
    examples_df = turns_df.groupBy(
        "conv_id", F.floor(turn / turns_per_example).alias("part")
    ).agg(F.sort_array(F.collect_list(F.struct(turn, role, text))).alias("turns"))
    segments = F.flatten(F.transform(merge_turns(F.col("turns")), _block_to_segments))
    return examples_df.withColumn("segments", segments).select(
        "conv_id",
        "part",
        F.array_join("segments.text", "").alias("formatted"),
        _compute_loss_spans(F.col("segments"), loss_role).alias("loss_spans"),
    )


def merge_turns(turns: Column) -> Column:
    """Merge consecutive same-role turns of an ordered array into blocks of ``role`` and ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        last_block = F.try_element_at(blocks, F.lit(-1))
        extended_block = last_block.withField(
            "texts", F.concat(last_block["texts"], F.array(turn["text"]))
        )
        new_block = F.struct(
            turn["role"].alias("role"), F.array(turn["text"]).alias("texts")
        )
        merged = F.concat(
            F.slice(blocks, 1, F.size(blocks) - 1), F.array(extended_block)
        )
        return F.when(last_block["role"] == turn["role"], merged).otherwise(
            F.concat(blocks, F.array(new_block))
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example back into turns of ``role`` and ``text``."""

    def parse_block(parts: Column) -> Column:
        role = unescape(F.replace(parts[0], F.lit(ROLE_BREAK), F.lit("\n"))).alias(
            "role"
        )
        texts = F.split(F.substring_index(parts[1], END, 1), re.escape(SEPARATOR))
        return F.transform(
            texts, lambda text: F.struct(role, unescape(text).alias("text"))
        )

    blocks = F.array_remove(F.split(formatted, re.escape(START)), "")
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: F.split(block, "\n", 2)), parse_block
        )
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return F.transform(
        loss_spans,
        lambda span: unescape(
            F.substr(formatted, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def _block_to_segments(block: Column) -> Column:
    """Split a block into ordered ``text`` segments. ``speaker`` is set for content and null for control segments."""

    def control_segment(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(None).cast("string").alias("speaker"))

    def turn_to_segments(text: Column, index: Column) -> Column:
        content = F.struct(escape(text).alias("text"), block["role"].alias("speaker"))
        return F.array(
            control_segment(F.when(index == 0, header).otherwise(SEPARATOR)), content
        )

    header = F.concat(
        F.lit(START),
        F.replace(escape(block["role"]), F.lit("\n"), F.lit(ROLE_BREAK)),
        F.lit("\n"),
    )
    return F.concat(
        F.flatten(F.transform(block["texts"], turn_to_segments)),
        F.array(control_segment(F.lit(END))),
    )


def _compute_loss_spans(segments: Column, role: str) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["at"] + F.length(segment["text"])
        extended_spans = F.concat(
            acc["spans"], F.array(F.struct(acc["at"].alias("start"), end.alias("end")))
        )
        spans = F.when(segment["speaker"] == role, extended_spans).otherwise(
            acc["spans"]
        )
        return F.struct(end.alias("at"), spans.alias("spans"))

    initial = F.struct(
        F.lit(0).alias("at"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc["spans"])
