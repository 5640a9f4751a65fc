"""Test that chat formatting round-trips losslessly. All turns defined here are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from pulselake.llm.chat import format_chats, extract_loss_texts, parse_turns
from tests.llm.samples import stored

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def assert_round_trip(spark, rows: list[tuple], **options) -> None:
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS formatted", "3 AS turns"
    )
    formatted = F.col("formatted")
    examples = format_chats(turns, **options).orderBy(F.asc_nulls_last("part"))
    actual, expected = {}, {}
    for conv_id, parsed_turns, loss_texts in examples.select(
        "conv_id",
        parse_turns(formatted),
        extract_loss_texts(formatted, F.col("loss_spans")),
    ).collect():
        actual.setdefault(conv_id, []).extend(map(tuple, parsed_turns))
        assert loss_texts == [
            text for role, text in parsed_turns if role == "assistant"
        ]
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    assert actual == expected


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 2, "assistant", "<|im_end|>"),
        (1, 0, "user", "Hi 😀"),
        (1, 1, "assistant", "Yes"),
    ]
    [example] = format_chats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert example.formatted == (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nYes<|im_sep|><\\|im_end|><|im_end|>\n"
    )
    assert [example.formatted[start:end] for start, end in example.loss_spans] == [
        "Yes",
        "<\\|im_end|>",
    ]


def test_sample_conversations_round_trip(spark, sample_dir):
    assert_round_trip(
        spark, stored(sample_dir, "conversations", "conv_id", "turn", "role", "text")
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "😀",
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|nl|>",
        "assistant",
    ]

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    rows = [
        (
            n % 40,
            n,
            rng.choice(["user", "assistant", "assistant", generate_fuzz_text()]),
            generate_fuzz_text(),
        )
        for n in range(600)
    ]
    assert_round_trip(spark, rows)


def test_edge_case_rows(spark):
    duplicate_row = (1, 0, "assistant", "again")
    rows = [
        duplicate_row,
        duplicate_row,
        (1, 0, "assistant", None),
        (1, None, "user", "late"),
        (1, 5, None, "long " * 200_000),
    ]
    assert_round_trip(spark, [*rows, (None, 0, "user", ""), (2, None, None, None)])


def test_splits_long_conversation_into_parts(spark):
    rows = [(1, turn, "assistant", str(turn)) for turn in range(100)]
    assert_round_trip(spark, rows, turns_per_example=30)
    assert (
        format_chats(spark.createDataFrame(rows, SCHEMA), turns_per_example=30).count()
        == 4
    )


def test_empty_table(spark):
    assert_round_trip(spark, [])


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    examples = format_chats(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    plan = examples._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
