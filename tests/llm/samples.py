"""Sample document DataFrames and test helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = "key document size count kept fingerprint spans copies ticket length offset row a.b `q".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = False
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (row[0], row[1], None, (*row, "web")[2], row[1] and len(row[1]) or None)
        for row in rows
    ]
    docs = spark.createDataFrame(
        full_rows,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return docs.select(
        "*",
        *(F.lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES if clashing),
    )


def build_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, unusual whitespace, and duplicate rows and IDs."""
    shared_text = generate_text(1, 40)
    return [
        (1, shared_text, "a"),
        (1, shared_text, "a"),
        (2, None, "a"),
        (3, "", None),
        (4, " \t\r\n\x0b\x0c ", "b"),
        (5, generate_text(2, 60_000), "b"),
        (6, "one word still\x1fone 😀 İ ΟΔΟΣ é \x01 <|endoftext|> <|ENDOFTEXT|>", "b"),
        (7, generate_text(3, 30), None),
        (7, f"{generate_text(4, 20)}\n{shared_text}", "c"),
        (None, shared_text, "c"),
        (None, generate_text(5, 25), None),
        (-8, "echo " * 50, "a"),
    ]


def stored(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *(
                column.to_pylist()
                for column in pq.read_table(f"{data_dir}/{table}.parquet").select(
                    columns
                )
            )
        )
    )
