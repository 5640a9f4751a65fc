"""Shared utilities for document operators.

A document table has ``doc_id`` and ``text`` columns. Unless an operator states otherwise:

* null text is treated as empty, and words are delimited by ASCII whitespace;
* ``doc_id`` may be duplicated or null. Each input row produces one output row, and equal rows get equal results;
* null ids sort last;
* other columns may have any name and are never read. Empty input produces an empty result.

Operators that return documents nest each input row in a ``document`` struct alongside their own columns to avoid name
collisions. ``unwrap_documents`` flattens such a result back into a document table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

MAX_LONG = 2**63 - 1
# Odd multiplier (2**64 divided by the golden ratio) used to combine word hashes into window hashes.
WINDOW_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Python objects use far more memory than Arrow values, so convert only this many rows of a batch at a time.
CONVERSION_BATCH_ROWS = 64


def sanitised_text() -> Column:
    """Return the text with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, which Python splits on exactly the ASCII whitespace that delimits words."""
    return sanitised_text().cast("binary")


def row_key(*extra_cols: Column | str) -> Column:
    """Build a ``key`` for joining results back to input rows, even if an id is null or shared by different texts."""
    version = F.xxhash64(
        *extra_cols, F.coalesce(F.col("text").cast("string"), F.lit(""))
    )
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), version.alias("version")
    ).alias("key")


def document_struct() -> Column:
    return F.struct("*").alias("document")


def unwrap_documents(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Flatten the ``document`` struct. If given, ``text`` replaces non-null text and ``n_chars`` is updated."""
    document = F.col("document")
    if text is not None:
        df = df.select("document", text.alias("text"))
        document_schema = df.schema["document"].dataType
        is_changed = F.col("text") != document["text"]
        updates = {"text": F.col("text")}
        if "n_chars" in document_schema.names:
            updates["n_chars"] = F.length("text")
        for name, value in updates.items():
            new_value = F.when(is_changed, value.cast(document_schema[name].dataType))
            document = document.withField(
                name, new_value.otherwise(F.col("document")[name])
            )
    return df.select(document.alias("document")).select("document.*")


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap the row-level ``func`` in a UDF that transfers inputs and results in Arrow batches."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), CONVERSION_BATCH_ROWS):
            values = (
                column.slice(start, CONVERSION_BATCH_ROWS).to_pylist()
                for column in columns
            )
            results.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, spark_type)


def word_count() -> Column:
    return make_row_udf(lambda text: len(text.split()), "bigint")(text_bytes())


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Combine word hashes into one signed hash per sliding window of ``window_size`` words."""
    n_windows = max(0, len(word_hashes) - window_size + 1)
    window_hashes = word_hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= WINDOW_MULTIPLIER
        window_hashes += word_hashes[offset : offset + n_windows]
    return window_hashes.view(np.int64)


def coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ``length`` positions, marking those covered by any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0


def task_count(spark: SparkSession) -> int:
    """Return the partition count for a compute-heavy stage on small input, which AQE would otherwise over-coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
