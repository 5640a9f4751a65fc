"""Call a language model on the executors for each row of a DataFrame.

A model is any picklable callable ``model(system, user, temperature, max_tokens) -> str``. The library includes two
offline models but no API client.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Model = Callable[..., str]


def call_model(
    df: DataFrame,
    model: Model,
    system: str,
    user: Column,
    temperature: float,
    max_tokens: int,
    context: Sequence[str] = (),
    calls_per_task: int = 1,
) -> DataFrame:
    """Add a ``reply`` column with the model's response to each row's ``user`` message, or null for a null message.

    A failed call leaves ``reply`` null and records the exception in ``model_error``. Skipped rows keep their existing
    ``model_error``. The ``context`` columns are passed to the model as keyword arguments. For a remote model, increase
    ``calls_per_task`` to make concurrent calls. Calls are expensive and may be non-deterministic, so write the result
    before reusing it.
    """

    def process_request(request: dict) -> tuple[str | None, str | None]:
        message = request.pop("_message")
        prior_error = request.pop("model_error")
        if message is None:
            return None, prior_error
        try:
            return (
                model(system, message, temperature, max_tokens, **request)
                .encode(errors="replace")
                .decode(),
                None,
            )
        except Exception as error:
            return (
                None,
                f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                requests = batch.select(
                    ["_message", "model_error", *context]
                ).to_pylist()
                results = list(
                    pool.map(process_request, requests)
                    if calls_per_task > 1
                    else map(process_request, requests)
                )
                batch = batch.drop_columns(["_message", "model_error"])
                for i, name in enumerate(("reply", "model_error")):
                    batch = batch.append_column(
                        name, pa.array([result[i] for result in results], pa.string())
                    )
                yield batch

    prior_error_col = (
        F.col("model_error")
        if "model_error" in df.columns
        else F.lit(None).cast("string")
    )
    schema = (
        StructType(list(df.drop("model_error").schema))
        .add("reply", "string")
        .add("model_error", "string")
    )
    return df.withColumns(
        {"_message": user, "model_error": prior_error_col}
    ).mapInArrow(process_batches, schema)


def recorded_reply(
    system: str, user: str, temperature: float, max_tokens: int, model_reply: str | None
) -> str:
    """Replay a logged model reply. Use with ``context=["model_reply"]`` to rerun questions without new calls."""
    if model_reply is None:
        raise LookupError("no reply was recorded")
    return model_reply


def template_answer(system: str, user: str, temperature: float, max_tokens: int) -> str:
    """Answer offline from a template: describe the first row, main metric first, then the metric's range."""
    rows = json.loads(user.rpartition("\n")[2])
    if not rows:
        return "I found no records for that. Your phone may not have exported any for that time."

    numeric_cols = [
        name for name, value in rows[0].items() if type(value) in (int, float)
    ]
    # Assume the query lists grouping keys first and metrics last.
    metric_col = numeric_cols[-1] if numeric_cols else None
    column_names = sorted(rows[0], key=lambda name: name != metric_col)
    phrases = [
        f"{name.replace('_', ' ')} is {_format_value(rows[0][name])}"
        for name in column_names
    ]
    opening = f"Your {', '.join(phrases)}." if phrases else "I found matching records."
    values = [
        row[metric_col] for row in rows if type(row.get(metric_col)) in (int, float)
    ]
    if len(values) > 1:
        return f"{opening} Over {len(values)} entries it ranges from {_format_value(min(values))} to {_format_value(max(values))}."
    return f"{opening} That comes from {'the only entry' if len(rows) == 1 else 'the first of several entries'}."


def _format_value(value: object) -> str:
    if value is None:
        return "not recorded"
    return (
        f"{value:,.1f}".removesuffix(".0")
        if type(value) in (int, float)
        else str(value)
    )
