"""The assistant pipeline: generate SQL for each question, run it, and generate an answer from the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.assistant.models import Model, call_model
from pulselake.assistant.prompts import ANSWER_PROMPT, build_sql_prompt
from pulselake.assistant.questions import generate_sql
from pulselake.assistant.results import ROW_LIMIT
from pulselake.assistant.statements import run_statements
from pulselake.functions.text import strip_whitespace
from pulselake.registry import DEFAULT_DATABASE
from pulselake.sources.scratch import Scratch
from pulselake.sources.store import write_parquet

# Sampling settings for the answer generation model.
ANSWER_TEMPERATURE = 0.7
ANSWER_MAX_TOKENS = 300


def answer_questions(
    questions: DataFrame,
    sql_model: Model,
    answer_model: Model,
    output_dir: str,
    database: str = DEFAULT_DATABASE,
    prompt: str | None = None,
    context: Sequence[str] = (),
    calls_per_task: int = 1,
    row_limit: int = ROW_LIMIT,
) -> DataFrame:
    """Answer each question (``question_id``, ``subject_id``, ``question``) from that subject's rows in ``database``.

    Writes and returns the ``answers`` table in ``output_dir``. ``status`` is ``ok``, ``no_question`` or ``error``.
    A failure at any step affects only that question and is reported in ``error``, with any model exception in
    ``model_error``. Invalid SQL is never repaired. Each subject's result is limited to ``row_limit`` rows.
    """
    prompt = prompt or build_sql_prompt(database=database)
    inputs = questions.select("question_id", "subject_id", "question", *context)
    with Scratch(questions.sparkSession) as scratch:
        queries = scratch.keep(
            generate_sql(inputs, sql_model, prompt, context, calls_per_task)
        )
        answers = generate_answer(
            run_statements(queries, database, scratch, row_limit),
            answer_model,
            calls_per_task,
        )
        is_ok = F.col("error").isNull()
        status = (
            F.when(F.col("question").isNull(), "no_question")
            .when(is_ok, "ok")
            .otherwise("error")
        )
        report = answers.select(
            "question_id",
            "subject_id",
            "question",
            "sql",
            status.alias("status"),
            F.when(is_ok, F.col("row_count")).alias("row_count"),
            "answer",
            "error",
            "model_error",
        )
        return write_parquet(report, f"{output_dir}/answers")


def generate_answer(
    samples: DataFrame, model: Model, calls_per_task: int = 1
) -> DataFrame:
    """Generate an ``answer`` from each ``question`` and ``sample_json``. Rows with an ``error`` skip the model call."""
    message = F.concat(
        F.lit("They asked: "), "question", F.lit("\nRows:\n"), "sample_json"
    )
    repartitioned = samples.repartition(
        samples.sparkSession.sparkContext.defaultParallelism, "question_id"
    )
    replies = call_model(
        repartitioned,
        model,
        ANSWER_PROMPT,
        F.when(F.col("error").isNull(), message),
        ANSWER_TEMPERATURE,
        ANSWER_MAX_TOKENS,
        calls_per_task=calls_per_task,
    )
    answer = F.nullif(strip_whitespace(F.col("reply")), F.lit(""))
    error = F.coalesce("error", F.when(answer.isNull(), "model failed"))
    return replies.withColumns({"answer": answer, "error": error}).drop("reply")
