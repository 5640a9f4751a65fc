"""Question validation, SQL generation and frequency ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.assistant.models import Model, call_model
from pulselake.assistant.prompts import build_sql_prompt
from pulselake.functions.text import normalise_text, strip_code_fence, strip_whitespace

# Sampling settings for the SQL generation model.
SQL_TEMPERATURE = 0.1
SQL_MAX_TOKENS = 500


def clean_questions(questions: DataFrame) -> DataFrame:
    """Trim each ``question``. Blank or missing questions become null and are flagged in ``error``."""
    stripped = questions.withColumn(
        "question", F.nullif(strip_whitespace(F.col("question")), F.lit(""))
    )
    return stripped.withColumn(
        "error", F.when(F.col("question").isNull(), "No question provided")
    )


def generate_sql(
    questions: DataFrame,
    model: Model,
    prompt: str | None = None,
    context: Sequence[str] = (),
    calls_per_task: int = 1,
) -> DataFrame:
    """Generate ``sql`` for each question with ``model`` and strip any code fence. The SQL is not validated here.

    Blank questions skip the model call. A failed call sets ``error`` for that question only and records the exception
    in ``model_error``.
    """
    # The input is small but slow to process, so repartition explicitly to parallelise the model calls.
    repartitioned = questions.repartition(
        questions.sparkSession.sparkContext.defaultParallelism, "question_id"
    )
    replies = call_model(
        clean_questions(repartitioned),
        model,
        prompt or build_sql_prompt(),
        F.col("question"),
        SQL_TEMPERATURE,
        SQL_MAX_TOKENS,
        context,
        calls_per_task,
    )
    error = F.coalesce("error", F.when(F.col("reply").isNull(), "model failed"))
    passthrough_cols = [name for name in questions.columns if name not in context]
    return replies.select(
        *passthrough_cols,
        strip_code_fence(F.col("reply")).alias("sql"),
        error.alias("error"),
        "model_error",
    )


def frequent_questions(questions: DataFrame, top_n: int = 50) -> DataFrame:
    """Rank the ``top_n`` most frequent questions, ignoring case and spacing, with total and distinct subject counts."""
    top_questions = (
        questions.groupBy(normalise_text(F.col("question")).alias("question"))
        .agg(F.count("*").alias("asks"), F.count_distinct("subject_id").alias("askers"))
        .filter(F.col("question") != "")
        .orderBy(F.desc("asks"), "question")
        .limit(top_n)
    )
    ranking = F.sort_array(
        F.collect_list(F.struct(-F.col("asks"), "question", "asks", "askers"))
    )
    return (
        top_questions.agg(ranking.alias("ranking"))
        .select(F.posexplode("ranking").alias("index", "entry"))
        .select(
            "entry.question",
            (F.col("index") + 1).alias("place"),
            "entry.asks",
            "entry.askers",
        )
    )
