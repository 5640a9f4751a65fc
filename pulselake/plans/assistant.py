"""Ad-hoc SQL and question answering.

These plans work offline: SQL comes from the replies recorded with the questions, and answers from a template.
For a live model, call the functions in ``pulselake.assistant`` or use ``python -m pulselake ask``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.assistant import answers, questions, results
from pulselake.assistant.models import Model, recorded_reply, template_answer
from pulselake.assistant.prompts import build_sql_prompt
from pulselake.assistant.sql import ReadOnlySql
from pulselake.functions import json, text
from pulselake.functions.time import millis_to_day
from pulselake.plans import sql_terms as sql
from pulselake.plans.defaults import TODAY
from pulselake.plans.questions import STEPS_LAST_7_DAYS_SQL, steps_last_7_days
from pulselake.registry import DEFAULT_DATABASE, STEPS, TABLES
from pulselake.sources.catalog import register_views
from pulselake.sources.scratch import new_scratch_path
from pulselake.sources.tables import read_input, read_table

MONTHLY_STRIDE = """
WITH walked AS (
    SELECT subject_id, trunc(timestamp_millis(start_time), 'month') AS month, sum(count) AS steps
    FROM health_analytics.steps_record_table GROUP BY 1, 2
),
covered AS (
    SELECT subject_id, trunc(timestamp_millis(start_time), 'month') AS month, sum(distance) AS meters
    FROM health_analytics.distance_record_table GROUP BY 1, 2
)
SELECT subject_id, month, steps, meters, try_divide(meters, steps) AS meters_per_step
FROM walked JOIN covered USING (subject_id, month)
"""


def run_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = MONTHLY_STRIDE,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Run a read-only Spark SQL query on the tables in ``data_dir``. Defaults to monthly stride length per subject."""
    register_views(
        spark,
        data_dir,
        database,
        [table for table in TABLES if table.name in query.lower()],
    )
    return ReadOnlySql(spark, database).query(query)


MONTHLY_STRIDE_SQL = f"""
WITH walked AS (
    SELECT subject_id, date_trunc('month', epoch_ms(start_time))::DATE AS month, sum(count)::BIGINT AS steps
    FROM {sql.STEP_ROWS} GROUP BY ALL
),
covered AS (
    SELECT subject_id, date_trunc('month', epoch_ms(start_time))::DATE AS month, sum(distance) AS meters
    FROM {sql.DISTANCE_ROWS} GROUP BY ALL
)
SELECT *, meters / nullif(steps, 0) AS meters_per_step FROM walked JOIN covered USING (subject_id, month)
"""


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date = TODAY,
    answer_model: Model = template_answer,
) -> DataFrame:
    """Answer each question by running its SQL on the requesting subject's rows. The stored table also logs errors."""
    answer_log = _build_answer_log(spark, data_dir, output_dir, today, answer_model)
    return answer_log.select(
        "question_id", "question", "sql", "status", "row_count", "answer"
    )


def generate_answer(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    answer_model: Model = template_answer,
) -> DataFrame:
    """Return a short natural-language answer for each question, or the error that prevented one."""
    answer_log = _build_answer_log(spark, data_dir, None, today, answer_model)
    return answer_log.select("question_id", "question", "row_count", "answer", "error")


def _build_answer_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    today: date,
    answer_model: Model,
) -> DataFrame:
    return answers.answer_questions(
        read_input(spark, data_dir, "chat_questions"),
        recorded_reply,
        answer_model,
        output_dir or new_scratch_path(spark),
        prompt=build_sql_prompt(register_views(spark, data_dir), today=today),
        context=["model_reply"],
    )


def clean_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim surrounding whitespace from each question and flag blank ones with an error."""
    return questions.clean_questions(
        read_input(spark, data_dir, "chat_questions").select("question_id", "question")
    )


CLEAN_QUESTIONS_SQL = f"""
SELECT *, CASE WHEN question IS NULL THEN 'No question provided' END AS error
FROM (SELECT question_id, nullif({sql.strip_whitespace("question")}, '') AS question FROM chat_questions)
"""


def strip_code_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the Markdown code fence from each recorded model reply."""
    cleaned = text.strip_code_fence(F.col("model_reply"))
    return read_input(spark, data_dir, "chat_questions").select(
        "question_id", cleaned.alias("sql")
    )


STRIP_CODE_FENCE_SQL = f"""
SELECT question_id, {sql.strip_whitespace("coalesce(regexp_replace(block, '^[sS][qQ][lL]', ''), model_reply)")} AS sql
FROM (SELECT *, string_split(model_reply, '```')[2] AS block FROM chat_questions)
"""


def generate_sql(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the cleaned SQL or an error for each question, without executing the SQL."""
    input_df = read_input(spark, data_dir, "chat_questions").select(
        "question_id", "question", "model_reply"
    )
    sql_df = questions.generate_sql(
        input_df, recorded_reply, build_sql_prompt(today=today), context=["model_reply"]
    )
    return sql_df.drop("model_error")


GENERATE_SQL_SQL = f"""
SELECT question_id, question, CASE WHEN question IS NOT NULL THEN r.sql END AS sql,
       coalesce(q.error, CASE WHEN r.sql IS NULL THEN 'model failed' END) AS error
FROM ({CLEAN_QUESTIONS_SQL}) q JOIN ({STRIP_CODE_FENCE_SQL}) r USING (question_id)
"""


def _newest_first() -> list:
    return [F.desc_nulls_last("start_time"), F.desc("row_id")]


def default_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default row limit to "list my step records", returning each subject's latest 100 records."""
    return results.default_limit(read_table(spark, data_dir, STEPS), _newest_first())


NEWEST_STEP_RECORDS_SQL = f"""
SELECT subject_id, row_id, start_time, end_time, count,
       row_number() OVER (PARTITION BY subject_id ORDER BY start_time DESC NULLS LAST, row_id DESC)::INT AS place
FROM {sql.STEP_ROWS} QUALIFY place <= 100
"""


def result_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the answer model's JSON input for "list my step records": the first 50 of each subject's latest 100."""
    row = F.struct(millis_to_day("start_time").alias("day"), "row_id", "count")
    return results.result_sample(
        read_table(spark, data_dir, STEPS), _newest_first(), row
    )


RESULT_SAMPLE_SQL = f"""
SELECT subject_id, count(*) AS row_count, to_json(
    list(struct_pack(day := {sql.day("start_time")}, row_id, count) ORDER BY place) FILTER (place <= 50)
)::TEXT AS sample_json
FROM ({NEWEST_STEP_RECORDS_SQL}) GROUP BY subject_id
"""


def rows_to_json(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Serialize each subject's daily steps for the last 7 days as a JSON array for use in a chart or prompt."""
    daily_steps = F.sort_array(F.collect_list(F.struct("day", "steps")))
    return (
        steps_last_7_days(spark, data_dir, today)
        .groupBy("subject_id")
        .agg(json.rows_to_json(daily_steps).alias("week_json"))
    )


WEEK_AS_JSON_SQL = f"""
SELECT subject_id, to_json(list(struct_pack(day, steps) ORDER BY day))::TEXT AS week_json
FROM ({STEPS_LAST_7_DAYS_SQL}) GROUP BY subject_id
"""


def frequent_questions(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """Return the most frequently asked questions, as candidates for suggestions and predefined queries."""
    return questions.frequent_questions(
        read_input(spark, data_dir, "chat_questions"), top
    )


FREQUENT_QUESTIONS_SQL = f"""
WITH asked AS (
    SELECT lower(trim(regexp_replace(question, '{sql.WHITESPACE_PATTERN}+', ' ', 'g'))) AS question, subject_id FROM chat_questions
)
SELECT question, row_number() OVER (ORDER BY count(*) DESC, question)::INT AS place,
       count(*) AS asks, count(DISTINCT subject_id) AS askers
FROM asked WHERE question <> '' GROUP BY question QUALIFY place <= 50
"""
