"""Tests for ad-hoc SQL and question answering. Questions, responses and malicious statements are synthetic."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from pulselake.assistant import answers, questions, statements
from pulselake.assistant.models import template_answer
from pulselake.assistant.prompts import build_sql_prompt
from pulselake.assistant.sql import ReadOnlySql, SqlValidationError, run_sql
from pulselake.functions.text import strip_code_fence
from pulselake.plans import assistant as plans
from pulselake.registry import STEPS, TABLES
from pulselake.sources.catalog import register_views
from pulselake.sources.tables import TABLES_BY_FILE
from tests.awkward import write_data_dir
from tests.compare import assert_same_rows, connect_duckdb
from tests.exports import read_table_rows
from tests.stored import stored_rows

DATABASE = "asked"


@pytest.fixture(scope="module")
def runner(spark, awkward_dir) -> ReadOnlySql:
    register_views(spark, awkward_dir, DATABASE)
    spark.sql(
        "CREATE OR REPLACE VIEW default.private_notes AS SELECT 'a' AS subject_id"
    )
    spark.range(1).createOrReplaceTempView("callers_view")
    return ReadOnlySql(spark, DATABASE)


def ask(
    spark,
    tmp_path,
    question_rows: list[tuple],
    answer_model=None,
    database: str = DATABASE,
    **options,
) -> list:
    """Run each question's text as SQL. The default answer model echoes the JSON result from its prompt."""
    df = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(question_rows)],
        "question_id long, subject_id string, question string",
    )
    model = answer_model or (lambda system, user, *_: user.rpartition("\n")[2])
    answers_df = answers.answer_questions(
        df, lambda system, user, *_: user, model, str(tmp_path), database, **options
    )
    return sorted(answers_df.collect())


@pytest.mark.parametrize(
    "sql",
    [
        "",
        "steps_record_table",
        "DROP VIEW steps_record_table",
        "SET spark.sql.ansi.enabled = false",
        "CACHE TABLE steps_record_table",
        "SELECT 1; DROP VIEW steps_record_table",
        "SELECT 1) UNION (SELECT 2",
        "WITH a AS (SELECT 1) INSERT OVERWRITE DIRECTORY 'nowhere' USING parquet SELECT * FROM a",
        "FROM steps_record_table INSERT INTO weight_record_table SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW steps_record_table'",
        "BEGIN DROP VIEW steps_record_table; END",
        "SELECT missing FROM steps_record_table",
        "SELECT * FROM callers_view",
        "SELECT * FROM default.private_notes",
        "WITH a AS (SELECT (SELECT max(subject_id) FROM default.private_notes)) SELECT * FROM a",
        "SELECT * FROM IDENTIFIER('default.' || 'private_notes')",
        "SELECT * FROM IDENTIFIER('default.private_notes')",
        "SELECT * FROM text.`/etc/hostname`",
        *(
            f"SELECT sum(1) OVER w FROM weight_record_table WINDOW w AS (PARTITION BY (SELECT count(*) FROM {source}))"
            for source in ("text.`/etc/hostname`", "default.private_notes")
        ),
        "SELECT 1 FROM weight_record_table ORDER BY (SELECT max(subject_id) FROM default.private_notes)",
        "SELECT 1 FROM weight_record_table, LATERAL (SELECT * FROM default.private_notes)",
        "SELECT 1 FROM weight_record_table HAVING EXISTS (SELECT 1 WHERE 'a' IN (TABLE default.private_notes))",
        "SELECT (SELECT reflect('java.lang.System', 'getProperty', 'user.home'))",
        "SELECT TRANSFORM(subject_id) USING 'cat' FROM steps_record_table",
        "SELECT `Java_Method`('java.lang.System', 'getProperty', 'user.home')",
    ],
)
def test_rejects_invalid_or_unsafe_sql(runner, sql):
    with pytest.raises(SqlValidationError):
        runner.query(sql)
    assert runner.query("TABLE steps_record_table").columns


def test_blocks_obfuscated_java_reflection(runner):
    with pytest.raises(Exception, match="not allowed"):
        runner.query(
            "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getProperty', 'user.home')"
        ).collect()


@pytest.mark.parametrize(
    ("sql", "value"),
    [
        ("SELECT 'a; DROP TABLE b'; -- no update needed", "a; DROP TABLE b"),
        ("/* drop; */ WITH a AS (SELECT 1 AS b) SELECT b FROM a", 1),
        (
            'SELECT "ScriptTransformation \'reflect( x"',
            "ScriptTransformation 'reflect( x",
        ),
        (
            "SELECT sum(id + col + x) FROM range(3), explode(array(1)), VALUES (1) AS t(x)",
            9,
        ),
        ("SELECT hour(timestamp_millis(0))", 0),
        ("SELECT '${env:HOME}'", "${env:HOME}"),
        (
            "SELECT count(*) - (SELECT count(*) FROM ASKED.`steps_record_table`) FROM steps_record_table",
            0,
        ),
        (
            "SELECT every(energy <=> active_calories_burned) FROM active_calories_burned_record_table",
            True,
        ),
    ],
)
def test_queries_run_unchanged_and_in_utc(spark, runner, sql, value):
    assert run_sql(spark, sql, DATABASE).first()[0] == value
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert spark.catalog.currentDatabase() == "default"


def test_recorded_question_results_are_filtered_by_subject(spark, data_dir, tmp_path):
    connection = connect_duckdb(data_dir)
    connection.sql(
        "CREATE SCHEMA health_analytics; CREATE MACRO timestamp_millis(ms) AS epoch_ms(ms)"
    )
    for file, tables in TABLES_BY_FILE.items():
        for table in tables:
            table_filter = (
                f"WHERE table_name = '{table.name}'" if len(tables) > 1 else ""
            )
            connection.sql(
                f"CREATE VIEW health_analytics.{table.name} AS FROM main.{file} {table_filter}"
            )
    connection.sql("SET search_path = 'main,health_analytics'")

    generated_queries = connection.sql(plans.GENERATE_SQL_SQL).fetchall()
    subject_counts = {}
    for sql in {row[2] for row in generated_queries if row[2]}:
        try:
            subject_sql = f"SELECT subject_id FROM ({sql.removesuffix(';')})"
            subject_counts[sql] = Counter(
                subject for (subject,) in connection.sql(subject_sql).fetchall()
            )
        except Exception:
            continue
    subject_by_question = {
        row["question_id"]: row["subject_id"]
        for row in read_table_rows(data_dir, "chat_questions")
    }
    expected = [
        (
            (
                question_id,
                question,
                sql,
                "ok",
                min(100, subject_counts[sql][subject_by_question[question_id]]),
                True,
            )
            if sql in subject_counts
            else (
                question_id,
                question,
                sql,
                "error" if question else "no_question",
                None,
                None,
            )
        )
        for question_id, question, sql, _ in generated_queries
    ]

    result = plans.answer_questions(spark, data_dir, str(tmp_path))
    assert_same_rows(result.withColumn("answer", F.length("answer") > 0), expected)
    assert all(
        bool(error) == (status != "ok")
        for status, error in stored_rows(tmp_path / "answers", "status", "error")
    )


def test_answers_have_two_to_four_sentences_and_report_empty_results(
    spark, awkward_dir
):
    answer_rows = (
        plans.generate_answer(spark, awkward_dir).filter("error IS NULL").collect()
    )
    assert {row.row_count == 0 for row in answer_rows} == {True, False}
    for row in answer_rows:
        assert 2 <= len(row.answer.split(". ")) <= 4
        assert ("no records" in row.answer) == (row.row_count == 0)


@pytest.mark.parametrize("other_askers", [0, 150])
def test_model_receives_first_fifty_subject_rows_in_order(
    spark, runner, tmp_path, other_askers
):
    sql = "SELECT subject_id, row_id, NULL AS note FROM steps_record_table WHERE row_id < 300 ORDER BY row_id DESC"
    question_rows = [
        ("busy", sql),
        (None, sql),
        *((f"other {i}", sql) for i in range(other_askers)),
    ]
    subject_row, *other_rows = ask(spark, tmp_path, question_rows)
    assert subject_row.row_count == 100
    assert json.loads(subject_row.answer) == [
        {"row_id": row_id, "note": None} for row_id in range(299, 249, -1)
    ]
    assert {(row.status, row.row_count, row.answer) for row in other_rows} == {
        ("ok", 0, "[]")
    }


def test_failures_are_isolated_per_question(spark, runner, tmp_path, scalable_writes):
    def model(system, user, temperature, max_tokens):
        if "refuse" in user:
            raise TimeoutError("rate limit")
        return " " if "mute" in user else f"{temperature} {max_tokens}"

    cases = {
        "SELECT subject_id, 1 / (count - count) FROM steps_record_table": "DIVIDE_BY_ZERO",
        "SELECT count FROM steps_record_table": "no subject_id",
        "SELECT 'refuse' AS subject_id": "model failed",
        "SELECT 'mute' AS subject_id": "model failed",
        " ": "No question provided",
        "SELECT * FROM steps_record_table a JOIN weight_record_table b ON a.subject_id = b.subject_id": None,
        "SELECT 7 AS SUBJECT_ID": None,
    }
    for row, error in zip(
        ask(spark, tmp_path, [("busy", sql) for sql in cases], model),
        cases.values(),
        strict=True,
    ):
        if error:
            assert error in row.error and (row.row_count, row.answer) == (None, None)
            assert row.model_error == (
                "TimeoutError: rate limit" if "refuse" in (row.sql or "") else None
            )
        else:
            assert (row.status, row.answer, row.error) == ("ok", "0.7 300", None)


@pytest.mark.parametrize(
    "others",
    [[], ["ruinous", *(f"other {i}" for i in range(120))]],
    ids=["alone", "crowd"],
)
def test_answer_is_independent_of_other_subjects_in_batch(
    spark, tmp_path, monkeypatch, others
):
    monkeypatch.setattr(statements, "ASKERS_PER_RUN", 50)
    counts = {"asker": 2, "ruinous": 0, "bystander": 0}
    rows = [
        {"subject_id": subject, "table_name": "steps_record_table", "count": n}
        for subject, n in counts.items()
    ]
    register_views(
        spark,
        write_data_dir(tmp_path / "in", {"interval_records": rows}),
        "company",
        [STEPS],
    )
    sql = "SELECT subject_id, avg(10 / count) AS x FROM steps_record_table GROUP BY 1"
    subject_row, *rest = ask(
        spark,
        tmp_path,
        [(subject, sql) for subject in ["asker", *others]],
        database="company",
    )
    assert (subject_row.status, subject_row.answer) == ("ok", '[{"x":5.0}]')
    assert [
        (row.subject_id, "DIVIDE_BY_ZERO" in row.error) for row in rest if row.error
    ] == [(subject, True) for subject in others[:1]]


def test_subject_semi_join_is_pushed_below_aggregate(spark, runner):
    df = runner.query(
        "SELECT subject_id, sum(count) AS steps FROM steps_record_table GROUP BY 1 ORDER BY 2"
    )
    subjects = spark.range(5000).selectExpr("string(id) AS subject_id")
    plan = (
        statements.sample_per_asker(df, subjects, "0", "999", 100)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.index("Sort") < plan.index("sum(count") < plan.index("LeftSemi")


def test_whitespace_normalisation_deduplicates_only_equivalent_sql(spark):
    equivalent = [
        "SELECT a, f(b)\nFROM t WHERE c = 'x  y'",
        "SELECT a,f( b )  FROM t\tWHERE c = 'x  y' ;",
    ]
    distinct = [
        "SELECT a, f(b) FROM t WHERE c = 'x y'",
        "SELECT 1 -- a\n, 2",
        "SELECT 1 -- a , 2",
        "a" * 10**5,
    ]
    sql_df = spark.createDataFrame(
        [(sql,) for sql in equivalent + distinct], "sql string"
    )
    assert sql_df.select(
        statements.normalise_sql_whitespace(F.col("sql"))
    ).distinct().count() == 1 + len(distinct)


def test_row_limit_can_be_raised(spark, runner, tmp_path):
    [row] = ask(
        spark,
        tmp_path,
        [("busy", "SELECT subject_id FROM steps_record_table")],
        row_limit=250,
    )
    assert row.row_count == 250


def test_storage_error_fails_job(spark, tmp_path):
    rows = [{"subject_id": "a", "table_name": "steps_record_table"}]
    register_views(
        spark,
        write_data_dir(tmp_path / "in", {"interval_records": rows}),
        "faulty",
        [STEPS],
    )
    (tmp_path / "in" / "interval_records.parquet").write_bytes(b"a made-up bad sector")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ask(
            spark,
            tmp_path,
            [("a", "SELECT subject_id FROM steps_record_table")],
            database="faulty",
        )


@pytest.mark.parametrize("calls_per_task", [1, 4])
def test_sql_model_is_called_once_per_non_blank_question(
    spark, tmp_path, calls_per_task
):
    def model(system, user, temperature, max_tokens):
        (tmp_path / f"call {user}").touch(exist_ok=False)
        return f"{system} {1 // int(user)} {temperature} {max_tokens}"

    df = spark.createDataFrame(
        [(1, " 1\n"), (2, "0"), (3, "\xa0"), (4, None)],
        "question_id long, question string",
    )
    assert_same_rows(
        questions.generate_sql(
            df, model, "rules", calls_per_task=calls_per_task
        ).select("sql", "error"),
        [
            ("rules 1 0.1 500", None),
            (None, "model failed"),
            *[(None, "No question provided")] * 2,
        ],
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["call 0", "call 1"]


def test_strip_code_fence(spark):
    cases = {
        "  SELECT 1\n": "SELECT 1",
        "```sql\nSELECT 1\n```": "SELECT 1",
        "Here:\n```SQL\nSELECT 1\n```\nDone.": "SELECT 1",
        "```\nSELECT 1": "SELECT 1",
        "```SELECT 1``` or ```SELECT 2```": "SELECT 1",
        "``` sql\nSELECT 1```": "sql\nSELECT 1",
        "sql SELECT 1": "sql SELECT 1",
        "SELECT 1\n```": "",
    }
    replies = spark.createDataFrame([(reply,) for reply in cases], "reply string")
    assert_same_rows(
        replies.withColumn("sql", strip_code_fence(F.col("reply"))), cases.items()
    )


def test_prompt_includes_all_table_schemas_and_dates():
    prompt = build_sql_prompt(today=date(2024, 1, 30))
    assert all(
        f"health_analytics.{table.name}({table.schema})" in prompt for table in TABLES
    )
    assert all(
        fact in prompt
        for fact in (
            "time column is epoch_millis",
            "kcal",
            "5 is deep",
            "'2024-01-23'",
            "'2023-12-31'",
        )
    )


def test_template_answer_starts_with_metric_and_reports_empty_result():
    rows = '[{"day":"2024-01-30","total_steps":12000},{"day":"2024-01-29","total_steps":800.25}]'
    assert template_answer("", f"question\n{rows}", 0, 0).startswith(
        "Your total steps is 12,000, day is 2024-01-30. "
    )
    assert template_answer("", "question\n[]", 0, 0).startswith("I found no records")
