"""Tests for the CLI and for queries against a warehouse it has loaded."""

from __future__ import annotations

import pytest

from pulselake.cli import main
from pulselake.ingest.warehouse import Warehouse
from pulselake.plans import all_plans
from pulselake.session import run_concurrently
from pulselake.sources.tables import TABLES_BY_FILE, read_table
from tests.compare import assert_same_rows
from tests.exports import build_steps_archive
from tests.stored import stored_rows


def echo_model(system: str, user: str, temperature: float, max_tokens: int) -> str:
    return user


def test_list_runs_without_spark_session(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        all_plans()
    )


def test_ingest_then_query(spark, tmp_path, capsys):
    (tmp_path / "raw" / "007").mkdir(parents=True)
    (tmp_path / "raw" / "007" / "1.zip").write_bytes(build_steps_archive(4000, 321))
    warehouse = str(tmp_path / "warehouse")

    def run_cli(*argv: str) -> str:
        assert main(argv, spark) == 0
        return capsys.readouterr().out

    assert "success" in run_cli(
        "ingest", str(tmp_path / "raw"), warehouse, "--database", "typed"
    )
    assert "4321" in run_cli(
        "sql",
        warehouse,
        "SELECT sum(count) FROM steps_record_table",
        "--database",
        "typed",
    )
    assert "stale" in run_cli("status", warehouse)
    assert "fresh" in run_cli(
        "status", warehouse, "--now", "1970-01-05", "--threshold-hours", "100"
    )
    assert "steps_record_table" in run_cli(
        "compact", warehouse, "--buckets", "2", "--database", "compacted"
    )
    run_cli(
        "run",
        "avg_steps_this_week",
        warehouse,
        "today=1970-01-03",
        "--save",
        str(tmp_path / "result"),
    )
    assert stored_rows(tmp_path / "result") == [("007", 4321.0, 1)]


def test_ask_uses_specified_model(spark, awkward_dir, tmp_path):
    question = "SELECT subject_id, max(row_id) AS newest FROM weight_record_table WHERE row_id < 300 GROUP BY 1"
    df = spark.createDataFrame(
        [(1, "busy", question)], "question_id long, subject_id string, question string"
    )
    df.write.parquet(str(tmp_path / "asked"))
    argv = [
        "ask",
        awkward_dir,
        str(tmp_path / "asked"),
        str(tmp_path),
        "--model",
        f"{__name__}:echo_model",
    ]
    assert main(argv, spark) == 0
    [(answer,)] = stored_rows(tmp_path / "answers", "answer")
    assert answer.endswith('[{"newest":299}]')


@pytest.mark.parametrize(
    ("argv", "message"),
    [
        (["run", "daily_stepz", "DATA"], "no plan"),
        (["run", "daily_steps", "DATA", "today=2024-01-01"], "no parameter"),
        (["run", "daily_steps", "DATA/missing"], "does not exist"),
        (["run", "daily_steps", "DATA/.."], "PATH_NOT_FOUND"),
        (["sql", "DATA", "DROP TABLE steps_record_table"], "not a single query"),
    ],
)
def test_invalid_arguments_print_error_and_exit_nonzero(
    spark, awkward_dir, capsys, argv, message
):
    assert main([arg.replace("DATA", awkward_dir) for arg in argv], spark) == 1
    assert message in capsys.readouterr().err


@pytest.fixture(scope="module")
def warehouse_dir(spark, sample_dir, tmp_path_factory) -> str:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    tables = [table for file_tables in TABLES_BY_FILE.values() for table in file_tables]
    run_concurrently(
        spark,
        lambda table: warehouse.replace_table(
            read_table(spark, sample_dir, table), table
        ),
        tables,
    )
    return warehouse.root


@pytest.mark.parametrize(
    "name",
    [
        "approx_active_subjects",
        "daily_calories",
        "daily_health_summary",
        "daily_rollup",
        "data_quality_audit",
        "event_timeline",
        "score_unusual_days",
        "table_coverage",
        "week_over_week",
        "workout_summary",
    ],
)
def test_results_match_across_storage_layouts(spark, sample_dir, warehouse_dir, name):
    plan = all_plans()[name]
    assert_same_rows(plan(spark, warehouse_dir), plan(spark, sample_dir))
