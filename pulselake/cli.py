"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from pulselake.analytics.quality import STALE_AFTER_HOURS
from pulselake.assistant.answers import answer_questions
from pulselake.assistant.prompts import build_sql_prompt
from pulselake.assistant.results import ROW_LIMIT
from pulselake.ingest.loader import ingest_exports, summarise_stored_snapshots
from pulselake.ingest.warehouse import Warehouse
from pulselake.plans import all_plans
from pulselake.plans.assistant import run_sql
from pulselake.plans.monitoring import freshness_status
from pulselake.registry import DEFAULT_DATABASE
from pulselake.session import build_session
from pulselake.sources.catalog import register_views
from pulselake.sources.files import exists
from pulselake.sources.tables import stream_input
from pulselake.streaming.arrivals import notified_files_job, raw_zone_job


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, plan in sorted(all_plans().items()):
            print(f"{name:32}{inspect.getdoc(plan).splitlines()[0]}")
        return 0
    spark = spark or build_session()
    try:
        if "data_dir" in args and not exists(spark, args.data_dir):
            raise ValueError(f"the data folder {args.data_dir} does not exist")
        result = args.run(spark, args)
        if args.save:
            result.write.parquet(args.save, compression="zstd")
        else:
            result.show(args.show, truncate=100)
    except (ValueError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "pulselake", description="Load and analyse phone health exports with Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made plans.")

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print otherwise"
        )
        subparser.set_defaults(run=handler)
        return subparser

    run = add_command("run", _run, "plan", "data_dir")
    run.add_argument(
        "parameters",
        nargs="*",
        metavar="name=value",
        help="such as today=2024-02-15 or output_dir=PATH",
    )

    ingest = add_command("ingest", _ingest, "raw_zone", "output_dir")
    follow = add_command("follow", _follow, "data_dir", "raw_zone", "output_dir")
    compact = add_command("compact", _compact, "output_dir")
    for write_command in (ingest, follow, compact):
        write_command.add_argument(
            "--buckets",
            type=int,
            help="partitions of a table; by default, as many as suit its size",
        )
    for load_command in (ingest, follow):
        load_command.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, and look this often: '1 minute'",
        )

    status = add_command("status", _status, "data_dir")
    status.add_argument(
        "--now", type=datetime.fromisoformat, help="the clock by default"
    )
    status.add_argument("--threshold-hours", type=int, default=STALE_AFTER_HOURS)

    sql = add_command("sql", _sql, "data_dir", "query")

    ask = add_command("ask", _ask, "data_dir", "questions", "output_dir")
    ask.add_argument(
        "--model", type=pkgutil.resolve_name, required=True, metavar="MODULE:CALLABLE"
    )
    ask.add_argument("--today", type=date.fromisoformat, help="the clock by default")
    ask.add_argument("--calls-per-task", type=int, default=1)
    ask.add_argument(
        "--row-limit",
        type=int,
        default=ROW_LIMIT,
        help="the most rows in one asker's result",
    )

    for catalog_command in (ingest, follow, compact, sql, ask):
        catalog_command.add_argument("--database", default=DEFAULT_DATABASE)
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in plan over a data folder. The today and now parameters default to the current UTC date and time."""
    plan = all_plans().get(args.plan)
    if plan is None:
        raise ValueError(f"there is no plan {args.plan!r}; 'list' shows them all")
    defaults = {
        name: param.default
        for name, param in list(inspect.signature(plan).parameters.items())[2:]
    }
    now = datetime.now(timezone.utc)
    kwargs = {
        name: value
        for name, value in {"today": now.date(), "now": now}.items()
        if name in defaults
    }
    for parameter in args.parameters:
        name, _, raw_value = parameter.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{args.plan} has no parameter {name!r}; it takes {', '.join(defaults) or 'none'}"
            )
        kwargs[name] = _parse_as_default_type(defaults[name], raw_value)
    return plan(spark, args.data_dir, **kwargs)


def _parse_as_default_type(default: object, raw_value: str) -> object:
    if isinstance(default, date):
        return type(default).fromisoformat(raw_value)
    if callable(default):
        return pkgutil.resolve_name(raw_value)
    return raw_value if default is None else type(default)(raw_value)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load new archives from a raw zone (<subject_id>/<modified_ms>.zip) into a warehouse."""
    if not args.every:
        return ingest_exports(
            spark, args.raw_zone, args.output_dir, args.database, args.buckets
        )
    job = raw_zone_job(args.raw_zone, _build_warehouse(spark, args))
    job.start(args.every).awaitTermination()
    return job.result()


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the raw zone archives referenced by the upload notifications in a data folder."""
    notifications = stream_input(spark, args.data_dir, "upload_notifications")
    job = notified_files_job(
        notifications, args.raw_zone, _build_warehouse(spark, args)
    )
    job.start(args.every).awaitTermination()
    return job.result()


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a warehouse's small files and split the buckets of tables that have grown. Stop ingestion first."""
    warehouse = _build_warehouse(spark, args)
    warehouse.compact()
    return summarise_stored_snapshots(warehouse).groupBy("table_name").sum("row_count")


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.output_dir, args.database, args.buckets)


def _status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report whether each subject's data is fresh, stale or missing."""
    return freshness_status(spark, args.data_dir, args.now, args.threshold_hours)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one read-only SQL query over the health tables."""
    return run_sql(spark, args.data_dir, args.query, args.database)


def _ask(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer a Parquet table of questions (question_id, subject_id, question) with your own language model."""
    return answer_questions(
        spark.read.parquet(args.questions),
        sql_model=args.model,
        answer_model=args.model,
        output_dir=args.output_dir,
        database=args.database,
        prompt=build_sql_prompt(
            register_views(spark, args.data_dir, args.database),
            args.database,
            args.today,
        ),
        calls_per_task=args.calls_per_task,
        row_limit=args.row_limit,
    )
