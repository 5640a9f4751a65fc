"""Test every plan against its reference SQL and on empty tables."""

from __future__ import annotations

import inspect

import pytest

from pulselake.plans import all_plans, assistant, ingest
from tests import awkward
from tests.compare import assert_matches_sql

PLANS = all_plans()
# Interpolated timestamps are epoch milliseconds stored as doubles, which limits precision. The tolerance is in seconds.
TOLERANCES = {"kilometre_splits": 1e-5}
SQL_BY_PLAN = {
    "default_limit": assistant.NEWEST_STEP_RECORDS_SQL,
    "replace_table": ingest.STORED_STEPS_SQL,
    "rows_to_json": assistant.WEEK_AS_JSON_SQL,
    "run_sql": assistant.MONTHLY_STRIDE_SQL,
    "write_parquet": ingest.STORED_PULSE_SAMPLES_SQL,
    **{
        name: sql
        for name, plan in PLANS.items()
        if (sql := getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None))
    },
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return awkward.write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", SQL_BY_PLAN)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        PLANS[name](spark, data_dir),
        SQL_BY_PLAN[name],
        data_dir,
        TOLERANCES.get(name, 1e-9),
    )


def test_every_sql_statement_is_compared():
    modules = {inspect.getmodule(plan) for plan in PLANS.values()}
    statements = {
        value
        for module in modules
        for name, value in vars(module).items()
        if name.endswith("_SQL")
    }
    assert statements == set(SQL_BY_PLAN.values())


@pytest.mark.usefixtures("scalable_writes")
@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables_and_avoids_cross_joins_and_python_udfs(
    spark, empty_dir, capsys, name
):
    result_df = PLANS[name](spark, empty_dir)
    result_df.explain()
    physical_plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in physical_plan
    ]
    assert result_df.collect() == []
