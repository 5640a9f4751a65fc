"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import DataFrameWriter

from pulselake.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "5",
            "spark.driver.memory": "4g",
            # Disable the optimising JIT compiler, whose overhead outweighs its benefit for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Use a half-hour offset with daylight saving to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            # Use small Arrow batches so that groups span batch boundaries.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def default_json_rules(spark):
    """Reset the duplicate JSON key setting, which an earlier test may have changed by decoding notifications."""
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")


@pytest.fixture
def scalable_writes(monkeypatch):
    """Assert that no Parquet write uses a Cartesian product, nested loop join or row-at-a-time Python UDF.

    Each write is checked because the plan of a job's result does not include its intermediate writes.
    """
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
        ), plan
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_data_dir(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
