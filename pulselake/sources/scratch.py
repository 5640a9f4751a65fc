"""Store intermediate tables in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from contextlib import suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from pulselake.sources.files import remove_temp_folder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="pulselake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/pulselake-{uuid.uuid4().hex}"


class Scratch:
    """A temporary directory for intermediate tables, removed on exit when used as a context manager."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folder = new_scratch_path(spark)

    def new_path(self) -> str:
        return f"{self._own_folder}/{uuid.uuid4().hex}"

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` to Parquet and read it back.

        This truncates the lineage and gives Spark accurate size statistics, so only small tables are broadcast.
        """
        path = self.new_path()
        df.write.parquet(path, partitionBy=partition_by)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        remove_temp_folder(self._spark, self._own_folder)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()


@cache
def _get_process_scratch(spark: SparkSession) -> Scratch:
    scratch = Scratch(spark)

    @atexit.register
    def remove_if_spark_is_reachable() -> None:
        with suppress(Py4JError, OSError):
            scratch.remove()

    return scratch


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to scratch storage that lasts until process exit, so lazily evaluated results can read it."""
    return _get_process_scratch(df.sparkSession).keep(df)
