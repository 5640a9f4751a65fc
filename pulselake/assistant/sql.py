"""Validate and run untrusted SQL from users or models with read-only access."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from pulselake.registry import DEFAULT_DATABASE, TABLES
from pulselake.session import clone_session
from pulselake.sources.catalog import quote_identifier

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Otherwise "${env:NAME}" in a query is replaced with the environment variable.
    "spark.sql.variable.substitute": "false",
    "spark.sql.runSQLOnFiles": "false",
}
# Statements run unmodified and most join on subject, so rely on adaptive query execution to split skewed partitions.
SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Otherwise a skewed join is never split when followed by an aggregation on the join key.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Spark sizes tasks by compressed bytes, and narrow rows take about ten times as much memory when they are sorted.
TASK_BYTES = 16 << 20
TASK_SIZE_SETTINGS = (
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    # A single map task's output for a subject cannot be split further.
    "spark.sql.files.maxPartitionBytes",
)
# Built-in functions that call arbitrary Java methods.
REFLECTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")
# SQLSTATE classes for errors caused by a statement or its data: unsupported feature, cardinality, data, constraint,
# syntax, program limit and user-raised.
STATEMENT_SQLSTATE_CLASSES = ("0A", "21", "22", "23", "42", "54", "P0")
PATH_NOT_FOUND_SQLSTATE = "42K03"
# Statement errors that Spark propagates without a SQLSTATE.
JAVA_STATEMENT_ERRORS = (
    "ArithmeticException",
    "DateTimeException",
    "NumberFormatException",
    "StackOverflowError",
)
# Logical plan leaf nodes that do not read from storage.
GENERATED_ROW_NODES = (
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "ResolvedInlineTable",
    "UnionLoopRef",
)


class SqlValidationError(ValueError):
    """Raised before execution when the SQL is not a single valid, read-only query over the database."""


class ReadOnlySql:
    """Runs single queries over one catalog database in an isolated UTC session.

    Table names may be qualified or unqualified. The caller's session settings are unchanged, and its temporary views
    are not visible to queries.
    """

    def __init__(self, spark: SparkSession, database: str = DEFAULT_DATABASE) -> None:
        self._database = database
        self._session = clone_session(
            spark,
            {**SESSION_SETTINGS, **SKEW_SETTINGS, **_get_task_size_settings(spark)},
        )
        self._session.catalog.setCurrentDatabase(quote_identifier(database))
        for name in REFLECTION_FUNCTIONS:
            # Shadow the built-in with a UDF of the same name. These are the session's only Python UDFs.
            self._session.udf.register(name, _reject_java_call)

    def query(self, sql: str) -> DataFrame:
        """Return the full, unmodified result as a lazy DataFrame. Raises ``SqlValidationError`` if validation fails."""
        try:
            self._check_is_query(sql)
            result = self._session.sql(sql)
        except (PySparkException, Py4JJavaError) as error:
            raise SqlValidationError(describe_statement_error(error)) from error
        plan = result._jdf.queryExecution().analyzed()
        if plan.containsPattern(
            self._session._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.PYTHON_UDF()
        ):
            raise SqlValidationError("Java calls are not allowed")
        self._check_sources(plan)
        return result

    def _check_is_query(self, sql: str) -> None:
        """Reject commands using only the parser, because ``spark.sql`` would execute them eagerly."""
        parser = self._session._jsparkSession.sessionState().sqlParser()
        parser.parsePlan(sql)
        try:
            # In Spark's grammar, only a query can follow DESCRIBE QUERY.
            is_query = (
                parser.parsePlan(f"DESCRIBE QUERY {sql}").nodeName()
                == "DescribeQueryCommand"
            )
        except ParseException:
            is_query = False
        if not is_query:
            raise SqlValidationError("this is a command, not a single query")

    def _check_sources(self, plan) -> None:
        """Check that the analysed plan, including subqueries, reads only allowed source tables or generated rows."""
        stack = [plan]
        while stack:
            node = stack.pop()
            node_type = node.nodeName()
            if node_type == "ScriptTransformation":
                raise SqlValidationError("scripts are not allowed")
            if node_type == "View":
                self._check_is_offered(node.desc())
            elif node_type == "LogicalRelation" and node.catalogTable().isDefined():
                self._check_is_offered(node.catalogTable().get())
            elif node_type in GENERATED_ROW_NODES or node.children().nonEmpty():
                for nodes in node.children(), node.subqueries():
                    stack += map(nodes.apply, range(nodes.size()))
            else:
                self._check_is_offered(None)

    def _check_is_offered(self, catalog_table) -> None:
        name = catalog_table and catalog_table.identifier().unquotedString().lower()
        if name not in [
            f"spark_catalog.{self._database.lower()}.{table.name}" for table in TABLES
        ]:
            raise SqlValidationError(
                f"only the health tables of {self._database} may be read"
            )


def _get_task_size_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's task size settings, each capped at ``TASK_BYTES``."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        name: str(min(TASK_BYTES, parse_bytes(spark.conf.get(name))))
        for name in TASK_SIZE_SETTINGS
    }


def _reject_java_call(*_: object) -> str:
    raise PermissionError("Java calls are not allowed")


def describe_statement_error(error: Exception) -> str:
    """Return a one-line message for an error caused by a statement or its data. Re-raise any other error."""
    cause = getattr(error, "java_exception", None) or getattr(error, "_origin", None)
    while cause is not None:
        class_name = cause.getClass().getSimpleName()
        sqlstate = cause.getSqlState() if "getSqlState" in dir(cause) else None
        if (
            class_name in JAVA_STATEMENT_ERRORS
            or sqlstate
            and sqlstate.startswith(STATEMENT_SQLSTATE_CLASSES)
            and sqlstate != PATH_NOT_FOUND_SQLSTATE
        ):
            # Strip Spark's suggestions, which could leak column names from tables outside the allowlist.
            return (
                (cause.getMessage() or class_name)
                .strip()
                .partition("\n")[0]
                .partition(" Did you mean")[0]
            )
        cause = cause.getCause()
    raise error


def run_sql(
    spark: SparkSession, sql: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Run one ad-hoc query over the health tables. Any other SQL raises ``SqlValidationError`` before execution."""
    return ReadOnlySql(spark, database).query(sql)
