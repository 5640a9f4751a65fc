"""Streaming sessionisation that supports arbitrarily late events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.operators.sessions import aggregate_bursts, merge_sessions
from pulselake.operators.spans import filter_overlapping_spans
from pulselake.sources.store import PartitionedTable, cached
from pulselake.sources.tables import union_by_name

SCHEMA = "subject_id string, first_ms bigint, last_ms bigint, samples bigint, batch_id bigint"
KEY_COLUMNS = ["subject_id", "first_ms", "last_ms"]


class SessionTable:
    """A table of per-subject sessions in which consecutive events are at most ``max_gap_ms`` apart.

    Spark's session windows need a watermark, which would drop late events. Here the stored sessions are the only
    state: an event is merged with adjacent sessions, and may combine two into one. Only partitions near a batch's
    event times are read.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap_ms: int) -> None:
        self._table = PartitionedTable.by_span(
            spark, path, SCHEMA, "first_ms", "last_ms"
        )
        self._max_gap_ms = max_gap_ms

    def read(self) -> DataFrame:
        return self._table.read().drop("batch_id")

    def add_events(self, events: DataFrame, time_col: str, batch_id: int) -> None:
        incoming = aggregate_bursts(events, time_col, self._max_gap_ms)
        if not self._table.partitions():
            self._table.upsert(
                self._merged(incoming, self._table.read_partitions([]), batch_id),
                KEY_COLUMNS,
            )
            return
        with (
            cached(incoming),
            cached(self._next_to(incoming)) as existing,
            cached(self._merged(incoming, existing, batch_id)) as merged,
        ):
            self._table.replace(
                union_by_name([existing, merged]).select(*KEY_COLUMNS), merged
            )

    def _next_to(self, incoming: DataFrame) -> DataFrame:
        search_ranges = incoming.select(
            "subject_id",
            (F.col("first_ms") - self._max_gap_ms).alias("from_ms"),
            (F.col("last_ms") + self._max_gap_ms).alias("to_ms"),
        )
        return filter_overlapping_spans(
            self._table.read_near(search_ranges), "first_ms", "last_ms", search_ranges
        )

    def _merged(
        self, incoming: DataFrame, existing: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge incoming and existing sessions without double-counting a replayed batch.

        A session tagged with this batch ID comes from an earlier attempt and already includes the batch's events.
        """
        prior_attempt_count = F.max(
            F.when(F.col("batch_id") == batch_id, F.col("samples"))
        )
        sample_count = F.coalesce(prior_attempt_count, F.sum("samples"))
        sessions = merge_sessions(
            union_by_name([incoming, existing]), self._max_gap_ms, sample_count
        )
        return sessions.withColumn("batch_id", F.lit(batch_id).cast("long"))
