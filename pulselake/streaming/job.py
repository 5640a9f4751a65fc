"""Common interface for starting streaming jobs and reading their results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and a reader for its output table."""

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: str
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. "1 minute"), or with ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(self.apply_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the stored result."""
        self.start().awaitTermination()
        return self.result()
