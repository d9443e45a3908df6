"""Start streaming queries with checkpointing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatebook.sources.exports import repartition_small_scan


@dataclass(frozen=True)
class Runner:
    """Checkpoint location and trigger settings for a streaming query.

    A query restarted with the same ``progress_folder`` resumes from its checkpoint.
    With ``drain`` it processes all available data and stops; otherwise it runs every ``interval``.
    """

    progress_folder: str
    drain: bool = False
    interval: str = "15 minutes"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query from a writer whose sink is already configured."""
        trigger = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        return (
            writer.option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self, events: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Pass each micro-batch of raw events to ``process_batch``, which must be idempotent on replay."""
        return self.start(
            events.writeStream.foreachBatch(
                lambda batch_df, _: process_batch(repartition_small_scan(batch_df))
            )
        )
