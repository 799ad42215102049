"""Shared micro-batch utilities for the streaming jobs.

Rides can arrive days or months late and must never be dropped, so no watermark can safely evict
state. Any state that grows with the history is therefore stored in tables rather than in
the state store.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridelake.sources.tables import Table


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``process_batch`` with a label that is stable across replays.

    If ``every`` is a trigger interval, such as ``"1 minute"``, the query keeps running. Otherwise,
    it processes the available data and stops. A restarted query resumes from ``checkpoint_path``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"batch{batch_id}")
        )
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


class IncrementalAggregate:
    """A table-backed aggregate whose update cost is proportional to the batch size.

    ``combine`` reduces rows in the table's schema to one per key, and must give the same result
    regardless of batching. Batches are stored as partial aggregates and combined on read. They are
    compacted in tiers of ``fan_in``, so each row is rewritten a logarithmic number of times.
    """

    def __init__(
        self, table: Table, combine: Callable[[DataFrame], DataFrame], fan_in: int = 8
    ):
        self.table = table
        self.combine = combine
        self.fan_in = fan_in

    def upsert(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch into the aggregate, unless its label has already been committed."""
        if not self.table.has(label):
            self.table.compact(fan_in=self.fan_in, keep=self.combine)
        self.table.append(self.combine(batch_df), label)

    def read(self) -> DataFrame:
        """Return the aggregate over all committed batches."""
        return self.combine(self.table.read())
