"""Run streaming jobs with exactly-once semantics for each micro-batch.

Readings can arrive days late and must still be counted, so no watermark can bound Spark's own state.
Streaming jobs keep their state in append-only tables in the store instead. The batch ID is
committed atomically with the batch's writes, so a batch that Spark replays after a failure can be
detected.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loopwise.functions.clock import HOUR, to_interval_string
from loopwise.session import small_file_settings, using_settings
from loopwise.sources.store import Change, Store, Table

# How long to retain a chunk replaced by a streaming job, so that in-flight reads can finish.
READER_GRACE_PERIOD = HOUR


@dataclass(frozen=True)
class StreamingJob:
    """A job that applies each micro-batch to a store using `update`. Progress is tracked separately per `name`.

    For each table in `appends_to`, a day's small chunks are compacted once `chunks_per_merge`
    of them have accumulated, so each row is rewritten only once.
    """

    name: str
    update: Callable[[Change, DataFrame], object]
    appends_to: Sequence[Table] = ()
    chunks_per_merge: int = 32

    def start(
        self, stream: DataFrame, store: Store, every: timedelta | None = None
    ) -> StreamingQuery:
        """Resume from the last checkpoint, with trigger interval `every`. If unset, process the backlog and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with store.change() as change:
                if batch_id > change.draft.last_batches.get(self.name, -1):
                    self.update(change, batch)
                    self._merge_small_chunks(change)
                    change.record_batch(self.name, batch_id)
                else:
                    # Upstream stateful operators must still process a replayed batch in full.
                    batch.write.format("noop").mode("append").save()
            store.sweep(READER_GRACE_PERIOD)

        checkpoint = (
            f"{store.location}/_streams/{store.manifest().generation}/{self.name}"
        )
        trigger = (
            {"processingTime": to_interval_string(every)}
            if every
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", checkpoint
        )
        return writer.trigger(**trigger).start()

    def run(
        self, stream: DataFrame, store: Store, every: timedelta | None = None
    ) -> None:
        """Start the job and block until it terminates."""
        with using_settings(store.spark, small_file_settings(store.spark)):
            query = self.start(stream, store, every)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _merge_small_chunks(self, change: Change) -> None:
        for table in self.appends_to:
            uncompacted = [
                chunk for chunk in change.draft.chunks_of(table) if not chunk.compacted
            ]
            chunks_per_day = Counter(chunk.day for chunk in uncompacted)
            if to_compact := [
                chunk
                for chunk in uncompacted
                if chunks_per_day[chunk.day] >= self.chunks_per_merge
            ]:
                change.compact(table, to_compact)
