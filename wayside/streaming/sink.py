"""A streaming sink that writes to tables with exactly-once semantics.

Each micro-batch publishes one release with the rows it inserted or updated. Spark replays an interrupted
batch from its checkpoint with the same input and id, and a batch depends only on earlier releases, so
replays are idempotent: they write the same rows again and readers see a single copy.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from wayside.functions.times import to_micros
from wayside.sources import paths
from wayside.sources.live import (
    SEED_BATCH_ID,
    LiveTable,
    LiveTableStore,
    release_number,
)
from wayside.sources.releases import Release
from wayside.sources.scratch import scratch_scope


@dataclass(frozen=True)
class StreamOptions:
    """Run options for a streaming job. Late data is never dropped.

    Attributes:
        follow: Whether to run until stopped, instead of processing the available input and returning.
        every: The trigger interval when `follow` is set.
        files_per_batch: The maximum number of input files per micro-batch; the rest go to later batches.
    """

    follow: bool = False
    every: timedelta = timedelta(seconds=7)
    files_per_batch: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


class LiveTarget(LiveTableStore):
    """The folder that stores the tables and checkpoint of one streaming job."""

    def seed(self, table: LiveTable, df: DataFrame) -> None:
        """Initialize a table with existing rows, unless a previous run has already seeded it."""
        if self._target.release(release_number(SEED_BATCH_ID)) is None:
            with self._target.publish(release_number(SEED_BATCH_ID)) as release:
                self.write(release, table, df, SEED_BATCH_ID)

    def run(
        self,
        stream: DataFrame,
        process: Callable[[DataFrame, "Batch"], None],
        options: StreamOptions,
    ) -> None:
        """Call `process` for each micro-batch and atomically publish everything it writes to the batch."""

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark), self._target.publish(
                release_number(batch_id)
            ) as release:
                process(batch_df, Batch(self, release, batch_id))

        interval = f"{to_micros(options.every)} microseconds"
        query = (
            stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation", paths.join_path(self._target.path, "_checkpoint")
            )
            .trigger(
                **(
                    {"processingTime": interval}
                    if options.follow
                    else {"availableNow": True}
                )
            )
            .foreachBatch(publish_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def maintain(
        self, table: LiveTable, stream: DataFrame, options: StreamOptions
    ) -> DataFrame:
        """Write each micro-batch of the stream to a table and return the table once the query terminates."""
        self.run(stream, lambda batch_df, batch: batch.write(table, batch_df), options)
        return self.read(table)


@dataclass(frozen=True)
class Batch:
    """The context through which one micro-batch reads and writes its target."""

    target: LiveTarget
    release: Release
    id: int

    def earlier(self, table: LiveTable, matching: DataFrame | None = None) -> DataFrame:
        """Read the table as it was before this batch, optionally filtered by `matching` as in `LiveTableStore.read`."""
        return self.target.read(table, range(SEED_BATCH_ID, self.id), matching)

    def write(self, table: LiveTable, df: DataFrame) -> DataFrame:
        """Write this batch's rows and return them read back from storage. Every batch must write every table."""
        return self.target.write(self.release, table, df, self.id)
