"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from vigilog.sources import scratch
from vigilog.sources.batch_tables import BatchId, BatchTable


class StreamJob(ABC):
    """A streaming job that maintains tables in a folder, next to its checkpoint.

    After a restart, Spark replays the unfinished micro-batch with the same batch ID, and any table that has already
    committed that ID skips the write. These idempotent writes give exactly-once semantics.
    """

    # Names of the input tables in `TABLE_SCHEMAS`. `start` takes one stream for each.
    inputs: tuple[str, ...]

    # Whether the output references input rows by ID. If so, `prepare` must be stateless.
    cites_rows = False

    # If set, folders written by this run are deleted this many seconds after it compacts them.
    reclaim_after: float | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the plan. Put filters here so they can be pushed down to the source."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Update the tables with one micro-batch of prepared rows. `batch_df` should be evaluated only once."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result. Safe to call at any time, including from another application."""

    def tables(self) -> list[BatchTable]:
        """Return the tables that hold the job's results and state."""
        return [attr for attr in vars(self).values() if isinstance(attr, BatchTable)]

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        """Call `apply` on one micro-batch, then clean up its intermediate results."""
        with scratch.scope():
            self.apply(batch_df, BatchId("stream", batch_number))

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job. `every` is the trigger interval; without it, process the available data and stop."""
        return self.launch(self.prepare(*streams), self.process, every)

    def launch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        every: str | None,
    ) -> StreamingQuery:
        """Start a `foreachBatch` query that calls `batch_fn` on each micro-batch, using this job's checkpoint."""

        def process_and_reclaim(batch_df: DataFrame, batch_number: int) -> None:
            batch_fn(batch_df, batch_number)
            if self.reclaim_after is not None:
                for table in self.tables():
                    table.reclaim(self.reclaim_after)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream.writeStream.outputMode("update").foreachBatch(
            process_and_reclaim
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()
