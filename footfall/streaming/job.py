"""Base class for running an incremental job with Structured Streaming."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.incremental.job import IncrementalJob
from footfall.sources.folders import list_folder


class StreamingJob(IncrementalJob):
    """A job that applies each micro-batch as an incremental load.

    Mobile clients can upload events weeks late and with clock skew, so these jobs set no watermark
    and never drop late rows. The history needed for late data is mostly stored in Parquet by date
    rather than in the executors' state stores, so it is only read when a batch affects that date.

    The streaming checkpoint is in the store's directory, and the two must be kept together: a
    restarted job replays its last batch, and the store detects the replay by batch id.
    """

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the input streams into the rows passed to :meth:`revise`."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query.

        ``every`` is a trigger interval such as ``"5 minutes"``. If it is omitted, the query
        processes all available data and then stops.
        """
        checkpoint = f"{self.store.path}/_checkpoint"
        if self.store.has("batch-0") and not list_folder(self.store.spark, checkpoint):
            raise RuntimeError(
                f"{checkpoint} is gone, so new batches would pass for old ones"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait until it has caught up or is stopped, and return the result."""
        self.start(*streams, every=every).awaitTermination()
        return self.result()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.apply(f"batch-{batch_id}", batch_df):
            # Force evaluation: Spark only rebuilds its state for a replayed batch if it is computed.
            batch_df.write.format("noop").mode("append").save()
