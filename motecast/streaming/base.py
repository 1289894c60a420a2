"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from motecast.jobs.store import Store
from motecast.operators.readings import parse_items, get_valid_readings
from motecast.session import pinned_partitions
from motecast.sinks.batch_folders import BatchFolderTable
from motecast.streaming.closing import DayPartitionedTable


class StreamJob(ABC):
    """A streaming job that writes to its own ``folder`` in a store."""

    name: str

    def __init__(self, store: Store):
        self.store = store
        self.folder = f"{store.root}/streams/{self.name}"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the stream writer with the job's transformation and sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output across all batches processed so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or with ``availableNow`` if omitted."""
        trigger_options = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", f"{self.store.root}/checkpoints/{self.name}"
        )
        with pinned_partitions(stream_df.sparkSession):
            return writer.trigger(**trigger_options).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()


class MergingJob(StreamJob):
    """A streaming job that merges each micro-batch into the output of earlier batches."""

    output_mode = "append"

    def day_table(self, name: str, schema: str) -> DayPartitionedTable:
        """Return a table in this job's directory, keyed by device and day."""
        return DayPartitionedTable(self.store.spark, f"{self.folder}/{name}", schema)

    def device_table(self, name: str, schema: str) -> BatchFolderTable:
        """Return a table in this job's directory, keyed by device."""
        return BatchFolderTable(
            self.store.spark, f"{self.folder}/{name}", schema, ["device_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. By default, parse the raw items and keep the valid readings."""
        return get_valid_readings(parse_items(stream_df))

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. After a failure, it is replayed with the same rows and ``batch_id``."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
