"""Streaming file sources and query lifecycle management."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillcast.session import default_settings
from tillcast.sources import files
from tillcast.sources.batch_table import BatchTable

FILE_SOURCE_OPTIONS = {
    "maxBytesPerTrigger": 256 * 2**30,
    # By default, Spark silently skips files more than a week older than the newest file.
    "maxFileAge": "36500d",
}

# These jobs must retain state indefinitely, so no watermark bounds it. RocksDB keeps state on
# disk instead of the heap, and changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Inbox:
    """A landing directory for Parquet files with a declared schema. It may be empty at startup."""

    spark: SparkSession
    folder: str
    schema: StructType

    def stream(self) -> DataFrame:
        """Read the directory as a stream, processing any backlog in size-limited batches."""
        files.ensure_folder(self.spark, self.folder)
        reader = self.spark.readStream.schema(self.schema)
        return reader.options(**FILE_SOURCE_OPTIONS).parquet(self.folder)

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the directory as new files."""
        df.select(self.schema.names).write.parquet(self.folder, mode="append")


class StreamingJob(ABC):
    """Streaming queries that store their tables and checkpoints under one ``folder``.

    A job restarted on the same directory resumes without losing or duplicating rows. The number of
    state partitions is fixed by the session's shuffle partition count on the first run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

    def start(self, every: str | None = None) -> list[StreamingQuery]:
        """Start the queries, using ``every`` (such as '1 minute') as the trigger interval.

        If it is omitted, they process all available data and stop, which suits a scheduled job.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writers = self.writers()
        with default_settings(self.spark, STATE_STORE_SETTINGS):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.path("checkpoints", name)
                )
                for name, writer in writers.items()
            ]

    def run(self, every: str | None = None) -> None:
        """Start the queries and await termination. If one fails, stop all and raise its error."""
        active_queries = self.start(every)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def path(self, *parts: str) -> str:
        """Return the URI of one of the job's tables or checkpoints."""
        return files.join(self.folder, *parts)

    def _append_to(self, table: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer for Spark's file sink, whose metadata log ensures exactly-once output."""
        return df.writeStream.format("parquet").option("path", self.path(table))

    def _upsert_into(
        self, table: BatchTable, aggregated_df: DataFrame
    ) -> DataStreamWriter:
        """Return a writer that upserts only the aggregate rows updated by each batch."""

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                # This replayed batch is already written, but must still run to update Spark's state.
                updates_df.write.format("noop").mode("append").save()
            else:
                table.upsert(batch_id, updates_df)

        return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
