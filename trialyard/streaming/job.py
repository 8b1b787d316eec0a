"""Base classes and helpers for streaming jobs: file ingestion, checkpointing and deduplication."""

import json
from abc import ABC, abstractmethod

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from trialyard.schema import TABLE_SCHEMAS
from trialyard.session import default_settings, is_local
from trialyard.storage.files import FileSystem
from trialyard.storage.scratch import materialize, temporary_scratch
from trialyard.storage.table import Table

# State never expires, so store it on disk rather than on the heap. Explicit session settings take precedence.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory limit across an executor's state stores, regardless of its partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Disable preallocation, which reserves megabytes of disk per partition even for nearly empty stores.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start_with_rocksdb_state(
    spark: SparkSession, writer: DataStreamWriter
) -> StreamingQuery:
    """Start a streaming query with RocksDB as the default state store, so state can exceed executor memory."""
    defaults = dict(STATE_STORE_CONF)
    if is_local(spark):
        # Each batch commits one state store per partition, and Spark's default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # The query copies the session config at startup, so the defaults only need to be set temporarily.
    with default_settings(spark, defaults):
        return writer.start()


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from an input directory.

    The checkpoint and results are stored under ``folder``. Restarting with the same folder resumes from the checkpoint.
    """

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, path: str, files_per_batch: int, interval: str | None = None
    ) -> StreamingQuery:
        """Poll ``path`` for new files every ``interval``. Without an interval, process the available files and stop."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.source]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        writer = self.writer(reader.parquet(path)).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return start_with_rocksdb_state(self.spark, writer.trigger(**trigger))

    def catch_up(self, path: str, files_per_batch: int) -> DataFrame:
        """Process the files available in ``path`` and return the current result."""
        self.start(path, files_per_batch).awaitTermination()
        return self.result()

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""


class RevisionJob(StreamJob):
    """Base class for jobs that consume the revision stream and update tables after each micro-batch.

    The source has no bound on lateness, so no watermark is set and late revisions are always processed.
    """

    source = "trial_updates"
    _query_id: str | None = None

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", writer=self._query_id)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._run_batch)
        )

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: int) -> None:
        """Update the tables from one micro-batch of ``transform`` output. A failed batch is replayed."""

    def _run_batch(self, batch_df: DataFrame, batch: int) -> None:
        metadata_path = f"{self.folder}/checkpoint/metadata"
        self._query_id = json.loads(
            FileSystem(self.spark, metadata_path).read_text(metadata_path)
        )["id"]
        # Evaluating the batch commits its state, so materialize it exactly once, even if every write is skipped.
        with temporary_scratch(self.spark):
            self.apply(materialize(batch_df, "batch"), batch)


def deduplicate_by_key(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate on ``key_cols`` across all batches, deduplicating map-side first to limit skew from hot keys."""

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def deduplicate_with_counts(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the batch where it first appears, with its count in that batch as ``copies``."""
    # In a streaming query, current_timestamp returns the batch timestamp, which is stable across replays.
    counts_df = (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )
    return counts_df.filter("is_new").drop("is_new")
