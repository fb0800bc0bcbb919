"""Base classes for streaming jobs, covering output paths, checkpoints and exactly-once writes.

No job uses a watermark, because late rows must be processed however late they arrive. State
therefore grows with the number of keys, and is kept on disk in RocksDB rather than on the heap.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from desklens.sources.keyed_table import KeyedTable

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under one path.

    A job restarted with the same path resumes from its checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's output as of its last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as the trigger interval, or ``availableNow`` if unset."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.path}/checkpoint"
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        with _START_LOCK, _default_settings(
            stream_df.sparkSession, _STATE_STORE_DEFAULTS
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the job's output."""
        self.start(stream_df).awaitTermination()
        return self.read()


class TableJob(StreamJob):
    """A streaming job that ends each batch with one commit to its ``table``.

    Batch IDs match commit numbers, which lets the job detect replayed batches.
    """

    table: KeyedTable

    @abstractmethod
    def _transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, which run in update output mode."""

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one batch. The commit must come last, and any step before it may be retried."""
        self.table.upsert(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            self._transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._on_batch)
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        commits = self.table.commits
        if batch_id == commits:
            self._store(batch_df, batch_id)
        elif batch_id == commits - 1:
            # Already committed, but Spark only updates its state when the batch is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"{self.path}: batch {batch_id} does not follow {commits} commits"
            )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause skew. ``current_timestamp`` is fixed per batch, even on replay.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped_df.groupBy(stream_df.columns)
        .agg(is_new.alias("_new"))
        .where("_new")
        .drop("_new")
    )


@contextmanager
def _default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query retains its starting config."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
