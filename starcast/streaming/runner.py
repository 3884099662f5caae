"""Shared utilities for running streaming jobs and backfilling them from a stored table."""

from collections.abc import Callable
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starcast.operators.skew import is_small_input, partition_count
from starcast.storage import exists, publish, scratch_path, scratch_scope

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to a table. ``read`` returns the table's current contents.

    The checkpoint and table share one directory. A job recreated on that directory resumes from
    the checkpoint with exactly-once semantics. State can grow without bound, so it is stored
    off-heap in RocksDB unless the session configures its own state store provider.
    """

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self._start(availableNow=True).awaitTermination()
        return self.read()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query, setting RocksDB defaults only while it copies the session config."""
        with _start_lock:
            unset_keys = [
                key
                for key in _ROCKSDB_STATE_SETTINGS
                if self.spark.conf.get(key, None) is None
            ]
            try:
                for key in unset_keys:
                    self.spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
                return self.writer.trigger(**trigger).start()
            finally:
                for key in unset_keys:
                    self.spark.conf.unset(key)


def foreach_batch_writer(
    stream_df: DataFrame, job_dir: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to ``handler``.

    A batch ID may be replayed after a restart. Each batch is materialized first, so streaming state
    advances exactly once however often ``handler`` reads it. This also lets its joins use adaptive
    query execution, which is disabled in a stateful stream's own session.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = scratch_path(spark, "batch")
            batch_df.write.parquet(path)
            handler(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    writer = stream_df.writeStream.foreachBatch(
        partial(copy_context().run, process_batch)
    )
    return writer.option("checkpointLocation", f"{job_dir}/checkpoint")


def replay_as_stream(df: DataFrame, source_dir: str, num_batches: int = 3) -> DataFrame:
    """Replay a table's rows unchanged as micro-batches, using ``source_dir`` as a file source.

    An existing ``source_dir`` is reused as is, so a backfill can resume.
    """
    spark = df.sparkSession
    files_per_batch = 1 if is_small_input(df) else partition_count(df)
    if not exists(spark, source_dir):
        publish(
            spark,
            source_dir,
            df.repartition(num_batches * files_per_batch).write.parquet,
        )
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir)
