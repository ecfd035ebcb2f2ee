"""Shared helpers for starting streaming queries and deduplicating redelivered rows."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from reviewtone.runtime import create_small_df
from reviewtone.sources import storage

# RocksDB keeps state on executor disks, off the heap. Changelog checkpointing uploads only changes.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and watermark options for a streaming query.

    With a trigger ``interval`` such as ``"30 seconds"``, the query runs until stopped. Without one,
    it processes the available data and terminates. By default, each row is counted once however
    late it arrives, which requires unbounded state. A ``lateness`` such as ``"7 days"`` sets a
    watermark delay that bounds the state and drops rows older than the watermark.
    """

    interval: str | None = None
    lateness: str | None = None

    def watermarked(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return ``df``, with a watermark on ``time_column`` if ``lateness`` is set."""
        return df.withWatermark(time_column, self.lateness) if self.lateness else df


def deduplicate_stream(
    df: DataFrame, id_column: str, time_column: str, options: StreamOptions
) -> DataFrame:
    """Deduplicate an at-least-once stream by ID, assuming redelivered rows are identical.

    Spark's streaming deduplication shuffles all duplicates of an ID to the same task. Duplicates
    are first dropped within each Arrow batch so that a hot key cannot overload that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    prefiltered = df.mapInArrow(deduplicate_batches, df.schema)
    return options.watermarked(prefiltered, time_column).dropDuplicates(
        [id_column, time_column]
    )


def append_to_table(
    df: DataFrame, path: str, folder: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    writer = df.writeStream.format("parquet").option("path", path)
    return _start_query(df, writer, folder, options)


def start_foreach_batch(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    folder: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch's new or updated rows and a 1-based version.

    After a restart, the last version may be replayed with the same rows.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: batch_fn(batch_df, batch_id + 1)
    )
    return _start_query(df, writer, folder, options)


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a stream's Parquet output, or return an empty DataFrame if no batch has run yet."""
    if not storage.exists(spark, path):
        return create_small_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(*StructType.fromDDL(schema).names)
    )


def _start_query(
    df: DataFrame, writer: DataStreamWriter, folder: str, options: StreamOptions
) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )

    # A query copies the session config at startup, so the defaults are only set temporarily.
    # User-provided settings take precedence.
    conf = df.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_SETTINGS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_SETTINGS[key])
        return writer.start()
    finally:
        for key in unset_keys:
            conf.unset(key)
