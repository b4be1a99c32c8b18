"""Helpers to start streaming queries, await termination and read their output tables."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsift.session import set_defaults
from cardsift.settings import StreamSettings
from cardsift.sources.folders import Folder
from cardsift.streaming.keyed_table import KeyedTable

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Applied to each query unless already set on the session. Request ids outgrow the heap, so
# state is stored in RocksDB. No query here waits for the watermark to emit rows, so no-data
# micro-batches would have nothing to write.
_QUERY_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
_CHECKPOINT_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_MANAGER = "checkpointing.FileSystemBasedCheckpointFileManager"
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamHandle:
    """Started streaming queries, upstream first, and a function that reads their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the queries terminate and return the table. If one fails, all are stopped."""
        try:
            active = self.queries
            while active:
                active = [query for query in active if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start(
    writer: DataStreamWriter, checkpoint: Folder, settings: StreamSettings
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint."""
    if settings.interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.interval_s} seconds")
    spark = checkpoint.spark
    defaults = dict(_QUERY_DEFAULTS)
    if checkpoint.is_local():
        # On one machine, 200 state stores and a writer that forks per file only add overhead.
        defaults[_CHECKPOINT_MANAGER_KEY] = (
            f"{_STREAMING_PACKAGE}.{_FILESYSTEM_CHECKPOINT_MANAGER}"
        )
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    # A query copies the session config at startup, so the defaults can be unset afterwards.
    with _START_LOCK:
        applied_keys = set_defaults(spark, defaults)
        try:
            return writer.option("checkpointLocation", checkpoint.path).start()
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def start_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], output: Folder, settings: StreamSettings
) -> StreamHandle:
    """Upsert the updated rows of a streaming aggregation into a table under `output`."""
    table = KeyedTable(
        output / "table", agg_df.schema, keys, settings.keep_replaced_batches
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return StreamHandle([start(writer, output / "checkpoint", settings)], table.read)
