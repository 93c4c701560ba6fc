"""Shared helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Without a watermark, state grows unbounded, so keep it on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a numeric ``key``, no matter how late a duplicate arrives.

    Streaming ``dropDuplicates`` shuffles all rows with a key to one task, so each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(batches):
        return (
            batch.take(np.unique(batch[key], return_index=True)[1]) for batch in batches
        )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def for_each_batch(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, batch_id)`` for each micro-batch.

    The query triggers every ``interval``, such as ``1 minute``. Without one, it processes the available data and stops.

    On restart, Spark replays the uncommitted batch with the same batch ID. Handlers publish their output under that ID
    and skip replays, which gives exactly-once semantics. The state store defaults to RocksDB unless the session
    configures another provider.
    """
    for name, value in STATE_SETTINGS.items():
        stream.sparkSession.conf.set(name, stream.sparkSession.conf.get(name, value))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.option(
        "checkpointLocation", f"{folder}/checkpoint"
    ).trigger(**trigger)
    return writer.outputMode(mode).foreachBatch(handler).start()


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates and raise its error if it failed. Stop the query if interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()
