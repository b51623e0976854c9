"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def build_checkpointed_writer(
    stream_df: DataFrame, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every `interval` (e.g. "1 minute"), or `availableNow` if unset."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `batch_fn` on each micro-batch. It must be idempotent, since a batch is replayed after a crash."""
    writer = build_checkpointed_writer(stream_df, checkpoint_dir, interval).outputMode(
        "update"
    )
    return writer.foreachBatch(lambda batch_df, _: batch_fn(batch_df)).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
