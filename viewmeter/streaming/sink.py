"""Exactly-once ``foreachBatch`` sink that writes micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewmeter.sources.paths import SharedPath
from viewmeter.sources.store import Commit, Store


def start(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[Commit, DataFrame], object],
    interval_seconds: float | None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` on each micro-batch in a single commit.

    The commit's ``batch`` mark records the batch ID, so a batch replayed after a crash is skipped
    if already committed. The checkpoint lives inside the store so the two cannot be separated. If
    ``interval_seconds`` is None, the query processes all available data and then stops.
    """
    checkpoint_path = f"{store.root}/checkpoint"
    if store.version and not SharedPath(store.spark, checkpoint_path).exists():
        raise ValueError(
            f"{store.root} holds results but no checkpoint that says of which rows"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_reached("batch", batch_id):
            # Spark saves the state of a stateful query only if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit(batch=batch_id) as commit:
            process_batch(commit, batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    if interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{round(interval_seconds * 1000)} milliseconds"
        )
    return writer.start(checkpointLocation=checkpoint_path)
