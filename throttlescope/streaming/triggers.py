"""Helpers for starting streaming queries that write to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from throttlescope.sources.store import Run, Store


def make_idempotent_batch_handler(
    store: Store, name: str, write_batch: Callable[[Run, DataFrame], None]
) -> Callable[[DataFrame, int], None]:
    """Return a `foreachBatch` handler that commits each batch with its ID and skips replays."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.note(name, -1):
            with store.run() as run:
                run.notes[name] = batch_id
                write_batch(run, batch_df)
        else:
            # Consume the replayed batch anyway: Spark only updates streaming state for data that is read.
            batch_df.write.format("noop").mode("append").save()

    return process_batch


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query with the trigger interval `every`, such as "10 minutes".

    Without an interval, the query processes all available data and stops. The checkpoint is kept
    inside the store so that the two stay together. Spark replays interrupted batches, so
    `process_batch` must be idempotent. No watermark is set, since tests can arrive years late and
    must still be counted.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
