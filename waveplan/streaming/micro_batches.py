"""Helper for starting ``foreachBatch`` streaming queries that write to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waveplan.sources.store import Store


def start(
    stream: DataFrame,
    store: Store,
    table: str,
    process_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch's DataFrame and name.

    ``every`` is the trigger interval, such as ``"10 minutes"``. Without it, the query processes the
    available data and stops. After a restart, Spark replays the uncommitted batch under the same name,
    so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", store.progress_folder(table)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    ).start()
