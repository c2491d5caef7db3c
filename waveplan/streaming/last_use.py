"""Streaming job that tracks when and by whom each object was last read."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waveplan.functions.times import EPOCH, days_since, moment
from waveplan.operators.access import OBJECT_KEY, extract_accesses, split_path
from waveplan.settings import Settings
from waveplan.sources.merges import upsert
from waveplan.sources.store import Store
from waveplan.streaming import micro_batches

LAST_USE_TABLE = "last_use"
LAST_USE_SCHEMA = """
    object_path string, object_type string, first_used_at timestamp_ntz, last_used_at timestamp_ntz, last_user string"""


def start_last_use_stream(
    access_stream: DataFrame, settings: Settings, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the objects accessed in each batch, ignoring the lookback window.

    The streaming state holds one row per object.
    """
    latest_first_sort_key = F.struct(
        moment(EPOCH) - F.col("query_start_time"), "user_name"
    )
    last_use_stream = (
        extract_accesses(access_stream, settings.but(lookback_days=None))
        .groupBy(*OBJECT_KEY)
        .agg(
            F.min("query_start_time").alias("first_used_at"),
            F.max("query_start_time").alias("last_used_at"),
            F.min(latest_first_sort_key)["user_name"].alias("last_user"),
        )
    )

    def process_batch(updates_df: DataFrame, _batch_name: str) -> None:
        updates_df.persist()
        try:
            upsert(store, LAST_USE_TABLE, updates_df, OBJECT_KEY)
        finally:
            updates_df.unpersist()

    return micro_batches.start(
        last_use_stream,
        store,
        LAST_USE_TABLE,
        process_batch,
        every,
        output_mode="update",
    )


def read_last_use(store: Store, run_time: datetime) -> DataFrame:
    """Read the last-use table and add ``days_since_last_use`` as of ``run_time``."""
    last_use_df = split_path(store.read(LAST_USE_TABLE, LAST_USE_SCHEMA))
    return last_use_df.withColumn(
        "days_since_last_use", days_since("last_used_at", run_time)
    )
