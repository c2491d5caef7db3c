"""Alerts for objects whose query count exceeds a wave threshold between weekly runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waveplan.operators.access import OBJECT_KEY, extract_accesses, split_path
from waveplan.session import write_and_reread
from waveplan.settings import Settings
from waveplan.sources.merges import Buckets
from waveplan.sources.store import Store
from waveplan.streaming import micro_batches

FIRST_QUERIES_TABLE = "promotion_first_queries"
ALERTS_TABLE = "promotion_alerts"
ALERTS_SCHEMA = (
    "object_path string, object_type string, threshold bigint, crossed_at timestamp_ntz"
)


def start_promotion_alerts_stream(
    access_stream: DataFrame, settings: Settings, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains one alert per object and threshold.

    An alert's timestamp is the load time of the query that exceeded the threshold. This depends only on
    an object's earliest N + 1 queries, where N is the highest threshold, so only those are retained.
    Merging a batch into them is idempotent and order-independent: a late file can move an alert's
    timestamp earlier, but never duplicates the alert. Both tables are bucketed by object, and each
    batch rewrites only the buckets that contain its objects.
    """
    thresholds = sorted({settings.waves.regular_queries, settings.waves.heavy_queries})
    columns = [*OBJECT_KEY, "query_id", "loaded_at"]

    def process_batch(batch_df: DataFrame, _batch_name: str) -> None:
        new_df = write_and_reread(_get_earliest_queries(batch_df, thresholds[-1] + 1))
        buckets = Buckets.touched_by(new_df, OBJECT_KEY, store, FIRST_QUERIES_TABLE)
        merged_df = buckets.read(store, FIRST_QUERIES_TABLE, new_df.schema).unionByName(
            new_df
        )
        buckets.replace(
            store,
            FIRST_QUERIES_TABLE,
            _get_earliest_queries(merged_df, thresholds[-1] + 1),
        )
        crossings_df = buckets.read(store, FIRST_QUERIES_TABLE, new_df.schema).select(
            *OBJECT_KEY,
            (F.col("place") - 1).cast("long").alias("threshold"),
            F.col("loaded_at").alias("crossed_at"),
        )
        buckets.replace(
            store, ALERTS_TABLE, crossings_df.where(F.col("threshold").isin(thresholds))
        )

    extracted_stream = (
        extract_accesses(access_stream, settings)
        .select(*columns)
        .dropna(subset=["query_id", "loaded_at"])
    )
    return micro_batches.start(
        extracted_stream, store, ALERTS_TABLE, process_batch, every
    )


def read_alerts(store: Store) -> DataFrame:
    """Read the alerts raised so far."""
    return split_path(store.read(ALERTS_TABLE, ALERTS_SCHEMA))


def _get_earliest_queries(accesses_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` distinct queries for each object, ranked by load time.

    Spark applies the limit within each task before the shuffle, which avoids skew from hot objects.
    """
    first_loads_df = accesses_df.groupBy(*OBJECT_KEY, "query_id").agg(
        F.min("loaded_at").alias("loaded_at")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*OBJECT_KEY).orderBy("loaded_at", "query_id")
    )
    return first_loads_df.withColumn("place", row_number).where(F.col("place") <= limit)
