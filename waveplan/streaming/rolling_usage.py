"""Usage per schema over seven-day sliding windows, with a new window starting each midnight."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waveplan.functions.names import path_part
from waveplan.operators.access import extract_accesses, with_query_date
from waveplan.operators.daily_usage import (
    collect_distinct_dates,
    overwrite_date_partitions,
)
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.streaming import micro_batches

WINDOW_DAYS = 7

USER_DAYS_TABLE = "rolling_usage_user_days"
ROLLING_USAGE_TABLE = "rolling_usage"
ROLLING_USAGE_SCHEMA = """
    window_start timestamp_ntz, database_name string, schema_name string,
    accesses bigint, users bigint, last_used_at timestamp_ntz"""


def start_rolling_usage_stream(
    access_stream: DataFrame, settings: Settings, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a stream that stores each batch's totals by schema, user and date, and recomputes the affected windows."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        totals_df = batch_df.groupBy("usage_date", "user_name", "schema_path").agg(
            F.count("*").alias("accesses"),
            F.max("query_start_time").alias("last_used_at"),
        )
        batch_dates = collect_distinct_dates(
            store.append(
                USER_DAYS_TABLE,
                totals_df.sortWithinPartitions("usage_date"),
                batch_name,
            )
        )
        window_starts = {
            day - timedelta(days=n) for day in batch_dates for n in range(WINDOW_DAYS)
        }
        covered_dates = {
            start + timedelta(days=n)
            for start in window_starts
            for n in range(WINDOW_DAYS)
        }
        windows_df = _aggregate_rolling_windows(
            store.read(USER_DAYS_TABLE, totals_df.schema).where(
                F.col("usage_date").isin(covered_dates)
            )
        )
        affected_windows_df = windows_df.where(
            F.col("window_start").cast("date").isin(window_starts)
        )
        overwrite_date_partitions(
            store, ROLLING_USAGE_TABLE, affected_windows_df, "window_start"
        )

    schema_path = F.substring_index("object_path", ".", 2).alias("schema_path")
    extracted_stream = extract_accesses(access_stream, settings).select(
        "user_name", "query_start_time", schema_path
    )
    dated_stream = with_query_date(extracted_stream, "usage_date")
    return micro_batches.start(
        dated_stream, store, ROLLING_USAGE_TABLE, process_batch, every
    )


def rolling_usage(store: Store) -> DataFrame:
    """Read all stored windows, including those that are still open."""
    return store.read(ROLLING_USAGE_TABLE, ROLLING_USAGE_SCHEMA)


def _aggregate_rolling_windows(daily_totals_df: DataFrame) -> DataFrame:
    """Aggregate daily per-user totals into sliding windows for each schema.

    Users are counted on their first active day in each window, which avoids shuffling each user seven times.
    """
    previous_usage_date = F.lag("usage_date").over(
        Window.partitionBy("user_name", "schema_path").orderBy("usage_date")
    )
    window_start = F.date_sub("usage_date", "back")
    is_first_day_in_window = F.isnull("seen_before") | (
        F.col("seen_before") < window_start
    )
    windows_df = (
        daily_totals_df.withColumn("seen_before", previous_usage_date)
        .withColumn("back", F.explode(F.lit(list(range(WINDOW_DAYS)))))
        .groupBy(window_start.alias("start"), "schema_path")
        .agg(
            F.sum("accesses").alias("accesses"),
            F.count(F.when(is_first_day_in_window, F.col("user_name"))).alias("users"),
            F.max("last_used_at").alias("last_used_at"),
        )
    )
    return windows_df.select(
        F.col("start").cast("timestamp_ntz").alias("window_start"),
        path_part("schema_path", 1).alias("database_name"),
        path_part("schema_path", 2).alias("schema_name"),
        "accesses",
        "users",
        "last_used_at",
    )
