"""Streaming job that keeps the metrics table up to date from the access log."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waveplan.operators.access import (
    OBJECT_KEY,
    extract_accesses,
    split_path,
    with_query_date,
    filter_to_window,
)
from waveplan.operators.metrics import METRICS_TABLE, MODEL_KEY_COLUMNS, model_metrics
from waveplan.operators.prefilter import apply_bloom_filter
from waveplan.operators.snapshots import store_snapshot, read_snapshot_settings
from waveplan.session import estimate_size_bytes, write_and_reread
from waveplan.settings import Settings
from waveplan.sources import access_store
from waveplan.sources.merges import null_safe_anti_join
from waveplan.sources.store import Store
from waveplan.sources.tables import (
    OBJECT_DEPENDENCIES,
    QUERY_HISTORY,
    compute_source_fingerprint,
    read_table,
)
from waveplan.streaming import micro_batches

STATIC_TABLES = (QUERY_HISTORY, OBJECT_DEPENDENCIES)


def start_usage_metrics_stream(
    access_stream: DataFrame,
    source: str,
    settings: Settings,
    store: Store,
    every: str | None = None,
    clock: Callable[[], datetime] | None = None,
) -> StreamingQuery:
    """Start a stream that ingests each access log file once and refreshes the metrics after each batch.

    Exact distinct counts and percentiles cannot be merged or retracted, so each refresh recomputes them
    from the stored accesses. The query log and dependency list are re-read from ``source`` every time.
    ``clock`` supplies the run time for each refresh; without it, the run time stays fixed.
    Only accesses that pass the filters are stored, so a longer lookback or wider scope requires a new store.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        access_store.append(store, batch_df, batch_name)
        refresh_metrics(
            source,
            settings.but(run_time=clock()) if clock else settings,
            store,
            batch_name,
        )

    extracted_stream = with_query_date(
        extract_accesses(access_stream, settings)
    ).select(*access_store.ACCESS_STORE_COLUMNS)
    return micro_batches.start(
        extracted_stream, store, METRICS_TABLE, process_batch, every
    )


def refresh_metrics(
    source: str, settings: Settings, store: Store, batch_name: str | None = None
) -> DataFrame:
    """Overwrite the metrics table using the stored accesses within the lookback window.

    If the batch ``batch_name`` is the only change since the last refresh, only its objects are recomputed,
    and the query log scan is filtered to their queries. If the batch makes up most of the window, this
    saves nothing, so a full refresh runs instead.
    """
    start_date = settings.window_start and settings.window_start.date()
    stored_df = access_store.read(store, start_date)
    accesses_df = filter_to_window(stored_df, settings.window_start)
    query_log_df, dependencies_df = (
        read_table(store.spark, source, table) for table in STATIC_TABLES
    )
    fingerprint = compute_source_fingerprint(store.spark, source, STATIC_TABLES)
    is_append_only = batch_name and _inputs_unchanged(store, settings, fingerprint)
    new_df = (
        access_store.read(store, start_date, batch_name)
        if is_append_only
        else stored_df
    )
    if is_append_only and 2 * estimate_size_bytes(new_df) <= estimate_size_bytes(
        stored_df
    ):
        affected_keys_df = write_and_reread(new_df.select(*OBJECT_KEY).distinct())
        accesses_df = write_and_reread(
            apply_bloom_filter(accesses_df, affected_keys_df, "object_path").join(
                affected_keys_df, OBJECT_KEY, "left_semi"
            )
        )
        recomputed_df = model_metrics(
            accesses_df,
            apply_bloom_filter(query_log_df, accesses_df, "query_id"),
            dependencies_df,
            settings,
        )
        metrics_df = null_safe_anti_join(
            store.read(METRICS_TABLE),
            split_path(affected_keys_df, "model_name"),
            MODEL_KEY_COLUMNS,
        ).union(recomputed_df)
    else:
        metrics_df = model_metrics(accesses_df, query_log_df, dependencies_df, settings)
    return store_snapshot(
        store, METRICS_TABLE, metrics_df, settings, side_files=fingerprint
    )


def _inputs_unchanged(store: Store, settings: Settings, side_files: int | None) -> bool:
    if side_files is None or not store.exists(METRICS_TABLE):
        return False
    fingerprint_matches = store.notes(METRICS_TABLE).get("side_files") == side_files
    return (
        fingerprint_matches and read_snapshot_settings(store, METRICS_TABLE) == settings
    )
