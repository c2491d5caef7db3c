"""Streaming jobs that process all available files and then stop.

When rerun with the same target, a job reads only new files. To run one continuously,
start it from `waveplan.streaming` with a trigger interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waveplan.operators.metrics import METRICS_TABLE
from waveplan.plans.inputs import DEFAULT_SETTINGS
from waveplan.settings import Settings
from waveplan.sources import access_store
from waveplan.sources.store import Store
from waveplan.sources.tables import (
    ACCESS_EXPORT,
    ACCESS_HISTORY,
    QUERY_HISTORY,
    validate_tables,
    stream_table,
)
from waveplan.streaming import (
    export_ingest,
    last_use,
    log_join,
    promotions,
    rolling_usage,
    usage_metrics,
)


def incremental_usage_metrics(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    access_source: str | None = None,
) -> DataFrame:
    """Update the stored metrics as of the run time, reading only new access log files.

    ``access_source`` is the location of those files, if different from ``source``.
    """
    target = target or Store.scratch(spark)
    validate_tables(spark, source, usage_metrics.STATIC_TABLES)
    stream = _read_input_stream(
        access_source or source, ACCESS_HISTORY, target, access_store.ACCESS_STORE_TABLE
    )
    query = usage_metrics.start_usage_metrics_stream(stream, source, settings, target)
    query.awaitTermination()
    if any(progress.numInputRows for progress in query.recentProgress):
        return target.read(METRICS_TABLE)
    return usage_metrics.refresh_metrics(source, settings, target)


def stream_access_export(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Ingest exported JSON lines into a validated, deduplicated access table."""
    target = target or Store.scratch(spark)
    lines = _read_input_stream(
        source, ACCESS_EXPORT, target, export_ingest.EXPORTED_ACCESSES_TABLE
    )
    export_ingest.start_export_ingest(lines, settings, target).awaitTermination()
    return export_ingest.read_exported_accesses(target)


def stream_join_logs(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Enrich accesses with query cost and status using a stream-stream join of the two logs."""
    target = target or Store.scratch(spark)
    streams = (
        _read_input_stream(source, table, target, log_join.COSTED_ACCESSES_TABLE)
        for table in (ACCESS_HISTORY, QUERY_HISTORY)
    )
    log_join.start_log_join_stream(*streams, settings, target).awaitTermination()
    return log_join.costed_accesses(target)


def stream_rolling_usage(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Track rolling seven-day usage per schema, to show where usage is growing or declining."""
    target = target or Store.scratch(spark)
    stream = _read_input_stream(
        source, ACCESS_HISTORY, target, rolling_usage.ROLLING_USAGE_TABLE
    )
    rolling_usage.start_rolling_usage_stream(
        stream, settings, target
    ).awaitTermination()
    return rolling_usage.rolling_usage(target)


def stream_last_use(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Maintain a table of each object's last access time and user, to check before retiring it."""
    target = target or Store.scratch(spark)
    stream = _read_input_stream(source, ACCESS_HISTORY, target, last_use.LAST_USE_TABLE)
    last_use.start_last_use_stream(stream, settings, target).awaitTermination()
    return last_use.read_last_use(target, settings.run_time)


def stream_wave_promotions(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Emit an alert when an object's query count exceeds a wave threshold."""
    target = target or Store.scratch(spark)
    stream = _read_input_stream(source, ACCESS_HISTORY, target, promotions.ALERTS_TABLE)
    promotions.start_promotion_alerts_stream(
        stream, settings, target
    ).awaitTermination()
    return promotions.read_alerts(target)


def _read_input_stream(
    source: str, table: str, target: Store, output_table: str
) -> DataFrame:
    """Read an input table as a stream, validating its schema only on the first run to avoid reopening old files."""
    if not target.exists(output_table):
        validate_tables(target.spark, source, [table])
    return stream_table(target.spark, source, table)
