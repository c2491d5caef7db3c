"""Jobs that load, merge and backfill stored tables. Each is safe to rerun after an interruption."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.operators import daily_usage, history, usage
from waveplan.operators.access import (
    OBJECT_COLUMNS,
    extract_accesses,
    split_path,
    with_query_date,
)
from waveplan.plans.inputs import DEFAULT_SETTINGS, PLAN_SOURCE_TABLES, read_accesses
from waveplan.plans.measures import query_metrics
from waveplan.settings import Settings
from waveplan.sources import access_export, access_store, merges
from waveplan.sources.store import Store
from waveplan.sources.tables import (
    ACCESS_EXPORT,
    ACCESS_HISTORY,
    QUERY_HISTORY,
    validate_tables,
    split_by_load_time,
    read_table,
)

USAGE_TABLE = "query_metrics"

# The default run time falls on a Monday, one hour before that day's weekly run.
WEEKLY_RUN_SETTINGS = DEFAULT_SETTINGS.but(
    run_time=DEFAULT_SETTINGS.run_time + timedelta(hours=1)
)
DELIVERY_CUTOFFS = (datetime(2024, 3, 1), datetime(2024, 3, 25))


def load_access_export(
    spark: SparkSession, source: str, target: Store | None = None
) -> DataFrame:
    """Load exported JSON lines into a typed table and quarantine invalid records."""
    validate_tables(spark, source, [ACCESS_EXPORT])
    return access_export.load_lines(
        read_table(spark, source, ACCESS_EXPORT), target or Store.scratch(spark)
    )


def merge_access_export(
    spark: SparkSession, source: str, target: Store | None = None
) -> DataFrame:
    """Merge exported records into a stored copy of the access log to fill its gaps."""
    validate_tables(spark, source, [ACCESS_EXPORT, ACCESS_HISTORY])
    valid_records = access_export.filter_valid_records(
        access_export.parse_lines(read_table(spark, source, ACCESS_EXPORT))
    )
    access_log = read_table(spark, source, ACCESS_HISTORY)
    return access_export.merge_into_log(
        access_log, valid_records, target or Store.scratch(spark)
    )


def upsert_query_metrics(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Upsert the current usage metrics into the target and return the changes per object.

    If the table does not exist yet, it is first seeded with the metrics as of one week before the run time.
    """
    validate_tables(spark, source, [ACCESS_HISTORY, QUERY_HISTORY])
    target = target or Store.scratch(spark)
    if not target.exists(USAGE_TABLE):
        last_week_settings = settings.but(
            run_time=settings.run_time - timedelta(weeks=1)
        )
        target.replace(
            USAGE_TABLE, _compute_usage_as_of_run(spark, source, last_week_settings)
        )
    changes = merges.synchronize(
        target, USAGE_TABLE, query_metrics(spark, source, settings), OBJECT_COLUMNS
    )
    return changes.select(
        *OBJECT_COLUMNS,
        "change_kind",
        F.col("old.total_queries_90d").alias("old_queries"),
        F.col("new.total_queries_90d").alias("new_queries"),
        F.col("old.distinct_users_90d").alias("old_users"),
        F.col("new.distinct_users_90d").alias("new_users"),
    )


def merge_late_daily_usage(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    cuts: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Incrementally merge the access log into the daily usage table, one batch at a time in load order.

    ``cuts`` are the load-time boundaries between batches. They may differ between runs.
    """
    validate_tables(spark, source, [ACCESS_HISTORY])
    target = target or Store.scratch(spark)
    for batch, batch_accesses in split_by_load_time(
        read_accesses(spark, source, settings), cuts
    ):
        daily_usage.merge_delivery(batch_accesses, batch, target)
    return daily_usage.read_daily_usage(target)


def maintain_access_store(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    cuts: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Expire daily partitions before the lookback window, compact small files, and return the remaining accesses.

    With a target, this maintains the accesses written by `incremental_usage_metrics` and reads no logs. Without one,
    the log's accesses are first written in batches split at ``cuts``, then maintained as of the following week's run.
    """
    if target is None:
        validate_tables(spark, source, [ACCESS_HISTORY])
        target = Store.scratch(spark)
        for batch, batch_accesses in split_by_load_time(
            read_accesses(spark, source, settings), cuts
        ):
            access_store.append(target, with_query_date(batch_accesses), batch.name)
        [next_run_time] = history.get_weekly_run_times(
            settings.run_time + timedelta(days=8), weeks=1
        )
        settings = settings.but(run_time=next_run_time)
    access_store.expire_and_compact(
        target, settings.window_start and settings.window_start.date()
    )
    return split_path(access_store.read(target))


def weekly_plan_history(
    spark: SparkSession,
    source: str,
    settings: Settings = WEEKLY_RUN_SETTINGS,
    target: Store | None = None,
    weeks: int = 14,
    redo: bool = False,
) -> DataFrame:
    """Backfill point-in-time scores and waves for the last ``weeks`` Monday runs up to the run time.

    Weeks already in the target are skipped unless ``redo`` is set.
    """
    validate_tables(spark, source, PLAN_SOURCE_TABLES)
    tables = (read_table(spark, source, table) for table in PLAN_SOURCE_TABLES)
    run_times = history.get_weekly_run_times(settings.run_time, weeks)
    return history.backfill(
        *tables, settings, run_times, target or Store.scratch(spark), redo
    )


def wave_changes(
    spark: SparkSession,
    source: str,
    settings: Settings = WEEKLY_RUN_SETTINGS,
    target: Store | None = None,
    weeks: int = 14,
) -> DataFrame:
    """Return the models that were added, removed or moved to another wave between consecutive weekly runs."""
    snapshots = weekly_plan_history(spark, source, settings, target, weeks)
    return history.wave_changes(
        snapshots, history.get_weekly_run_times(settings.run_time, weeks)
    )


def _compute_usage_as_of_run(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    is_loaded = history.is_loaded_by(settings.run_time)
    accesses = extract_accesses(
        read_table(spark, source, ACCESS_HISTORY).where(is_loaded), settings
    )
    query_log = read_table(spark, source, QUERY_HISTORY).where(is_loaded)
    return split_path(usage.query_metrics(accesses, query_log, settings.list_limit))
