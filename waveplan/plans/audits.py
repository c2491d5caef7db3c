"""Jobs that audit log data quality and find objects missing from the plan."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.operators import audits, planning, waves
from waveplan.operators.access import extract_accesses, split_path
from waveplan.operators.history import is_loaded_by
from waveplan.operators.metrics import model_metrics
from waveplan.operators.query_text import derive_access_log
from waveplan.plans.inputs import (
    LONG_LOOKBACK_SETTINGS,
    DEFAULT_SETTINGS,
    PLAN_SOURCE_TABLES,
    resolve_plan_settings,
    read_accesses,
    read_edges,
    read_schedule,
)
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.sources.tables import (
    ACCESS_HISTORY,
    QUERY_HISTORY,
    validate_tables,
    read_table,
)


def access_filter_audit(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize how many access log entries pass the filters, and why the rest are excluded."""
    return audits.summarize_filter_outcomes(
        read_table(spark, source, ACCESS_HISTORY), settings
    )


def log_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile the access and query logs by day; missing and duplicate records bias means and rates."""
    return audits.reconcile_logs(
        read_table(spark, source, ACCESS_HISTORY),
        read_table(spark, source, QUERY_HISTORY),
    )


def source_latency_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check the daily ingestion latency of both logs against their documented delays."""
    latency_reports = (
        audits.delivery_latency(read_table(spark, source, table), table, max_delay)
        for table, max_delay in audits.DOCUMENTED_DELAYS.items()
    )
    return reduce(DataFrame.unionByName, latency_reports)


def query_text_accuracy(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the accuracy of usage derived from query text, using the access log as ground truth."""
    derived_accesses = extract_accesses(
        derive_access_log(read_table(spark, source, QUERY_HISTORY)), settings
    )
    return audits.compare_reads(
        read_accesses(spark, source, settings), derived_accesses
    )


def service_only_objects(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find objects that are excluded from the plan because only system and service accounts read them."""
    return split_path(
        audits.find_service_only_objects(
            read_table(spark, source, ACCESS_HISTORY), settings
        )
    )


def unqueried_objects(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find objects in the dependency list that are missing from the plan because they were not queried."""
    return audits.find_unqueried_objects(
        read_accesses(spark, source, settings), read_edges(spark, source)
    )


def usage_since_deployment(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    deployed_at: datetime = datetime(2024, 3, 4, 14),
) -> DataFrame:
    """Compare a stored plan with accesses loaded after its run to find revived and unplanned objects.

    Without a target, first store a long-lookback plan built from the data loaded by ``deployed_at``.
    """
    access_log = read_table(spark, source, ACCESS_HISTORY)
    if target is None:
        validate_tables(spark, source, PLAN_SOURCE_TABLES)
        target = Store.scratch(spark)
        deployment_settings = LONG_LOOKBACK_SETTINGS.but(run_time=deployed_at)
        is_loaded = is_loaded_by(deployed_at)
        query_log, edges = (
            read_table(spark, source, table) for table in PLAN_SOURCE_TABLES[1:]
        )
        metrics = model_metrics(
            extract_accesses(access_log.where(is_loaded), deployment_settings),
            query_log.where(is_loaded),
            edges,
            deployment_settings,
        )
        planning.store_snapshots(metrics, deployment_settings, target)
    is_new = F.isnull("loaded_at") | ~is_loaded_by(
        resolve_plan_settings(settings, target).run_time
    )
    new_accesses = extract_accesses(access_log.where(is_new), settings)
    return waves.compare_with_actual_usage(
        read_schedule(spark, source, settings, target), new_accesses
    )
