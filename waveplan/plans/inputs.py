"""Shared job inputs: the source logs, and the metrics and plan derived from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waveplan.operators import access, dependencies, planning, waves
from waveplan.operators.metrics import METRICS_TABLE, model_metrics
from waveplan.operators.planning import PLAN_TABLE
from waveplan.operators.snapshots import read_snapshot_settings
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.sources.tables import (
    ACCESS_HISTORY,
    OBJECT_DEPENDENCIES,
    QUERY_HISTORY,
    validate_tables,
    read_table,
)

# Use a fixed run time so that jobs called without settings are reproducible.
DEFAULT_SETTINGS = Settings(run_time=datetime(2024, 4, 1, 12))
# The lookback window must exceed the idle threshold to detect models that can be retired.
LONG_LOOKBACK_SETTINGS = DEFAULT_SETTINGS.but(lookback_days=180)

PLAN_SOURCE_TABLES = (ACCESS_HISTORY, QUERY_HISTORY, OBJECT_DEPENDENCIES)


def read_accesses(spark: SparkSession, source: str, settings: Settings) -> DataFrame:
    """Read the access log and extract the accesses that count as usage."""
    return access.extract_accesses(read_table(spark, source, ACCESS_HISTORY), settings)


def read_edges(spark: SparkSession, source: str) -> DataFrame:
    """Read the edges of the dependency graph."""
    return dependencies.build_edges(read_table(spark, source, OBJECT_DEPENDENCIES))


def read_schedule(
    spark: SparkSession, source: str, settings: Settings, target: Store | None
) -> DataFrame:
    """Return each planned object's wave from the target's plan, or from the logs if there is no target."""
    if target:
        return waves.extract_schedule(target.read(PLAN_TABLE))
    edges = read_table(spark, source, OBJECT_DEPENDENCIES)
    return waves.build_schedule(read_accesses(spark, source, settings), edges, settings)


def resolve_plan_settings(settings: Settings, target: Store | None) -> Settings:
    """Return the settings the target's plan was deployed with, falling back to ``settings``."""
    return read_snapshot_settings(target, PLAN_TABLE, settings) if target else settings


def compute_validated_metrics(
    spark: SparkSession, source: str, settings: Settings
) -> DataFrame:
    """Validate the source schemas and compute metrics for storage. Raises `SourceTableError` on a missing column."""
    validate_tables(spark, source, PLAN_SOURCE_TABLES)
    return compute_metrics_from_logs(spark, source, settings)


def compute_metrics_from_logs(
    spark: SparkSession, source: str, settings: Settings, percentile: bool = True
) -> DataFrame:
    """Compute the metrics directly from the logs without writing them."""
    access_log, query_log, edges = (
        read_table(spark, source, table) for table in PLAN_SOURCE_TABLES
    )
    return model_metrics(
        access.extract_accesses(access_log, settings),
        query_log,
        edges,
        settings,
        percentile,
    )


def read_or_compute_metrics(
    spark: SparkSession, source: str, settings: Settings, target: Store | None
) -> DataFrame:
    """Read the target's metrics, or compute them lazily without p95 so that unused columns are pruned."""
    return (
        target.read(METRICS_TABLE)
        if target
        else compute_metrics_from_logs(spark, source, settings, percentile=False)
    )


def read_or_compute_plan(
    spark: SparkSession, source: str, settings: Settings, target: Store | None
) -> DataFrame:
    """Read the target's plan, or build one lazily from `read_or_compute_metrics` with rule-based labels."""
    if target:
        return target.read(PLAN_TABLE)
    return planning.build_plan(
        read_or_compute_metrics(spark, source, settings, None), settings
    )


def read_or_materialize_metrics(
    spark: SparkSession, source: str, settings: Settings, target: Store | None
) -> DataFrame:
    """Read the target's metrics, or materialize them in a temporary store."""
    if target:
        return target.read(METRICS_TABLE)
    return Store.scratch(spark).replace(
        METRICS_TABLE, compute_validated_metrics(spark, source, settings)
    )


def read_or_materialize_plan(
    spark: SparkSession, source: str, settings: Settings, target: Store | None
) -> DataFrame:
    """Read the target's plan, or materialize one with rule-based labels in a temporary store."""
    if target:
        return target.read(PLAN_TABLE)
    plan = planning.build_plan(
        compute_validated_metrics(spark, source, settings), settings
    )
    return Store.scratch(spark).replace(PLAN_TABLE, plan)


def create_temp_deployment(
    spark: SparkSession, source: str, settings: Settings
) -> Store:
    """Create a temporary store containing the metrics and plan tables."""
    store = Store.scratch(spark)
    planning.store_snapshots(
        compute_validated_metrics(spark, source, settings), settings, store
    )
    return store
