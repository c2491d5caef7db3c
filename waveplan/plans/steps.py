"""Individual pipeline steps from raw logs to joined rows, for debugging why a row is or is not counted.

Each filter is applied independently to all access log entries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.names import has_object_name
from waveplan.operators import access, dependencies, metrics, usage
from waveplan.operators.access import ACCESS_COLUMNS, split_path
from waveplan.operators.planning import PLAN_TABLE
from waveplan.plans import measures
from waveplan.plans.inputs import (
    DEFAULT_SETTINGS,
    read_accesses,
    create_temp_deployment,
)
from waveplan.plans.measures import PRODUCTION_SCOPE_SETTINGS
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.sources.tables import (
    ACCESS_HISTORY,
    OBJECT_DEPENDENCIES,
    QUERY_HISTORY,
    read_table,
)


def scan_access_history(spark: SparkSession, source: str) -> DataFrame:
    """Read the access log columns used to build the plan."""
    return read_table(spark, source, ACCESS_HISTORY).drop("loaded_at")


def scan_query_history(spark: SparkSession, source: str) -> DataFrame:
    """Read the query log columns used to build the plan."""
    return read_table(spark, source, QUERY_HISTORY).select(
        "query_id", *usage.COST_COLUMNS, "execution_status"
    )


def scan_object_dependencies(spark: SparkSession, source: str) -> DataFrame:
    """Read the dependency rows that have a referenced object name."""
    return dependencies.filter_valid_dependencies(
        read_table(spark, source, OBJECT_DEPENDENCIES)
    )


def scan_snapshot(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    table: str = PLAN_TABLE,
) -> DataFrame:
    """Read any table that a job has written to the target."""
    return (target or create_temp_deployment(spark, source, settings)).read(table)


def flatten_accessed_objects(spark: SparkSession, source: str) -> DataFrame:
    """Explode the access log to one row per accessed object, keeping the name as logged."""
    entries = access.explode_accessed_objects(read_table(spark, source, ACCESS_HISTORY))
    return entries.select(
        "object_type", "logged_name", "user_name", "query_id", "query_start_time"
    )


def split_object_name(spark: SparkSession, source: str) -> DataFrame:
    """Return all access log entries with the name split into database, schema and object."""
    return _read_filtered_entries(spark, source, F.lit(True))


def filter_lookback(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the entries within the lookback window."""
    recent_accesses = access.filter_to_window(
        read_table(spark, source, ACCESS_HISTORY), settings.window_start
    )
    return split_path(access.explode_accessed_objects(recent_accesses)).select(
        *ACCESS_COLUMNS
    )


def filter_object_domain(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the entries for tables and views."""
    return _read_filtered_entries(spark, source, access.is_model(settings.domains))


def exclude_system_users(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the entries whose user is non-null and not a warehouse system account."""
    return _read_filtered_entries(
        spark, source, ~access.is_system_user(settings.excluded_users)
    )


def exclude_service_users(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the entries whose user is non-null and matches no service account pattern."""
    return _read_filtered_entries(
        spark, source, ~access.is_service_user(settings.excluded_user_patterns)
    )


def filter_valid_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the entries whose qualified name has a third part (the object name)."""
    return _read_filtered_entries(spark, source, has_object_name("logged_name"))


def filter_databases(
    spark: SparkSession,
    source: str,
    databases: Sequence[str] = PRODUCTION_SCOPE_SETTINGS.databases,
) -> DataFrame:
    """Return the entries in the given databases."""
    return _read_filtered_entries(
        spark, source, access.path_in_scope(Settings(databases=tuple(databases)))
    )


def exclude_schemas(
    spark: SparkSession,
    source: str,
    schemas: Sequence[str] = PRODUCTION_SCOPE_SETTINGS.excluded_schemas,
) -> DataFrame:
    """Return the entries outside the given schemas."""
    return _read_filtered_entries(
        spark, source, access.path_in_scope(Settings(excluded_schemas=tuple(schemas)))
    )


def join_query_history(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each object's queries to their costs, including each query's weight in the averages."""
    query_log = read_table(spark, source, QUERY_HISTORY)
    return split_path(
        usage.build_weighted_reads(read_accesses(spark, source, settings), query_log)
    )


def filter_used_models(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return usage metrics for objects read by at least one query with a non-null ID."""
    return metrics.filter_queried_models(
        measures.query_metrics(spark, source, settings)
    )


def join_dependencies(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each object's query count to its dependents, matching names case-insensitively."""
    query_counts = usage.count_queries(read_accesses(spark, source, settings)).drop(
        "accesses", "last_used_at"
    )
    return split_path(
        dependencies.join_dependents(
            query_counts, measures.dependency_metrics(spark, source, settings)
        )
    )


def _read_filtered_entries(
    spark: SparkSession, source: str, condition: Column
) -> DataFrame:
    entries = access.explode_accessed_objects(read_table(spark, source, ACCESS_HISTORY))
    return split_path(entries.where(condition)).select(*ACCESS_COLUMNS)
