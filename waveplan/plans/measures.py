"""Jobs that compute usage and dependency metrics, including variants with other scopes and inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waveplan.operators import access, dependencies, metrics, planning, usage
from waveplan.operators.access import ACCESS_COLUMNS, split_path
from waveplan.operators.metrics import MODEL_KEY_COLUMNS
from waveplan.operators.query_text import derive_access_log
from waveplan.plans.deployment import migration_plan, model_usage_metrics
from waveplan.plans.inputs import (
    LONG_LOOKBACK_SETTINGS,
    DEFAULT_SETTINGS,
    compute_metrics_from_logs,
    read_accesses,
)
from waveplan.session import write_and_reread
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.sources.tables import (
    ACCESS_HISTORY,
    OBJECT_DEPENDENCIES,
    QUERY_HISTORY,
    validate_tables,
    read_table,
)

USER_DETAILS_TABLE = "object_users"
DEPENDENT_DETAILS_TABLE = "object_dependents"

PRODUCTION_SCOPE_SETTINGS = DEFAULT_SETTINGS.but(
    databases=("PROD_DB", "ANALYTICS_DB"), excluded_schemas=("STAGING", "TEMP", "RAW")
)


def object_access(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the table and view accesses by in-scope users within the lookback window."""
    return split_path(read_accesses(spark, source, settings)).select(*ACCESS_COLUMNS)


def query_metrics(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute query count, users, last use, execution time, data volume and error rate per object."""
    query_log = read_table(spark, source, QUERY_HISTORY)
    return split_path(
        usage.query_metrics(
            read_accesses(spark, source, settings), query_log, settings.list_limit
        )
    )


def dependency_metrics(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count and list the direct dependents of every referenced object, whether or not it was queried."""
    return dependencies.compute_dependency_metrics(
        read_table(spark, source, OBJECT_DEPENDENCIES), settings.list_limit
    )


def scoped_usage_metrics(
    spark: SparkSession,
    source: str,
    settings: Settings = PRODUCTION_SCOPE_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Write metrics for the production databases only, excluding their staging schemas."""
    return model_usage_metrics(spark, source, settings, target)


def all_accounts_usage_metrics(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Write metrics that also count reads by reporting, ETL and unknown accounts as usage."""
    return model_usage_metrics(spark, source, settings.for_all_accounts(), target)


def long_lookback_plan(
    spark: SparkSession,
    source: str,
    settings: Settings = LONG_LOOKBACK_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Write the plan using a 180-day lookback, which is long enough to detect models to retire."""
    return migration_plan(spark, source, settings, target)


def truncated_lists(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    max_chars: int = 8000,
) -> DataFrame:
    """Return each model's user and dependent lists truncated to ``max_chars``, along with the full counts."""
    truncated_metrics = compute_metrics_from_logs(
        spark, source, settings.but(list_limit=max_chars), percentile=False
    )
    return truncated_metrics.select(
        *MODEL_KEY_COLUMNS,
        "distinct_users_90d",
        "users_list",
        "downstream_object_count",
        "downstream_objects_list",
    )


def object_user_details(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Write one row per object and user, as a normalized alternative to the user list."""
    validate_tables(spark, source, [ACCESS_HISTORY])
    users = split_path(usage.object_users(read_accesses(spark, source, settings))).drop(
        "last_used_at"
    )
    return (target or Store.scratch(spark)).replace(USER_DETAILS_TABLE, users)


def object_dependent_details(
    spark: SparkSession, source: str, target: Store | None = None
) -> DataFrame:
    """Write one row per object and direct dependent, as a normalized alternative to the dependent list."""
    validate_tables(spark, source, [OBJECT_DEPENDENCIES])
    dependents = dependencies.get_dependent_details(
        read_table(spark, source, OBJECT_DEPENDENCIES)
    )
    return (target or Store.scratch(spark)).replace(DEPENDENT_DETAILS_TABLE, dependents)


def list_detail_tables(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Write the user and dependent detail tables and return their union."""
    target = target or Store.scratch(spark)
    users = object_user_details(spark, source, settings, target)
    return users.unionByName(
        object_dependent_details(spark, source, target), allowMissingColumns=True
    )


def qualified_downstream_count(spark: SparkSession, source: str) -> DataFrame:
    """Count direct dependents by fully qualified name, so that objects sharing a name are counted separately."""
    return dependencies.count_qualified_dependents(
        read_table(spark, source, OBJECT_DEPENDENCIES)
    )


def dependency_only_ranking(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank objects by their dependents only, for accounts without a usage log."""
    return dependencies.rank_by_dependents(
        dependency_metrics(spark, source, settings), settings.weights
    )


def usage_from_query_text(spark: SparkSession, source: str) -> DataFrame:
    """Derive an access log from the SQL text of queries."""
    return derive_access_log(read_table(spark, source, QUERY_HISTORY))


def query_text_migration_plan(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Write the metrics and plan from query text and object dependencies, without an access log.

    The metrics scan the accesses several times, so they are materialized to parse the query text only once.
    """
    validate_tables(spark, source, [QUERY_HISTORY, OBJECT_DEPENDENCIES])
    metrics_df = metrics.model_metrics(
        write_and_reread(
            access.extract_accesses(usage_from_query_text(spark, source), settings)
        ),
        read_table(spark, source, QUERY_HISTORY),
        read_table(spark, source, OBJECT_DEPENDENCIES),
        settings,
    )
    return planning.store_snapshots(
        metrics_df, settings, target or Store.scratch(spark)
    )


def quoted_name_usage(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count queries, users and dependents with support for double-quoted identifiers."""
    accesses = access.extract_quoted_name_accesses(
        read_table(spark, source, ACCESS_HISTORY), settings
    )
    return metrics.compute_quoted_name_metrics(
        accesses, read_table(spark, source, OBJECT_DEPENDENCIES)
    )


def apportioned_query_cost(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each query's execution time and bytes across the objects it read, so that costs are additive."""
    query_log = read_table(spark, source, QUERY_HISTORY)
    return split_path(
        usage.apportion_costs(read_accesses(spark, source, settings), query_log)
    )
