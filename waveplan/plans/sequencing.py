"""Jobs that determine migration order, object grouping and user impact.

When a target is given, a job takes the waves from its stored plan and reads the logs with that plan's settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waveplan.operators import co_access, communities, lineage, usage, waves
from waveplan.operators.snapshots import require_long_lookback
from waveplan.plans.inputs import (
    LONG_LOOKBACK_SETTINGS,
    DEFAULT_SETTINGS,
    read_or_compute_plan,
    resolve_plan_settings,
    read_accesses,
    read_edges,
    read_schedule,
)
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.sources.tables import QUERY_HISTORY, read_table


def object_waves(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Resolve the plan to one row and one wave per object, regardless of its logged name case or type."""
    accesses = read_accesses(spark, source, resolve_plan_settings(settings, target))
    return waves.resolve_object_waves(
        read_or_compute_plan(spark, source, settings, target), accesses
    )


def user_wave_exposure(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Return the waves that affect each user, with the user's most-used object in each wave."""
    accesses = read_accesses(spark, source, resolve_plan_settings(settings, target))
    return waves.compute_user_exposure(
        accesses, read_schedule(spark, source, settings, target)
    )


def wave_query_coverage(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Compute each wave's affected users and the share of queries that can run on the new platform after it."""
    accesses = read_accesses(spark, source, resolve_plan_settings(settings, target))
    return waves.compute_query_coverage(
        accesses, read_schedule(spark, source, settings, target)
    )


def wave_workload(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Compute query time and bytes scanned per wave, for capacity planning on the new platform."""
    accesses = read_accesses(spark, source, resolve_plan_settings(settings, target))
    costs = usage.apportion_costs(accesses, read_table(spark, source, QUERY_HISTORY))
    return waves.compute_wave_workload(
        costs, read_schedule(spark, source, settings, target)
    )


def wave_order_conflicts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Find dependents that are scheduled to migrate before one of their upstream dependencies."""
    return waves.find_order_conflicts(
        read_schedule(spark, source, settings, target), read_edges(spark, source)
    )


def dependency_adjusted_waves(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Move objects to earlier waves so that none migrates after its downstream dependents."""
    return lineage.adjust_waves_for_dependencies(
        read_schedule(spark, source, settings, target), read_edges(spark, source)
    )


def retirement_blockers(
    spark: SparkSession,
    source: str,
    settings: Settings = LONG_LOOKBACK_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Check each retirement candidate for direct or transitive dependents that are still in use."""
    require_long_lookback(resolve_plan_settings(settings, target))
    return lineage.find_retirement_blockers(
        read_schedule(spark, source, settings, target), read_edges(spark, source)
    )


def transitive_blast_radius(spark: SparkSession, source: str) -> DataFrame:
    """Count each object's transitive dependents; the criticality score only counts direct ones."""
    return lineage.blast_radius(read_edges(spark, source))


def transitive_user_impact(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the users affected if an object breaks, including those who only read its downstream dependents."""
    return lineage.user_impact(
        read_accesses(spark, source, settings), read_edges(spark, source)
    )


def migration_order_levels(spark: SparkSession, source: str) -> DataFrame:
    """Assign topological build levels, so that each object comes after all of its dependencies."""
    return lineage.build_levels(read_edges(spark, source))


def migration_steps(spark: SparkSession, source: str) -> DataFrame:
    """Order all objects topologically, treating each dependency cycle as a single unit."""
    return lineage.compute_build_steps(read_edges(spark, source))


def dependency_cycles(spark: SparkSession, source: str) -> DataFrame:
    """Find objects with circular dependencies, which must be migrated together."""
    return lineage.cycles(read_edges(spark, source))


def migration_groups(spark: SparkSession, source: str) -> DataFrame:
    """Split the dependency graph into connected components that can be migrated independently."""
    return lineage.independent_groups(read_edges(spark, source))


def co_accessed_pairs(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_shared: int = 5,
) -> DataFrame:
    """Find pairs of objects that are read together by at least ``min_shared`` queries."""
    return co_access.find_co_accessed_pairs(
        read_accesses(spark, source, settings), min_shared
    )


def co_usage_communities(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster objects into cutover batches based on co-access and dependencies."""
    return communities.assign_cutover_batches(
        read_accesses(spark, source, settings), read_edges(spark, source)
    )
