"""Analyze the impact of migration waves on objects, users and queries.

The plan has one row for each spelling and object type of a name. This module merges those rows
by ``full_name`` and assigns each object the earliest of their waves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.functions.names import full_name
from waveplan.functions.scoring import (
    earliest_wave,
    wave_at_position,
    wave_position,
    wave_sql,
)
from waveplan.functions.times import days_since
from waveplan.operators.access import OBJECT_KEY, with_full_name
from waveplan.operators.dependencies import compute_dependency_metrics, join_dependents
from waveplan.operators.graph import label_endpoints
from waveplan.operators.metrics import MODEL_NAME_COLUMNS
from waveplan.operators.skew import lookup_join
from waveplan.operators.usage import count_queries
from waveplan.session import write_and_reread
from waveplan.settings import DEPRECATE, WAVES, Settings


def assign_model_waves(
    accesses: DataFrame, dependencies: DataFrame, settings: Settings
) -> DataFrame:
    """Assign each model its ``migration_wave``, which is null for objects excluded from the plan.

    Waves do not depend on costs or users, so this is much cheaper than building the full plan.
    """
    models = join_dependents(
        count_queries(accesses), compute_dependency_metrics(dependencies)
    )
    with_recency = models.withColumn(
        "days_since_last_use", days_since("last_used_at", settings.run_time)
    )
    wave = F.when(F.col("total_queries_90d") > 0, F.expr(wave_sql(settings.waves)))
    return with_recency.select(*OBJECT_KEY, "accesses", wave.alias("migration_wave"))


def build_schedule(
    accesses: DataFrame, dependencies: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``migration_wave`` and an upper bound on ``accesses`` for each planned ``full_name``."""
    return (
        with_full_name(assign_model_waves(accesses, dependencies, settings))
        .groupBy("full_name")
        .agg(
            earliest_wave("migration_wave").alias("migration_wave"),
            F.sum("accesses").alias("accesses"),
        )
        .where(F.isnotnull("migration_wave"))
    )


def extract_schedule(plan: DataFrame) -> DataFrame:
    """Derive the schedule from a stored plan. Query counts approximate ``accesses``, which is only used for salting."""
    return plan.groupBy(full_name(*MODEL_NAME_COLUMNS).alias("full_name")).agg(
        earliest_wave("migration_wave").alias("migration_wave"),
        F.sum("total_queries_90d").alias("accesses"),
    )


def compare_with_actual_usage(schedule: DataFrame, accesses: DataFrame) -> DataFrame:
    """Full outer join a schedule with later accesses, and classify each object's usage against its wave."""
    usage = (
        with_full_name(accesses)
        .groupBy("full_name")
        .agg(
            F.count_distinct("query_id").alias("new_queries"),
            F.count_distinct("user_name").alias("new_users"),
            F.max("query_start_time").alias("last_used_at"),
        )
    )
    is_deprecated = F.col("migration_wave") == DEPRECATE
    is_used = F.isnotnull("last_used_at")
    finding = (
        F.when(F.isnull("migration_wave"), "unplanned")
        .when(is_deprecated & is_used, "revived")
        .when(~is_deprecated & ~is_used, "quiet")
        .otherwise("as_planned")
    )
    joined = schedule.select("full_name", "migration_wave").join(
        usage, "full_name", "full"
    )
    return joined.fillna(0).withColumn("finding", finding)


def resolve_object_waves(plan: DataFrame, accesses: DataFrame) -> DataFrame:
    """Aggregate the plan to one row per full name, counting distinct queries and users across spellings."""
    planned = plan.groupBy(full_name(*MODEL_NAME_COLUMNS).alias("full_name")).agg(
        F.count("*").alias("plan_rows"),
        earliest_wave("migration_wave").alias("migration_wave"),
        F.max("criticality_score").alias("criticality_score"),
    )
    usage = (
        with_full_name(accesses)
        .groupBy("full_name")
        .agg(
            F.count_distinct("query_id").alias("queries"),
            F.count_distinct("user_name").alias("users"),
        )
    )
    return planned.join(usage, "full_name")


def compute_user_exposure(accesses: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return object and query counts, last use and the most-read object per user and wave."""
    group_keys = ["user_name", "migration_wave"]
    reads = (
        with_full_name(accesses)
        .groupBy("full_name", "user_name", "query_id")
        .agg(
            F.isnotnull("query_id").cast("long").alias("identified"),
            F.max("query_start_time").alias("last_used_at"),
        )
    )
    # Count objects and queries with grouping sets so that the log is joined only once.
    read_counts = (
        lookup_join(reads, schedule, "full_name", "accesses")
        .groupingSets(
            [[*group_keys, "full_name"], [*group_keys, "query_id"]],
            *group_keys,
            "full_name",
            "query_id",
        )
        .agg(
            F.sum("identified").alias("reads"),
            F.max("last_used_at").alias("last_used_at"),
        )
    )
    sort_key = F.when(F.isnotnull("full_name"), F.struct(-F.col("reads"), "full_name"))
    return read_counts.groupBy(*group_keys).agg(
        F.count("full_name").alias("objects"),
        F.count("query_id").alias("queries"),
        F.max("last_used_at").alias("last_used_at"),
        F.min(sort_key)["full_name"].alias("top_object"),
    )


def compute_query_coverage(accesses: DataFrame, schedule: DataFrame) -> DataFrame:
    """Count the users and queries each wave affects, and the queries it completes or leaves partially migrated."""
    accesses_with_id = with_full_name(accesses.where(F.isnotnull("query_id")))
    reads = lookup_join(
        accesses_with_id.select("full_name", "user_name", "query_id"),
        schedule,
        "full_name",
        "accesses",
    )
    # Reduce each query and each user to a bitmask of the waves it reads from.
    bitmask_counts = (
        reads.withColumn("wave", wave_position("migration_wave"))
        .groupingSets([["query_id"], ["user_name"]], "query_id", "user_name")
        .agg(F.expr("bit_or(shiftleft(1, wave))").alias("touched"))
        .groupBy("touched")
        .agg(F.count("query_id").alias("queries"), F.count("user_name").alias("users"))
    )
    positions = F.sequence(F.lit(1), F.lit(len(WAVES)))
    accessed_waves = F.filter(
        positions, lambda position: F.getbit("touched", position) == 1
    )
    wave = F.col("wave")
    is_affected = F.array_contains(accessed_waves, wave)
    is_started = F.array_min(accessed_waves) <= wave
    is_complete = F.array_max(accessed_waves) <= wave

    def sum_if(count_column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(count_column)).otherwise(0))

    return (
        bitmask_counts.withColumn("wave", F.explode(positions))
        .groupBy(wave_at_position(wave).alias("migration_wave"))
        .agg(
            sum_if("users", is_affected).alias("users"),
            sum_if("queries", is_affected).alias("queries"),
            sum_if("queries", is_affected & is_complete).alias("completed_queries"),
            sum_if("queries", is_started & ~is_complete).alias("split_queries"),
            (sum_if("queries", is_complete) / F.sum("queries")).alias(
                "cumulative_share"
            ),
        )
        .where(F.col("queries") > 0)
    )


def compute_wave_workload(costs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Count the objects in each wave and sum their costs from `apportion_costs`."""
    cost_columns = ("elapsed_ms", "scanned_bytes")
    object_costs = (
        with_full_name(costs)
        .groupBy("full_name")
        .agg(*(F.sum(name).alias(name) for name in cost_columns))
    )
    return (
        schedule.join(object_costs, "full_name", "left")
        .groupBy("migration_wave")
        .agg(
            F.count("*").alias("objects"),
            *(F.sum(F.zeroifnull(name)).alias(name) for name in cost_columns),
        )
    )


def find_order_conflicts(schedule: DataFrame, edges: DataFrame) -> DataFrame:
    """Return dependency edges whose dependent is planned but whose source migrates later or is unplanned."""
    node_waves = write_and_reread(
        schedule.select("full_name", "migration_wave").toDF("node", "wave")
    )
    labeled_edges = label_endpoints(edges, node_waves, "wave", "left").where(
        F.isnotnull("dependent_wave")
    )
    is_conflict = F.isnull("source_wave") | (
        wave_position("source_wave") > wave_position("dependent_wave")
    )
    return labeled_edges.where(is_conflict).select(
        F.col("dependent").alias("dependent_name"),
        F.col("source").alias("source_name"),
        "dependent_wave",
        "source_wave",
    )
