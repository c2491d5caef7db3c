"""Direct dependents of each object, derived from the dependency list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.names import build_path, full_name
from waveplan.functions.scoring import weighted_sum
from waveplan.operators.lists import aggregate_member_list
from waveplan.settings import Weights

NAME_COLUMNS = ["database_name", "schema_name", "object_name"]
COUNT_COLUMNS = [
    "downstream_object_count",
    "downstream_view_count",
    "downstream_table_count",
]

REFERENCED_COLUMNS = (
    "referenced_database",
    "referenced_schema",
    "referenced_object_name",
)
REFERENCING_COLUMNS = (
    "referencing_database",
    "referencing_schema",
    "referencing_object_name",
)


def filter_valid_dependencies(dependencies: DataFrame) -> DataFrame:
    """Drop dependency rows with a null referenced object name."""
    return dependencies.where(F.col("referenced_object_name").isNotNull())


def compute_dependency_metrics(
    dependencies: DataFrame, list_limit: int | None = None
) -> DataFrame:
    """Count each referenced object's direct dependents (all, views and tables) and list their names.

    Dependents are deduplicated by unqualified name, so the same name in two schemas counts once.
    """
    has_name = F.isnotnull("dependent_name")
    domain = F.col("referencing_object_domain")
    count_conditions = [
        has_name,
        has_name & domain.eqNullSafe("VIEW"),
        has_name & domain.eqNullSafe("TABLE"),
    ]
    dependents = (
        _normalize_dependencies(dependencies)
        .groupBy(*NAME_COLUMNS, "dependent_name")
        .agg(
            *(
                F.max(condition.cast("long")).alias(name)
                for name, condition in zip(COUNT_COLUMNS, count_conditions)
            )
        )
    )
    metrics = aggregate_member_list(
        dependents,
        NAME_COLUMNS,
        "dependent_name",
        dict.fromkeys(COUNT_COLUMNS, F.sum),
        list_limit,
    )
    return metrics.select(
        *NAME_COLUMNS,
        *COUNT_COLUMNS,
        F.col("dependent_name").alias("downstream_objects_list"),
    )


def join_dependents(usage: DataFrame, dependency_metrics: DataFrame) -> DataFrame:
    """Left join the output of `compute_dependency_metrics` on ``object_path``, case-insensitively.

    A row that matches several case variants in the dependency list is repeated for each.
    Unmatched rows get counts of 0 and a null list.
    """
    keyed_metrics = dependency_metrics.withColumn(
        "referenced", full_name(*NAME_COLUMNS)
    ).drop(*NAME_COLUMNS)
    joined = usage.join(
        keyed_metrics, F.upper("object_path") == F.col("referenced"), "left"
    ).drop("referenced")
    return joined.withColumns({name: F.zeroifnull(name) for name in COUNT_COLUMNS})


def get_dependent_details(dependencies: DataFrame) -> DataFrame:
    """Return one row per referenced object and unqualified dependent name."""
    return (
        _normalize_dependencies(dependencies)
        .where(F.isnotnull("dependent_name"))
        .select(*NAME_COLUMNS, "dependent_name")
        .distinct()
    )


def count_qualified_dependents(dependencies: DataFrame) -> DataFrame:
    """Count each referenced object's distinct dependents by unqualified and by fully qualified name."""
    return (
        _normalize_dependencies(dependencies)
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.count_distinct("dependent_name").alias("downstream_object_count"),
            F.count_distinct(build_path(*REFERENCING_COLUMNS)).alias(
                "qualified_downstream_count"
            ),
        )
    )


def rank_by_dependents(dependency_metrics: DataFrame, weights: Weights) -> DataFrame:
    """Score the output of `compute_dependency_metrics` on dependent count alone, most critical first."""
    score = weighted_sum({"downstream_object_count": weights.per_dependent})
    return dependency_metrics.select(
        *NAME_COLUMNS,
        "downstream_object_count",
        "downstream_objects_list",
        score.alias("criticality_score"),
    ).orderBy(F.desc("criticality_score"), *NAME_COLUMNS)


def build_edges(dependencies: DataFrame) -> DataFrame:
    """Build the distinct edges of the dependency graph by full name, where ``dependent`` depends on ``source``.

    Rows with an incomplete name and self-references are dropped.
    """
    edges = dependencies.select(
        full_name(*REFERENCED_COLUMNS).alias("source"),
        full_name(*REFERENCING_COLUMNS).alias("dependent"),
    )
    return edges.where(F.col("source") != F.col("dependent")).distinct()


def _normalize_dependencies(dependencies: DataFrame) -> DataFrame:
    renamed = filter_valid_dependencies(dependencies).withColumnsRenamed(
        dict(zip(REFERENCED_COLUMNS, NAME_COLUMNS))
    )
    return renamed.withColumn("dependent_name", F.col("referencing_object_name"))
