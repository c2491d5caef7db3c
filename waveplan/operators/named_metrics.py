"""Semantic layer over the plan: dimensions and metrics that can be requested by name or business synonym."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAMED_METRICS_VIEW = "migration_plan_metrics"

# Canonical dimension and metric names, mapped to their accepted synonyms.
DIMENSION_SYNONYMS = {
    "database_name": ("db", "database"),
    "schema_name": ("schema",),
    "model_name": ("model", "table", "view", "object", "asset"),
    "object_type": ("type", "kind"),
    "impact_level": ("impact", "business impact", "importance"),
    "risk_level": ("risk", "complexity", "migration risk"),
    "migration_wave": ("wave", "phase", "priority"),
    "users_list": ("users", "who uses", "consumers"),
    "migration_rationale": ("reason", "explanation", "why", "rationale"),
}
METRIC_SYNONYMS = {
    "query_count": ("queries", "query count", "usage"),
    "user_count": ("user count", "how many users"),
    "model_count": ("models", "count", "how many"),
    "dependency_count": ("dependencies", "downstream"),
    "avg_dependencies": ("average dependencies",),
    "avg_execution_ms": ("execution time", "performance", "latency"),
    "avg_criticality": ("criticality", "score"),
    "avg_days_since_use": ("staleness", "age", "last used"),
}
# Aggregate function and plan column for each metric. Users and queries count once per model they read.
METRIC_AGGREGATIONS = {
    "query_count": ("sum", "total_queries_90d"),
    "user_count": ("sum", "distinct_users_90d"),
    "model_count": ("count", "model_name"),
    "dependency_count": ("sum", "downstream_object_count"),
    "avg_dependencies": ("avg", "downstream_object_count"),
    "avg_execution_ms": ("avg", "avg_execution_time_ms"),
    "avg_criticality": ("avg", "criticality_score"),
    "avg_days_since_use": ("avg", "days_since_last_use"),
}
# Rationales are high-cardinality free text, so they are not useful as a dashboard dimension.
DASHBOARD_DIMENSIONS = tuple(
    name for name in DIMENSION_SYNONYMS if name != "migration_rationale"
)


def dimension_named(term: str) -> str:
    """Resolve a name or synonym to its canonical dimension name, ignoring case."""
    return _resolve_synonym(term, DIMENSION_SYNONYMS, "dimension")


def metric_named(term: str) -> str:
    """Resolve a name or synonym to its canonical metric name, ignoring case."""
    return _resolve_synonym(term, METRIC_SYNONYMS, "metric")


def aggregate_metrics(
    plan: DataFrame,
    dimensions: Sequence[str] = (),
    metrics: Sequence[str] = tuple(METRIC_SYNONYMS),
    where: Mapping[str, str | Collection[str]] | Column | None = None,
) -> DataFrame:
    """Aggregate the metrics by the given dimensions, or into a single row if there are none.

    ``where`` is either a predicate on plan rows or a mapping from dimensions to allowed values.
    Output columns use canonical names, even when requested by synonym.
    """
    group_cols = list(dict.fromkeys(map(dimension_named, dimensions)))
    agg_exprs = [
        F.expr(aggregate_sql(name))
        for name in dict.fromkeys(map(metric_named, metrics))
    ]
    if not group_cols and not agg_exprs:
        raise ValueError("Ask for at least one dimension or metric")
    if isinstance(where, Mapping):
        for term, values in where.items():
            plan = plan.where(
                F.col(dimension_named(term)).isin(
                    values if isinstance(values, str) else list(values)
                )
            )
    elif where is not None:
        plan = plan.where(where)
    return (
        plan.groupBy(*group_cols).agg(*agg_exprs)
        if agg_exprs
        else plan.select(*group_cols).distinct()
    )


def compute_breakdown(
    plan: DataFrame, dimensions: Sequence[str] = DASHBOARD_DIMENSIONS
) -> DataFrame:
    """Aggregate all metrics by each dimension separately, plus a grand total, in one pass over the plan."""
    return plan.sparkSession.sql(breakdown_sql("{plan}", dimensions), plan=plan)


def breakdown_sql(
    plan_table: str, dimensions: Sequence[str] = tuple(DIMENSION_SYNONYMS)
) -> str:
    """Return the view SQL for `compute_breakdown`. A row of nulls ensures an empty plan still has a total row."""
    stack_rows = [
        "'total', 'all'",
        *(f"'{name}', {name}" for name in map(dimension_named, dimensions)),
    ]
    measure_cols = list(
        dict.fromkeys(column for _, column in METRIC_AGGREGATIONS.values())
    )
    return f"""
        SELECT dimension, dimension_value, {", ".join(map(aggregate_sql, METRIC_SYNONYMS))}
        FROM (
            SELECT stack({len(stack_rows)}, {", ".join(stack_rows)}) AS (dimension, dimension_value),
                {", ".join(measure_cols)}
            FROM {plan_table}
            UNION ALL
            SELECT {stack_rows[0]}{", NULL" * len(measure_cols)}
        )
        GROUP BY dimension, dimension_value"""


def format_synonyms() -> str:
    """Format all names and their synonyms as a single line of documentation."""
    return "; ".join(
        f"{name}: {', '.join(terms)}"
        for name, terms in (DIMENSION_SYNONYMS | METRIC_SYNONYMS).items()
    )


def aggregate_sql(metric: str) -> str:
    """Return the aliased SQL aggregate expression for a metric."""
    function, column = METRIC_AGGREGATIONS[metric]
    return f"{function}({column}) AS {metric}"


def _resolve_synonym(
    term: str, synonyms_by_name: Mapping[str, tuple[str, ...]], kind: str
) -> str:
    for name, synonyms in synonyms_by_name.items():
        if term.strip().lower() in (name, *synonyms):
            return name
    raise ValueError(
        f"Unknown {kind} {term!r}; use one of {', '.join(synonyms_by_name)}, or a synonym"
    )
