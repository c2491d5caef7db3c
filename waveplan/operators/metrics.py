"""Build the metrics table: usage, performance, dependents and criticality for each queried model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.scoring import criticality_score
from waveplan.functions.times import days_since
from waveplan.operators.access import OBJECT_COLUMNS, split_path
from waveplan.operators.dependencies import (
    NAME_COLUMNS,
    REFERENCED_COLUMNS,
    compute_dependency_metrics,
    join_dependents,
)
from waveplan.operators.prefilter import apply_bloom_filter
from waveplan.operators.usage import WINDOW_COLUMN, query_metrics
from waveplan.settings import Settings

METRICS_TABLE = "model_usage_metrics"

MODEL_NAME_COLUMNS = ["database_name", "schema_name", "model_name"]
MODEL_KEY_COLUMNS = [*MODEL_NAME_COLUMNS, "object_type"]
METRIC_COLUMNS = [
    *MODEL_KEY_COLUMNS,
    "total_queries_90d",
    "distinct_users_90d",
    "users_list",
    "last_used_at",
    "days_since_last_use",
    "avg_execution_time_ms",
    "p95_execution_time_ms",
    "avg_bytes_scanned",
    "avg_rows_returned",
    "error_rate",
    "downstream_object_count",
    "downstream_view_count",
    "downstream_table_count",
    "downstream_objects_list",
    "criticality_score",
]


def filter_queried_models(df: DataFrame) -> DataFrame:
    """Keep only objects read by at least one query with a non-null ID."""
    return df.where(F.col("total_queries_90d") > 0)


def model_metrics(
    accesses: DataFrame,
    query_log: DataFrame,
    dependencies: DataFrame,
    settings: Settings,
    percentile: bool = True,
) -> DataFrame:
    """Compute `METRIC_COLUMNS` for each model, omitting the p95 time if ``percentile`` is false.

    A run limited to specific databases needs few query log rows, so the log is prefiltered before the shuffle.
    With `SideBySide`, the result covers every lookback; use `select_window_metrics` to select one.
    """
    if settings.databases is not None:
        query_log = apply_bloom_filter(query_log, accesses, "query_id")
    usage = filter_queried_models(
        query_metrics(
            accesses, query_log, settings.list_limit, percentile, settings.shared_starts
        )
    )
    joined = join_dependents(
        usage, compute_dependency_metrics(dependencies, settings.list_limit)
    )
    scored = split_path(joined, "model_name").withColumns(
        {
            "days_since_last_use": days_since("last_used_at", settings.run_time),
            "criticality_score": criticality_score(settings.weights),
        }
    )
    return scored.selectExpr(
        *(name for name in [*METRIC_COLUMNS, WINDOW_COLUMN] if name in scored.columns)
    )


def select_window_metrics(metrics: DataFrame, window_index: int) -> DataFrame:
    """Select one lookback window from a multi-lookback `model_metrics` result."""
    return metrics.where(F.col(WINDOW_COLUMN) == window_index).drop(WINDOW_COLUMN)


def compute_quoted_name_metrics(
    accesses: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Count queries, users and dependents for each object from `extract_quoted_name_accesses`.

    Quoted identifiers may contain dots, so the join matches each name part separately.
    """
    usage = accesses.groupBy(*OBJECT_COLUMNS).agg(
        F.count_distinct("query_id").alias("total_queries_90d"),
        F.count_distinct("user_name").alias("distinct_users_90d"),
    )
    dependent_counts = dependencies.groupBy(
        *(F.upper(name).alias(name) for name in REFERENCED_COLUMNS)
    ).agg(F.count_distinct("referencing_object_name").alias("dependents"))
    join_condition = [
        F.upper(name_col) == F.col(referenced_col)
        for name_col, referenced_col in zip(NAME_COLUMNS, REFERENCED_COLUMNS)
    ]
    return usage.join(dependent_counts, join_condition, "left").select(
        *usage.columns, F.zeroifnull("dependents").alias("downstream_object_count")
    )
