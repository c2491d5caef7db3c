"""Predefined reports over the metrics table and the plan. Ties are always broken by model key."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.scoring import criticality_score
from waveplan.operators.metrics import MODEL_KEY_COLUMNS, MODEL_NAME_COLUMNS
from waveplan.operators.skew import with_rank
from waveplan.session import checkpoint_to_storage
from waveplan.settings import Weights

WEIGHT_PROFILES = {
    "default": Weights(),
    "usage": Weights(per_query=0.8, per_user=30),
    "blast_radius": Weights(per_dependent=40),
    "stability": Weights(error_penalty=20),
}


def sort_descending(models: DataFrame, *sort_cols: str) -> DataFrame:
    """Sort models by the given columns in descending order, breaking ties by model key."""
    return models.orderBy(*map(F.desc, sort_cols), *MODEL_KEY_COLUMNS)


def high_risk_models(
    metrics: DataFrame, queries_threshold: int = 100, dependents_threshold: int = 3
) -> DataFrame:
    """Return models that exceed both the query and dependent count thresholds, most critical first."""
    is_high_risk = (F.col("total_queries_90d") > queries_threshold) & (
        F.col("downstream_object_count") > dependents_threshold
    )
    return sort_descending(metrics.where(is_high_risk), "criticality_score")


def stale_models(metrics: DataFrame, idle_days: int = 60) -> DataFrame:
    """Return models unused for more than ``idle_days`` that still have dependents, most dependents first."""
    is_stale = (F.col("days_since_last_use") > idle_days) & (
        F.col("downstream_object_count") > 0
    )
    return sort_descending(metrics.where(is_stale), "downstream_object_count")


def user_impact(metrics: DataFrame) -> DataFrame:
    """Return models with more than one user, along with their user lists, most users first."""
    multi_user_models = metrics.where(F.col("distinct_users_90d") > 1)
    return sort_descending(
        multi_user_models, "distinct_users_90d", "total_queries_90d"
    ).select(
        *MODEL_NAME_COLUMNS, "distinct_users_90d", "users_list", "total_queries_90d"
    )


def performance_hotspots(
    metrics: DataFrame, avg_ms_threshold: float = 1000, queries_threshold: int = 50
) -> DataFrame:
    """Return models that exceed both the average execution time and query count thresholds, slowest first."""
    is_hotspot = (F.col("avg_execution_time_ms") > avg_ms_threshold) & (
        F.col("total_queries_90d") > queries_threshold
    )
    return sort_descending(metrics.where(is_hotspot), "avg_execution_time_ms").select(
        *MODEL_NAME_COLUMNS,
        "total_queries_90d",
        "avg_execution_time_ms",
        "p95_execution_time_ms",
        "avg_bytes_scanned",
    )


def top_dependencies(metrics: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` models by direct dependent count."""
    return (
        metrics.where(F.col("downstream_object_count") > 0)
        .orderBy(
            F.desc("downstream_object_count"),
            *MODEL_KEY_COLUMNS,
            "downstream_objects_list",
            "downstream_view_count",
        )
        .limit(top_n)
        .select(
            *MODEL_NAME_COLUMNS,
            "downstream_object_count",
            "downstream_view_count",
            "downstream_objects_list",
        )
    )


def priority_ranking(plan: DataFrame) -> DataFrame:
    """Return all models in the plan, most critical first."""
    return sort_descending(plan, "criticality_score").select(
        "model_name",
        "database_name",
        "migration_wave",
        "criticality_score",
        "migration_rationale",
    )


def top_priority_models(plan: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most critical models with their waves and rationales."""
    top_models = sort_descending(plan, "criticality_score").limit(top_n)
    return top_models.select(
        "model_name", "migration_wave", "criticality_score", "migration_rationale"
    )


def wave_summary(plan: DataFrame) -> DataFrame:
    """Count models and queries per wave. A query counts once for each model it read."""
    return (
        plan.groupBy("migration_wave")
        .agg(
            F.count("*").alias("models"),
            F.sum("total_queries_90d").alias("total_queries"),
        )
        .orderBy("migration_wave")
    )


def score_by_weight_profile(
    metrics: DataFrame, profiles: Mapping[str, Weights] = WEIGHT_PROFILES
) -> DataFrame:
    """Score and rank every model under each weight profile. Equal scores share a rank."""
    score_structs = [
        F.struct(
            F.lit(name).alias("profile"),
            criticality_score(weights).alias("criticality_score"),
        )
        for name, weights in profiles.items()
    ]
    # Checkpoint because ranking scans the scores twice, and the metrics may be a lazy query over the logs.
    scored = checkpoint_to_storage(
        metrics.select(*MODEL_KEY_COLUMNS, F.array(*score_structs).alias("scores"))
    ).select(*MODEL_KEY_COLUMNS, F.inline("scores"))
    ranked = with_rank(scored, ["profile"], "criticality_score", "priority_rank")
    return ranked.select(
        "profile", *MODEL_KEY_COLUMNS, "criticality_score", "priority_rank"
    )
