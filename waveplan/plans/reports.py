"""Reports and named metrics over the metrics table and the plan."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from waveplan.operators import named_metrics, reports
from waveplan.plans.inputs import (
    DEFAULT_SETTINGS,
    read_or_compute_metrics,
    read_or_compute_plan,
    read_or_materialize_metrics,
    read_or_materialize_plan,
)
from waveplan.settings import WAVE_1, WAVE_2, Settings, Weights
from waveplan.sources.store import Store


def high_risk_models(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Report heavily used models that also have many dependents."""
    metrics = read_or_materialize_metrics(spark, source, settings, target)
    return reports.high_risk_models(
        metrics, settings.waves.heavy_queries, settings.waves.few_dependents
    )


def stale_models(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Report models with no recent usage that still have downstream dependents."""
    return reports.stale_models(
        read_or_materialize_metrics(spark, source, settings, target)
    )


def user_impact(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Report models with multiple users, along with their user lists."""
    return reports.user_impact(
        read_or_materialize_metrics(spark, source, settings, target)
    )


def performance_hotspots(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Report models whose queries are both slow and frequent."""
    return reports.performance_hotspots(
        read_or_materialize_metrics(spark, source, settings, target)
    )


def top_dependencies(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    top: int = 20,
) -> DataFrame:
    """Report the models with the most direct dependents."""
    return reports.top_dependencies(
        read_or_materialize_metrics(spark, source, settings, target), top
    )


def reweighted_criticality(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    profiles: Mapping[str, Weights] = reports.WEIGHT_PROFILES,
) -> DataFrame:
    """Score and rank all models under each weight profile to show how the weights affect priority."""
    return reports.score_by_weight_profile(
        read_or_compute_metrics(spark, source, settings, target), profiles
    )


def priority_ranking(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Rank all models in the plan by descending criticality."""
    return reports.priority_ranking(
        read_or_materialize_plan(spark, source, settings, target)
    )


def top_priority_models(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    top: int = 10,
) -> DataFrame:
    """Report the most critical models with their waves and rationales."""
    return reports.top_priority_models(
        read_or_materialize_plan(spark, source, settings, target), top
    )


def wave_summary(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Report the model count and total queries per wave."""
    return reports.wave_summary(
        read_or_materialize_plan(spark, source, settings, target)
    )


def wave_distribution(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Report the model count per wave."""
    return reports.wave_summary(
        read_or_compute_plan(spark, source, settings, target)
    ).drop("total_queries")


def plan_metrics(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    dimensions: Sequence[str] = ("database_name", "schema_name", "migration_wave"),
    metrics: Sequence[str] = tuple(named_metrics.METRIC_SYNONYMS),
    where: Mapping[str, str | Collection[str]] | Column | None = None,
) -> DataFrame:
    """Aggregate the plan's named metrics by the given dimensions. Both can be specified by name or synonym."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target),
        dimensions,
        metrics,
        where,
    )


def plan_metrics_by_dimension(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Aggregate all named metrics by each dimension separately, plus a grand total, for use in dashboards."""
    return named_metrics.compute_breakdown(
        read_or_compute_plan(spark, source, settings, target)
    )


def plan_metrics_by_synonym(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Compute the impact and risk matrix for the first two waves, using business synonyms for metrics and dimensions."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target),
        dimensions=["importance", "complexity"],
        metrics=["how many", "usage", "latency", "staleness"],
        where={"phase": [WAVE_1, WAVE_2]},
    )
