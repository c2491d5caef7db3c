"""Queries that answer common planning questions. Results that list models include their score and wave."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.operators.metrics import MODEL_KEY_COLUMNS
from waveplan.operators.named_metrics import (
    METRIC_SYNONYMS,
    aggregate_sql,
    aggregate_metrics,
)
from waveplan.operators.reports import sort_descending
from waveplan.settings import DEPRECATE, HIGH, WAVE_1, Settings

ENTANGLED_DEPENDENTS, MANY_DEPENDENTS = 3, 5


def migrate_first(plan: DataFrame) -> DataFrame:
    """Return the first wave's models, most critical first."""
    first_wave = sort_descending(
        plan.where(F.col("migration_wave") == WAVE_1), "criticality_score"
    )
    return _select_answer_columns(
        first_wave, "total_queries_90d", "distinct_users_90d", "downstream_object_count"
    )


def get_models_labelled_high_risk(plan: DataFrame) -> DataFrame:
    """Return models labelled HIGH risk, regardless of classifier, along with their dependents."""
    high_risk_models = plan.where(F.col("risk_level") == HIGH)
    return _select_answer_columns(
        high_risk_models,
        "risk_level",
        "downstream_object_count",
        "downstream_objects_list",
    )


def high_risk_many_dependencies(
    plan: DataFrame, dependents_threshold: int
) -> DataFrame:
    """Return models labelled high risk whose dependent count exceeds the threshold, most dependents first."""
    matching_models = get_models_labelled_high_risk(plan).where(
        F.col("downstream_object_count") > dependents_threshold
    )
    return sort_descending(matching_models, "downstream_object_count")


def count_high_risk_models(plan: DataFrame) -> DataFrame:
    """Count the models labelled high risk."""
    return aggregate_metrics(
        plan, metrics=["model_count"], where={"risk_level": [HIGH]}
    )


def sum_wave_queries(plan: DataFrame, wave: str) -> DataFrame:
    """Sum the query counts of a wave's models. The sum is null for an empty wave."""
    total = aggregate_metrics(
        plan, metrics=["query_count"], where={"migration_wave": [wave]}
    )
    return total.select(F.lit(wave).alias("migration_wave"), "query_count")


def critical_in_database(plan: DataFrame, database: str) -> DataFrame:
    """Return a database's models, most critical first."""
    return _select_answer_columns(
        sort_descending(
            plan.where(F.col("database_name") == database), "criticality_score"
        )
    )


def most_used_in_schema(plan: DataFrame, schema: str) -> DataFrame:
    """Return models with the given schema name across all databases, most queried first."""
    schema_models = plan.where(F.col("schema_name") == schema)
    return _select_answer_columns(
        sort_descending(schema_models, "total_queries_90d"), "total_queries_90d"
    )


def get_models_with_dependents(plan: DataFrame, dependents_threshold: int) -> DataFrame:
    """Return models whose direct dependent count exceeds the threshold."""
    return _select_answer_columns(
        plan.where(F.col("downstream_object_count") > dependents_threshold),
        "downstream_object_count",
    )


def get_unused_models(plan: DataFrame) -> DataFrame:
    """Return the retirement candidates. The result is empty unless the plan's lookback exceeds the idle threshold."""
    unused_models = plan.where(F.col("migration_wave") == DEPRECATE)
    return _select_answer_columns(
        unused_models,
        "days_since_last_use",
        "total_queries_90d",
        "downstream_object_count",
    )


def compute_standard_answers(plan: DataFrame, settings: Settings) -> DataFrame:
    """Compute every named metric and the number of models matching each standard question, in one pass.

    ``settings`` must be those used to build the plan. If the lookback is too short to detect unused models,
    that question is marked ``refused`` and its answer is null.
    """
    is_high_risk = F.col("risk_level") == HIGH
    dependent_count = F.col("downstream_object_count")
    wave = F.col("migration_wave")
    question_filters = {
        "migrate_first": wave == WAVE_1,
        "risk_labelled_high": is_high_risk,
        "high_risk_many_dependencies": is_high_risk
        & (dependent_count > ENTANGLED_DEPENDENTS),
        "models_with_dependencies": dependent_count > MANY_DEPENDENTS,
        "unused_models": wave == DEPRECATE,
    }
    count_exprs = (
        F.count_if(condition).alias(name)
        for name, condition in question_filters.items()
    )
    totals = plan.agg(
        *(F.expr(aggregate_sql(metric)) for metric in METRIC_SYNONYMS), *count_exprs
    )
    is_refused = (F.col("question") == "unused_models") & F.lit(
        not settings.sees_retirements
    )
    return totals.unpivot([], totals.columns, "question", "answer").select(
        F.lit(settings.lookback_days).cast("long").alias("lookback_days"),
        "question",
        F.when(~is_refused, F.col("answer")).alias("answer"),
        is_refused.alias("refused"),
    )


def _select_answer_columns(models: DataFrame, *extra_cols: str) -> DataFrame:
    return models.select(
        *MODEL_KEY_COLUMNS, *extra_cols, "criticality_score", "migration_wave"
    )
