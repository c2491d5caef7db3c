"""Jobs that each compute a single metric or plan column, reading and shuffling only the data it requires."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.times import days_since
from waveplan.labeling.classifiers import RULE_CLASSIFIER, Classifier
from waveplan.labeling.prompts import classifier_prompt
from waveplan.operators import named_metrics, planning, usage, waves
from waveplan.operators.access import OBJECT_KEY, split_path
from waveplan.operators.dependencies import NAME_COLUMNS
from waveplan.operators.metrics import MODEL_KEY_COLUMNS
from waveplan.plans.inputs import (
    LONG_LOOKBACK_SETTINGS,
    DEFAULT_SETTINGS,
    read_or_compute_metrics,
    read_or_compute_plan,
    read_accesses,
)
from waveplan.plans.measures import dependency_metrics
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.sources.tables import OBJECT_DEPENDENCIES, QUERY_HISTORY, read_table


def query_frequency(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct queries per object."""
    return _select_object_metric(
        usage.count_queries(read_accesses(spark, source, settings)), "total_queries_90d"
    )


def distinct_users(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct users per object."""
    return _select_object_metric(
        usage.compute_user_metrics(read_accesses(spark, source, settings)),
        "distinct_users_90d",
    )


def users_list(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Concatenate each object's users into a single string."""
    return _select_object_metric(
        usage.compute_user_metrics(
            read_accesses(spark, source, settings), settings.list_limit
        ),
        "users_list",
    )


def last_used(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest access timestamp per object."""
    return _select_object_metric(
        usage.count_queries(read_accesses(spark, source, settings)), "last_used_at"
    )


def days_since_last_use(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the calendar days since each object was last read."""
    idle_days = days_since("last_used_at", settings.run_time)
    return last_used(spark, source, settings).withColumn(
        "days_since_last_use", idle_days
    )


def avg_execution_time(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the average query execution time per object."""
    return _compute_cost_metric(spark, source, settings, "avg_execution_time_ms")


def p95_execution_time(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the exact 95th percentile of query execution time per object."""
    return _compute_cost_metric(
        spark, source, settings, "p95_execution_time_ms", percentile=True
    )


def avg_bytes_scanned(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the average bytes scanned by each object's queries."""
    return _compute_cost_metric(spark, source, settings, "avg_bytes_scanned")


def avg_rows_returned(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the average number of rows returned by each object's queries."""
    return _compute_cost_metric(spark, source, settings, "avg_rows_returned")


def error_rate(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the query error rate per object."""
    return _compute_cost_metric(spark, source, settings, "error_rate")


def downstream_count(spark: SparkSession, source: str) -> DataFrame:
    """Count each object's direct dependents."""
    return dependency_metrics(spark, source).select(
        *NAME_COLUMNS, "downstream_object_count"
    )


def downstream_view_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the views among each object's direct dependents."""
    return dependency_metrics(spark, source).select(
        *NAME_COLUMNS, "downstream_view_count"
    )


def downstream_table_count(spark: SparkSession, source: str) -> DataFrame:
    """Count the tables among each object's direct dependents."""
    return dependency_metrics(spark, source).select(
        *NAME_COLUMNS, "downstream_table_count"
    )


def downstream_list(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Concatenate each object's direct dependents into a single string."""
    return dependency_metrics(spark, source, settings).select(
        *NAME_COLUMNS, "downstream_objects_list"
    )


def criticality_score(
    spark: SparkSession, source: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each model's criticality score."""
    return read_or_compute_metrics(spark, source, settings, None).select(
        *MODEL_KEY_COLUMNS, "criticality_score"
    )


def migration_wave(
    spark: SparkSession, source: str, settings: Settings = LONG_LOOKBACK_SETTINGS
) -> DataFrame:
    """Assign each model to a migration wave. Does not require the query log."""
    edges = read_table(spark, source, OBJECT_DEPENDENCIES)
    models = waves.assign_model_waves(
        read_accesses(spark, source, settings), edges, settings
    )
    return split_path(models.where(F.isnotnull("migration_wave")), "model_name").select(
        *MODEL_KEY_COLUMNS, "migration_wave"
    )


def impact_prompts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Build each model's impact prompt."""
    return read_or_compute_metrics(spark, source, settings, target).select(
        *MODEL_KEY_COLUMNS, classifier_prompt("impact")
    )


def risk_prompts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Build each model's risk prompt."""
    return read_or_compute_metrics(spark, source, settings, target).select(
        *MODEL_KEY_COLUMNS, classifier_prompt("risk")
    )


def classify_impact(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    classifier: Classifier = RULE_CLASSIFIER,
) -> DataFrame:
    """Classify each model's impact level."""
    return planning.labels(
        read_or_compute_metrics(spark, source, settings, None), classifier, ["impact"]
    )


def classify_risk(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    classifier: Classifier = RULE_CLASSIFIER,
) -> DataFrame:
    """Classify each model's risk level."""
    return planning.labels(
        read_or_compute_metrics(spark, source, settings, None), classifier, ["risk"]
    )


def plan_totals(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Aggregate all named metrics over the whole plan into a single row."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target)
    )


def metric_query_count(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    by: Sequence[str] = ("database",),
) -> DataFrame:
    """Sum the models' query counts, grouped by database by default."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target), by, ["query_count"]
    )


def metric_user_count(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    by: Sequence[str] = ("wave",),
) -> DataFrame:
    """Sum the models' user counts, grouped by wave by default."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target), by, ["user_count"]
    )


def metric_model_count(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    by: Sequence[str] = ("type", "wave"),
) -> DataFrame:
    """Count the models, grouped by type and wave by default."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target), by, ["model_count"]
    )


def metric_dependency_count(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    by: Sequence[str] = ("schema",),
) -> DataFrame:
    """Sum the models' dependent counts, grouped by schema name by default."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target), by, ["dependency_count"]
    )


def metric_avg_dependencies(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    by: Sequence[str] = ("risk",),
) -> DataFrame:
    """Compute the average number of dependents, grouped by risk label by default."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target), by, ["avg_dependencies"]
    )


def metric_avg_execution_ms(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    by: Sequence[str] = ("type",),
) -> DataFrame:
    """Compute the mean of the per-model average execution times, grouped by type by default."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target), by, ["avg_execution_ms"]
    )


def metric_avg_criticality(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    by: Sequence[str] = ("impact",),
) -> DataFrame:
    """Compute the average criticality score, grouped by impact label by default."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target), by, ["avg_criticality"]
    )


def metric_avg_days_since_use(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    by: Sequence[str] = ("database", "schema"),
) -> DataFrame:
    """Compute the average days since last use, grouped by database and schema by default."""
    return named_metrics.aggregate_metrics(
        read_or_compute_plan(spark, source, settings, target),
        by,
        ["avg_days_since_use"],
    )


def _select_object_metric(measured: DataFrame, figure: str) -> DataFrame:
    return split_path(measured.select(*OBJECT_KEY, figure))


def _compute_cost_metric(
    spark: SparkSession,
    source: str,
    settings: Settings,
    figure: str,
    percentile: bool = False,
) -> DataFrame:
    accesses = read_accesses(spark, source, settings)
    query_log = read_table(spark, source, QUERY_HISTORY)
    return _select_object_metric(
        usage.performance(accesses, query_log, percentile), figure
    )
