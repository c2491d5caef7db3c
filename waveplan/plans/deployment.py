"""Jobs that deploy, refresh, validate and export the migration plan."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from waveplan.labeling.classifiers import RULE_CLASSIFIER, Classifier
from waveplan.labeling.rationales import TEMPLATE_WRITER, RationaleWriter
from waveplan.operators import checks, named_metrics, planning
from waveplan.operators.history import get_weekly_run_times
from waveplan.operators.metrics import METRICS_TABLE
from waveplan.operators.named_metrics import NAMED_METRICS_VIEW
from waveplan.operators.planning import PLAN_TABLE, SCORING_VIEW
from waveplan.operators.snapshots import store_snapshot, read_snapshot_settings
from waveplan.plans.inputs import (
    DEFAULT_SETTINGS,
    compute_validated_metrics,
    create_temp_deployment,
    read_or_materialize_plan,
)
from waveplan.settings import Settings
from waveplan.sources import csv_export
from waveplan.sources.namespace import DEFAULT_DATABASE, DEFAULT_SCHEMA, Namespace
from waveplan.sources.store import Store

log = logging.getLogger(__name__)


def deploy_migration_plan(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Namespace | None = None,
    classifier: Classifier = RULE_CLASSIFIER,
    writer: RationaleWriter = TEMPLATE_WRITER,
    *,
    measured: DataFrame | None = None,
) -> DataFrame:
    """Build the metrics table, scoring view, plan table and named metrics view from the raw logs.

    Returns a summary. Every step overwrites its previous output, so the job is idempotent.
    Without a target, this is a dry run that does not modify the catalog. For ``measured``, see `model_usage_metrics`.
    """
    target = target or Namespace.scratch(spark)
    metrics = model_usage_metrics(spark, source, settings, target, measured=measured)
    log.info(
        "Stored %s with %d models", target.qualified(METRICS_TABLE), metrics.count()
    )

    migration_scoring(spark, source, settings, target, classifier)
    plan = store_snapshot(
        target,
        PLAN_TABLE,
        planning.build_plan(metrics, settings, classifier, writer),
        settings,
    )
    log.info(
        "Stored %s with %s",
        target.qualified(PLAN_TABLE),
        checks.count_models_by_wave(plan).first().asDict(),
    )

    view_sql = named_metrics.breakdown_sql(target.qualified(PLAN_TABLE))
    target.create_view(
        NAMED_METRICS_VIEW, view_sql, comment=named_metrics.format_synonyms()
    )
    return checks.build_deployment_summary(plan, target.database, target.schema)


def model_usage_metrics(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    *,
    measured: DataFrame | None = None,
) -> DataFrame:
    """Store the usage, performance, dependents and criticality of every model in use.

    Pass ``measured`` to reuse metrics already computed for the same source and settings.
    """
    metrics = (
        compute_validated_metrics(spark, source, settings)
        if measured is None
        else measured
    )
    return store_snapshot(
        target or Namespace.scratch(spark), METRICS_TABLE, metrics, settings
    )


def migration_scoring(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Namespace | None = None,
    classifier: Classifier = RULE_CLASSIFIER,
) -> DataFrame:
    """Publish a view that assigns two labels and a wave to each model in the metrics table.

    The view recomputes the labels on every read, and reflects the new data when the metrics table is overwritten.
    """
    if target is None:
        target = Namespace.scratch(spark)
        model_usage_metrics(spark, source, settings, target)
    view_sql = planning.scoring_sql(
        spark, target.publish(METRICS_TABLE), classifier, settings.waves
    )
    return target.create_view(SCORING_VIEW, view_sql, temporary=classifier.calls_model)


def migration_plan(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    classifier: Classifier = RULE_CLASSIFIER,
    writer: RationaleWriter = TEMPLATE_WRITER,
) -> DataFrame:
    """Store the metrics and the plan derived from them, a snapshot of labels, waves and rationales."""
    metrics = compute_validated_metrics(spark, source, settings)
    return planning.store_snapshots(
        metrics, settings, target or Store.scratch(spark), classifier, writer
    )


def refresh_migration_plan(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    classifier: Classifier = RULE_CLASSIFIER,
    writer: RationaleWriter = TEMPLATE_WRITER,
) -> DataFrame:
    """Rebuild the stored plan from the stored metrics, without reading the logs.

    Labels, rationales and ``scored_at`` are recomputed; metric values are unchanged. Without a target,
    a plan is first stored at the run time, and then refreshed as of the following week's run.
    """
    if target is None:
        target = create_temp_deployment(spark, source, settings)
        [next_run_time] = get_weekly_run_times(
            settings.run_time + timedelta(days=8), weeks=1
        )
        settings = settings.but(run_time=next_run_time)
    # The metrics are not recomputed, so the plan keeps their original run time and lookback window.
    snapshot_settings = read_snapshot_settings(target, METRICS_TABLE, settings).but(
        waves=settings.waves
    )
    plan = planning.build_plan(target.read(METRICS_TABLE), settings, classifier, writer)
    return store_snapshot(target, PLAN_TABLE, plan, snapshot_settings)


def validate_deployment(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Count the rows of both stored tables and the models in each wave; fail if a table is missing."""
    target = target or create_temp_deployment(spark, source, settings)
    return checks.validate_row_counts(
        target.read(METRICS_TABLE), target.read(PLAN_TABLE)
    )


def snapshot_row_counts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Return the row counts of the metrics and plan tables."""
    target = target or create_temp_deployment(spark, source, settings)
    return checks.count_table_rows(
        {table: target.read(table) for table in (METRICS_TABLE, PLAN_TABLE)}
    )


def wave_counts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Return the stored plan's total and per-wave model counts as a single row."""
    return checks.count_models_by_wave(
        read_or_materialize_plan(spark, source, settings, target)
    )


def plan_summary(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Namespace | None = None,
) -> DataFrame:
    """Rebuild the deployment summary from the stored plan."""
    database_and_schema = (
        (target.database, target.schema)
        if target
        else (DEFAULT_DATABASE, DEFAULT_SCHEMA)
    )
    return checks.build_deployment_summary(
        read_or_materialize_plan(spark, source, settings, target), *database_and_schema
    )


def plan_key_check(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Check whether database, schema and model name form a unique key in the stored plan."""
    return checks.check_key_uniqueness(
        read_or_materialize_plan(spark, source, settings, target)
    )


def export_migration_plan(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Export the stored plan as CSV files partitioned by wave, and return the exported data."""
    plan = read_or_materialize_plan(spark, source, settings, target)
    target = target or Store.scratch(spark)
    log.info("Exported the plan to %s", csv_export.write_export(plan, target))
    return csv_export.read_export(target, plan.schema)
