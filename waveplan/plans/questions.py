"""Jobs that answer common migration planning questions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from waveplan.operators import questions
from waveplan.operators.metrics import select_window_metrics
from waveplan.operators.planning import PLAN_TABLE
from waveplan.operators.snapshots import (
    get_lookback_error_message,
    require_long_lookback,
    read_snapshot_settings,
)
from waveplan.plans.deployment import deploy_migration_plan
from waveplan.plans.inputs import (
    LONG_LOOKBACK_SETTINGS,
    DEFAULT_SETTINGS,
    compute_validated_metrics,
    read_or_compute_plan,
    resolve_plan_settings,
    read_or_materialize_plan,
)
from waveplan.session import write_and_reread
from waveplan.settings import WAVE_1, Settings, SideBySide
from waveplan.sources.namespace import Namespace
from waveplan.sources.store import Store

log = logging.getLogger(__name__)


def migrate_first(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Return the first-wave models: those with heavy usage and few dependents."""
    return questions.migrate_first(
        read_or_compute_plan(spark, source, settings, target)
    )


def risk_labelled_high(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Return the models labelled high risk, along with their dependents."""
    return questions.get_models_labelled_high_risk(
        read_or_materialize_plan(spark, source, settings, target)
    )


def high_risk_many_dependencies(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    dependents: int = questions.ENTANGLED_DEPENDENTS,
) -> DataFrame:
    """Return the models labelled high risk that have more than the given number of dependents."""
    return questions.high_risk_many_dependencies(
        read_or_compute_plan(spark, source, settings, target), dependents
    )


def high_risk_count(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Count the models labelled high risk."""
    return questions.count_high_risk_models(
        read_or_compute_plan(spark, source, settings, target)
    )


def wave_query_total(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    wave: str = WAVE_1,
) -> DataFrame:
    """Sum the query counts of the models in the given wave."""
    return questions.sum_wave_queries(
        read_or_compute_plan(spark, source, settings, target), wave
    )


def critical_in_database(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    database: str = "PROD_DB",
) -> DataFrame:
    """Return the most critical models in the given database."""
    return questions.critical_in_database(
        read_or_compute_plan(spark, source, settings, target), database
    )


def most_used_in_schema(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    schema: str = "ANALYTICS",
) -> DataFrame:
    """Return the most queried models in the given schema."""
    return questions.most_used_in_schema(
        read_or_compute_plan(spark, source, settings, target), schema
    )


def models_with_dependencies(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    dependents: int = questions.MANY_DEPENDENTS,
) -> DataFrame:
    """Return the models that have more than the given number of direct dependents."""
    return questions.get_models_with_dependents(
        read_or_compute_plan(spark, source, settings, target), dependents
    )


def unused_models(
    spark: SparkSession,
    source: str,
    settings: Settings = LONG_LOOKBACK_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Return the models that have been idle long enough to be retired.

    Raises `LookbackError` if the plan's lookback window does not exceed the idle threshold.
    """
    require_long_lookback(resolve_plan_settings(settings, target))
    return questions.get_unused_models(
        read_or_compute_plan(spark, source, settings, target)
    )


def deployed_plan_answers(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    lookbacks: Sequence[int] = (90, 180),
) -> DataFrame:
    """Answer the standard questions from the stored plan only, rejecting any that need a longer lookback.

    Without a target, deploys a separate plan for each of the ``lookbacks`` and unions their answers.
    The longest window contains the others, so the metrics for all windows are computed once.
    """
    if target is None:
        namespaces = [Namespace.scratch(spark) for _ in lookbacks]
        metrics = write_and_reread(
            compute_validated_metrics(spark, source, SideBySide.of(settings, lookbacks))
        )
        for window_index, (days, namespace) in enumerate(zip(lookbacks, namespaces)):
            window_metrics = select_window_metrics(metrics, window_index)
            deploy_migration_plan(
                spark,
                source,
                settings.but(lookback_days=days),
                namespace,
                measured=window_metrics,
            )
        return reduce(
            DataFrame.union,
            (
                deployed_plan_answers(spark, source, target=namespace)
                for namespace in namespaces
            ),
        )
    deployed_settings = read_snapshot_settings(target, PLAN_TABLE)
    if error_message := get_lookback_error_message(deployed_settings):
        log.warning(error_message)
    return questions.compute_standard_answers(
        target.read(PLAN_TABLE), deployed_settings
    )
