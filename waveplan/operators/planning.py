"""Build the migration plan from metrics by adding labels, a wave, a rationale and a timestamp to each model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.scoring import wave_sql
from waveplan.functions.times import moment
from waveplan.labeling.classifiers import RULE_CLASSIFIER, Classifier
from waveplan.labeling.model_calls import check_response_rate, repartition_for_calls
from waveplan.labeling.prompts import LABEL_KINDS, is_labelled
from waveplan.labeling.rationales import TEMPLATE_WRITER, RationaleWriter
from waveplan.operators.metrics import (
    METRICS_TABLE,
    MODEL_KEY_COLUMNS,
    filter_queried_models,
)
from waveplan.operators.snapshots import store_snapshot
from waveplan.session import write_and_reread
from waveplan.settings import Settings, WaveRules
from waveplan.sources.store import Store

SCORING_VIEW = "migration_scoring"
PLAN_TABLE = "migration_plan"

PASSTHROUGH_COLUMNS = [
    *MODEL_KEY_COLUMNS,
    "total_queries_90d",
    "distinct_users_90d",
    "users_list",
    "downstream_object_count",
    "downstream_objects_list",
    "avg_execution_time_ms",
    "p95_execution_time_ms",
    "avg_bytes_scanned",
    "error_rate",
    "days_since_last_use",
    "criticality_score",
]


def labels_sql(
    spark: SparkSession, classifier: Classifier, kinds: Sequence[str] = LABEL_KINDS
) -> list[str]:
    """Return SQL expressions that derive a ``<kind>_level`` column from the metrics for each label kind."""
    return [f"{classifier.label_sql(spark, kind)} AS {kind}_level" for kind in kinds]


def labels(
    metrics: DataFrame, classifier: Classifier, kinds: Sequence[str] = LABEL_KINDS
) -> DataFrame:
    """Return each model's key columns and labels."""
    df = repartition_for_calls(metrics) if classifier.calls_model else metrics
    return df.selectExpr(
        *MODEL_KEY_COLUMNS, *labels_sql(metrics.sparkSession, classifier, kinds)
    )


def score(metrics: DataFrame, classifier: Classifier, rules: WaveRules) -> DataFrame:
    """Add ``impact_level``, ``risk_level`` and ``migration_wave``. Labels never affect the wave."""
    passthrough_cols = [name for name in PASSTHROUGH_COLUMNS if name in metrics.columns]
    return metrics.selectExpr(
        *passthrough_cols, *_label_and_wave_sql(metrics.sparkSession, classifier, rules)
    )


def scoring_sql(
    spark: SparkSession, metrics_table: str, classifier: Classifier, rules: WaveRules
) -> str:
    """Return the view SQL that applies `score` to a catalog table."""
    return f"SELECT {', '.join([*PASSTHROUGH_COLUMNS, *_label_and_wave_sql(spark, classifier, rules)])} FROM {metrics_table}"


def explain(
    metrics: DataFrame,
    settings: Settings,
    classifier: Classifier,
    writer: RationaleWriter,
) -> DataFrame:
    """Apply `score`, then add a ``migration_rationale`` based on each row's labels, and its ``rationale_source``.

    If the LLM returns no rationale, the template is used as a fallback and the source is ``template`` instead of
    ``model``. LLM calls run eagerly so that an outage raises before any stored data is overwritten.
    """
    calls_model = classifier.calls_model or writer.calls_model
    scored = filter_queried_models(
        score(
            repartition_for_calls(metrics) if calls_model else metrics,
            classifier,
            settings.waves,
        )
    )
    explained = scored.withColumn("migration_rationale", writer.rationale())
    if calls_model:
        explained = write_and_reread(explained)
        model_count, label_count, labelled_model_count, rationale_count = explained.agg(
            F.count("*"),
            F.count("impact_level") + F.count("risk_level"),
            F.count_if(is_labelled()),
            F.count("migration_rationale"),
        ).first()
        check_response_rate("labels", len(LABEL_KINDS) * model_count, label_count)
        check_response_rate("rationales", labelled_model_count, rationale_count)
    is_llm_generated = F.lit(writer.calls_model) & F.isnotnull("migration_rationale")
    explained = explained.withColumn(
        "rationale_source",
        F.when(is_llm_generated, "model").when(is_labelled(), "template"),
    )
    if writer.calls_model:
        return explained.withColumn(
            "migration_rationale",
            F.coalesce("migration_rationale", TEMPLATE_WRITER.rationale()),
        )
    return explained


def build_plan(
    metrics: DataFrame,
    settings: Settings,
    classifier: Classifier = RULE_CLASSIFIER,
    writer: RationaleWriter = TEMPLATE_WRITER,
) -> DataFrame:
    """Return the output of `explain` without ``rationale_source`` and with the run time as ``scored_at``."""
    explained = explain(metrics, settings, classifier, writer).drop("rationale_source")
    return explained.withColumn("scored_at", moment(settings.run_time))


def store_snapshots(
    metrics: DataFrame,
    settings: Settings,
    store: Store,
    classifier: Classifier = RULE_CLASSIFIER,
    writer: RationaleWriter = TEMPLATE_WRITER,
) -> DataFrame:
    """Store the metrics snapshot, then build, store and return the plan derived from it."""
    stored_metrics = store_snapshot(store, METRICS_TABLE, metrics, settings)
    return store_snapshot(
        store,
        PLAN_TABLE,
        build_plan(stored_metrics, settings, classifier, writer),
        settings,
    )


def _label_and_wave_sql(
    spark: SparkSession, classifier: Classifier, rules: WaveRules
) -> list[str]:
    return [*labels_sql(spark, classifier), f"{wave_sql(rules)} AS migration_wave"]
