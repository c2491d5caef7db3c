"""Jobs that generate prompts, labels and rationales, and that reuse, analyze or train on recorded classifier replies."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.functions.times import moment
from waveplan.labeling import answers, learned, prompts, replies
from waveplan.labeling.classifiers import RULE_CLASSIFIER, Classifier
from waveplan.labeling.dry_run import DRY_RUN_CLASSIFIER, DRY_RUN_WRITER
from waveplan.labeling.learned import LearnedClassifier
from waveplan.labeling.model_calls import LanguageModel
from waveplan.labeling.prompts import LABEL_KINDS
from waveplan.labeling.rationales import ModelWriter
from waveplan.operators import planning
from waveplan.operators.metrics import MODEL_KEY_COLUMNS
from waveplan.plans.inputs import (
    DEFAULT_SETTINGS,
    PLAN_SOURCE_TABLES,
    read_or_compute_metrics,
)
from waveplan.settings import Settings
from waveplan.sources.store import Store
from waveplan.sources.tables import CLASSIFIER_REPLIES, validate_tables, read_table

log = logging.getLogger(__name__)

LABELS_TABLE = "model_labels"
RATIONALES_TABLE = "model_rationales"
PREDICTIONS_TABLE = "label_predictions"

LABEL_COLUMNS = ["impact_level", "risk_level"]


def classifier_prompts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Build the impact and risk classification prompts for each model."""
    metrics = read_or_compute_metrics(spark, source, settings, target)
    return metrics.select(
        *MODEL_KEY_COLUMNS, *map(prompts.classifier_prompt, LABEL_KINDS)
    )


def rule_based_labels(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Classify impact and risk with fixed rules, the default when no LLM is supplied."""
    return planning.labels(
        read_or_compute_metrics(spark, source, settings, target), RULE_CLASSIFIER
    )


def classify_impact_and_risk(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    model: LanguageModel = DRY_RUN_CLASSIFIER,
    reuse_recorded: bool = False,
) -> DataFrame:
    """Classify each model's impact and risk with an LLM and write the labels.

    Replies are cached in the target, and cached prompts are not sent again. With ``reuse_recorded``, prompts with
    a valid reply in ``classifier_replies`` are also skipped. A label is null if no attempt returned a valid reply.
    The default ``model`` is an offline stub.
    """
    validate_tables(
        spark,
        source,
        [
            *([] if target else PLAN_SOURCE_TABLES),
            *([CLASSIFIER_REPLIES] if reuse_recorded else []),
        ],
    )
    metrics = read_or_compute_metrics(spark, source, settings, target)
    recorded_replies = (
        read_table(spark, source, CLASSIFIER_REPLIES) if reuse_recorded else None
    )
    target = target or Store.scratch(spark)
    return target.replace(
        LABELS_TABLE, answers.label_with_cache(metrics, model, target, recorded_replies)
    )


def estimate_model_credits(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    prices: answers.PriceRange = answers.PriceRange(),
) -> DataFrame:
    """Estimate the LLM calls and credits needed for each wave's labels and rationales, without calling the LLM."""
    scored_models = planning.score(
        read_or_compute_metrics(spark, source, settings, target),
        RULE_CLASSIFIER,
        settings.waves,
    )
    return answers.estimate_credits(
        scored_models, read_table(spark, source, CLASSIFIER_REPLIES), prices
    )


def rationale_prompts(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    classifier: Classifier = RULE_CLASSIFIER,
) -> DataFrame:
    """Build the prompt that asks an LLM to explain each model's labels and wave."""
    scored_models = planning.score(
        read_or_compute_metrics(spark, source, settings, target),
        classifier,
        settings.waves,
    )
    return scored_models.select(
        *MODEL_KEY_COLUMNS,
        *LABEL_COLUMNS,
        "migration_wave",
        prompts.rationale_prompt().alias("rationale_prompt"),
    )


def generate_rationale(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
    classifier: Classifier = RULE_CLASSIFIER,
    model: LanguageModel = DRY_RUN_WRITER,
) -> DataFrame:
    """Generate an LLM rationale for each scored model and write it together with the labels.

    Falls back to the template when the LLM returns no rationale; ``rationale_source`` records which was used.
    The default ``model`` is an offline stub.
    """
    validate_tables(spark, source, [] if target else PLAN_SOURCE_TABLES)
    metrics = read_or_compute_metrics(spark, source, settings, target)
    models_with_rationales = planning.explain(
        metrics, settings, classifier, ModelWriter(model)
    )
    rationales = models_with_rationales.select(
        *MODEL_KEY_COLUMNS,
        *LABEL_COLUMNS,
        "migration_wave",
        "migration_rationale",
        "rationale_source",
    )
    return (target or Store.scratch(spark)).replace(RATIONALES_TABLE, rationales)


def extract_labels(spark: SparkSession, source: str) -> DataFrame:
    """Parse the label from each recorded reply and flag invalid replies."""
    parsed_replies = replies.with_labels(read_table(spark, source, CLASSIFIER_REPLIES))
    return parsed_replies.select("reply_id", "label_kind", "label", "is_valid")


def cached_labels(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Reuse recorded replies for unchanged prompts, and flag cache misses that still need a paid LLM call."""
    recorded_replies = read_table(spark, source, CLASSIFIER_REPLIES)
    return replies.cached_labels(
        read_or_compute_metrics(spark, source, settings, target), recorded_replies
    )


def label_stability(spark: SparkSession, source: str) -> DataFrame:
    """Measure how often the classifier changes a model's label, including when the prompt is unchanged."""
    return replies.label_transitions(read_table(spark, source, CLASSIFIER_REPLIES))


def train_label_classifier(
    spark: SparkSession,
    source: str,
    target: Store | None = None,
    test_from: datetime = datetime(2024, 3, 4),
) -> DataFrame:
    """Train and save the impact and risk classifiers on replies before ``test_from``, and evaluate on the rest."""
    validate_tables(spark, source, [CLASSIFIER_REPLIES])
    target = target or Store.scratch(spark)
    examples = learned.extract_training_examples(
        read_table(spark, source, CLASSIFIER_REPLIES)
    )
    is_test = F.col("requested_at") >= moment(test_from)
    classifier = LearnedClassifier.train(examples.where(~is_test))
    classifier.save(target)
    test_predictions = classifier.predict(examples.where(is_test)).select(
        "reply_id",
        "label_kind",
        F.col("label").alias("recorded_label"),
        "predicted_label",
    )
    predictions = target.replace(PREDICTIONS_TABLE, test_predictions)
    for label_kind, count, accuracy in learned.compute_accuracy(predictions).collect():
        log.info(
            "The %s model got %.1f%% of %d later replies right",
            label_kind,
            100 * accuracy,
            count,
        )
    return predictions


def learned_plan_labels(
    spark: SparkSession,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    target: Store | None = None,
) -> DataFrame:
    """Train and save the classifiers on all recorded replies, then predict labels for the current models."""
    validate_tables(
        spark, source, [CLASSIFIER_REPLIES, *([] if target else PLAN_SOURCE_TABLES)]
    )
    metrics = read_or_compute_metrics(spark, source, settings, target)
    target = target or Store.scratch(spark)
    LearnedClassifier.train(
        learned.extract_training_examples(read_table(spark, source, CLASSIFIER_REPLIES))
    ).save(target)
    label_exprs = planning.labels_sql(spark, LearnedClassifier.load(target))
    return metrics.select(
        *MODEL_KEY_COLUMNS,
        *map(prompts.classifier_prompt, LABEL_KINDS),
        *map(F.expr, label_exprs),
    )
