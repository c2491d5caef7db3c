"""Classifiers trained on recorded replies, so that labelling needs no paid LLM calls.

Each label kind gets a multinomial logistic regression on the log-transformed metrics in its
prompt. A trained model is an intercept and a few weights per label. These are stored in a table and
applied as a plain SQL expression, which is cheap to evaluate and can be embedded in a catalog view.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple, Self

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.labeling.prompts import PROMPT_METRICS, PromptMetric, extract_metric_sql
from waveplan.labeling.replies import valid_replies
from waveplan.session import checkpoint_to_storage
from waveplan.sources.store import Store

MODELS_TABLE = "label_models"
MODELS_SCHEMA = pa.schema(
    {
        "label_kind": pa.string(),
        "label": pa.string(),
        "intercept": pa.float64(),
        "weights": pa.list_(pa.float64()),
    }
)

FEATURE_METRICS = [metric for metrics in PROMPT_METRICS.values() for metric in metrics]


class LabelScore(NamedTuple):
    """A linear score with one weight per entry in `FEATURE_METRICS`. The highest-scoring label is predicted."""

    label: str
    intercept: float
    weights: Sequence[float]


@dataclass(frozen=True)
class LearnedClassifier:
    """Trained models keyed by label kind. A kind with no model gets null labels."""

    scores: Mapping[str, Sequence[LabelScore]]
    calls_model: ClassVar[bool] = False

    @classmethod
    def train(cls, examples: DataFrame) -> Self:
        """Train on ``label_kind``, ``prompt`` and ``label`` rows, collapsing duplicates into one weighted row."""
        counts_df = checkpoint_to_storage(
            _with_features(examples).groupBy("label_kind", "label", "features").count()
        )
        kinds = (
            counts_df.groupBy("label_kind")
            .agg(F.sort_array(F.collect_set("label")))
            .collect()
        )
        return cls(
            {
                kind: _fit(counts_df.where(F.col("label_kind") == kind), labels)
                for kind, labels in kinds
            }
        )

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the most recently saved models."""
        scores: dict[str, list[LabelScore]] = {}
        for kind, *score in store.read(MODELS_TABLE).collect():
            scores.setdefault(kind, []).append(LabelScore(*score))
        return cls(scores)

    def save(self, store: Store) -> None:
        """Overwrite the models table with one row per kind and label."""
        rows = [
            {"label_kind": kind, **score._asdict()}
            for kind, scores in self.scores.items()
            for score in scores
        ]
        store.replace(
            MODELS_TABLE,
            store.spark.createDataFrame(
                pa.Table.from_pylist(rows, MODELS_SCHEMA)
            ).coalesce(1),
        )

    def label_sql(self, spark: SparkSession, kind: str) -> str:
        metrics = PROMPT_METRICS[kind]
        return self._label_sql(
            kind,
            [
                _feature_sql(m.column if m in metrics else "0", m)
                for m in FEATURE_METRICS
            ],
        )

    def predict(self, prompts: DataFrame) -> DataFrame:
        """Add ``predicted_label`` to a DataFrame with ``label_kind`` and ``prompt`` columns."""
        features = [f"features[{index}]" for index in range(len(FEATURE_METRICS))]
        label = F.lit(None).cast("string")
        for kind in self.scores:
            label = F.when(
                F.col("label_kind") == kind, F.expr(self._label_sql(kind, features))
            ).otherwise(label)
        return (
            _with_features(prompts)
            .withColumn("predicted_label", label)
            .drop("features")
        )

    def _label_sql(self, kind: str, features: Sequence[str]) -> str:
        candidates = []
        for label, intercept, weights in self.scores.get(kind, ()):
            terms = "".join(
                f" + {weight!r}D * {feature}"
                for weight, feature in zip(weights, features)
                if weight
            )
            candidates.append(
                f"struct({intercept!r}D{terms} AS score, '{label}' AS label)"
            )
        return (
            f"array_max(array({', '.join(candidates)})).label"
            if candidates
            else "CAST(NULL AS STRING)"
        )


def extract_training_examples(replies: DataFrame) -> DataFrame:
    """Return the recorded replies that have a label kind, a prompt and a valid ``label``."""
    return valid_replies(replies.dropna(subset=["label_kind", "prompt"]))


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the prediction count and the accuracy against the recorded labels for each label kind."""
    is_correct = F.col("predicted_label").eqNullSafe(F.col("recorded_label"))
    return predictions.groupBy("label_kind").agg(
        F.count("*").alias("tested"), F.avg(is_correct.cast("double")).alias("accuracy")
    )


def _feature_sql(value_sql: str, metric: PromptMetric) -> str:
    """Build SQL that log-transforms a metric. The error rate is scaled to a percentage first; null becomes 0."""
    scale = 100 if metric.column == "error_rate" else 1
    return f"log1p({scale} * greatest(CAST({value_sql} AS DOUBLE), 0))"


def _with_features(prompts: DataFrame) -> DataFrame:
    features = (
        F.expr(_feature_sql(extract_metric_sql("prompt", metric), metric))
        for metric in FEATURE_METRICS
    )
    return prompts.withColumn("features", F.array(*features))


def _fit(counts_df: DataFrame, labels: Sequence[str]) -> list[LabelScore]:
    if len(labels) == 1:
        return [LabelScore(labels[0], 0.0, [0.0] * len(FEATURE_METRICS))]
    train_df = counts_df.select(
        array_to_vector(F.col("features")).alias("features"),
        (F.array_position(F.lit(list(labels)), F.col("label")) - 1)
        .cast("double")
        .alias("label"),
        "count",
    )
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=1e-3, maxIter=25, tol=1e-4
    )
    model = estimator.fit(train_df)
    intercepts = model.interceptVector.toArray()
    weights = model.coefficientMatrix.toArray()
    return list(map(LabelScore, labels, intercepts.tolist(), weights.tolist()))
