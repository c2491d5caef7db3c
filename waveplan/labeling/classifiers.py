"""Classifiers that assign an impact label and a risk label to each model."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import SparkSession

from waveplan.labeling.model_calls import LanguageModel
from waveplan.labeling.prompts import classifier_prompt_sql
from waveplan.settings import HIGH, LOW, MEDIUM

# A model gets the first label for which any metric exceeds its threshold, defaulting to LOW.
LABEL_THRESHOLDS = {
    "impact": {
        HIGH: {
            "total_queries_90d": 100,
            "distinct_users_90d": 50,
            "downstream_object_count": 5,
        },
        MEDIUM: {
            "total_queries_90d": 20,
            "distinct_users_90d": 5,
            "downstream_object_count": 3,
        },
    },
    "risk": {
        HIGH: {"downstream_object_count": 3, "error_rate": 0.05},
        MEDIUM: {
            "downstream_object_count": 0,
            "avg_execution_time_ms": 1000,
            "days_since_last_use": 60,
        },
    },
}


class Classifier(Protocol):
    """Interface for labeling the rows of the metrics table.

    Classifiers return SQL so that they can be embedded in the scoring view. Those with ``calls_model``
    set rely on a session-scoped Python UDF, so any view that uses them is also session-scoped.
    """

    calls_model: ClassVar[bool]

    def label_sql(self, spark: SparkSession, kind: str) -> str:
        """Return a SQL expression over the metrics columns that evaluates to the impact or risk label, or null."""


class RuleClassifier:
    """Assigns labels using `LABEL_THRESHOLDS`. Runs offline; results may differ from a language model's."""

    calls_model: ClassVar[bool] = False

    def label_sql(self, spark: SparkSession, kind: str) -> str:
        when_clauses = (
            f"WHEN {' OR '.join(f'{column} > {threshold}' for column, threshold in thresholds.items())} THEN '{label}'"
            for label, thresholds in LABEL_THRESHOLDS[kind].items()
        )
        return f"CASE {' '.join(when_clauses)} ELSE '{LOW}' END"


@dataclass(frozen=True)
class ModelClassifier:
    """Asks a language model, which is given the `LABELS` to choose from and replies like ``{"labels": ["LOW"]}``."""

    model: LanguageModel
    calls_model: ClassVar[bool] = True

    def label_sql(self, spark: SparkSession, kind: str) -> str:
        udf_name = f"classify_{kind}_{uuid.uuid4().hex}"
        spark.udf.register(udf_name, self.model.as_classifier())
        return f"{udf_name}({classifier_prompt_sql(kind)})"


RULE_CLASSIFIER = RuleClassifier()
