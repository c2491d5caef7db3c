"""Rationale writers that explain a model's labels and migration wave."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from waveplan.labeling.model_calls import LanguageModel, read_prose
from waveplan.labeling.prompts import is_labelled, format_number_sql, rationale_prompt
from waveplan.settings import DEPRECATE, WAVE_1, WAVE_2, WAVE_3

WAVE_REASONS = {
    WAVE_1: "goes in Wave 1 because it is heavily used and little is built on it",
    WAVE_2: "goes in Wave 2 because its regular use or its dependents call for coordination",
    WAVE_3: "can wait for Wave 3 because it is seldom used",
    DEPRECATE: "is marked DEPRECATE because nobody has read it for a long time",
}
TEMPLATE = (
    "%s %s. Impact is %s (queries: %s, users: %s) and risk is %s "
    "(dependents: %s, mean query time: %s ms, idle days: %s)."
)


class RationaleWriter(Protocol):
    """Generates a rationale for each row of the scoring view."""

    calls_model: ClassVar[bool]

    def rationale(self) -> Column:
        """Return a one- or two-sentence rationale for a scored model, or null if either label is null."""


class TemplateWriter:
    """Generates rationales from `TEMPLATE`. Works offline."""

    calls_model: ClassVar[bool] = False

    def rationale(self) -> Column:
        reason_by_wave = F.create_map(
            *(F.lit(text) for entry in WAVE_REASONS.items() for text in entry)
        )
        text = F.format_string(
            TEMPLATE,
            "model_name",
            reason_by_wave[F.col("migration_wave")],
            "impact_level",
            "total_queries_90d",
            "distinct_users_90d",
            "risk_level",
            "downstream_object_count",
            F.expr(format_number_sql("avg_execution_time_ms")),
            "days_since_last_use",
        )
        return F.when(is_labelled(), text)


@dataclass(frozen=True)
class ModelWriter:
    """Generates rationales with a language model. Rows with no valid reply get null."""

    model: LanguageModel
    calls_model: ClassVar[bool] = True

    def rationale(self) -> Column:
        return self.model.as_udf(read_prose)(rationale_prompt())


TEMPLATE_WRITER = TemplateWriter()
