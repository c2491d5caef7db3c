"""Language model prompts for classifying and explaining each table or view."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class PromptMetric(NamedTuple):
    """The caption, source column and number of decimal places of a metric in a prompt."""

    caption: str
    column: str
    places: int = 0


# Classifier prompt format. Recorded replies are reused only when the prompt matches exactly.
NAME_CAPTION = "Model: "
METRIC_SEPARATOR = " | "
PROMPT_METRICS = {
    "impact": (
        PromptMetric("Queries (90d)", "total_queries_90d"),
        PromptMetric("Users", "distinct_users_90d"),
        PromptMetric("Downstream deps", "downstream_object_count"),
    ),
    "risk": (
        PromptMetric("Downstream objects", "downstream_object_count"),
        PromptMetric("Avg exec time ms", "avg_execution_time_ms", places=2),
        PromptMetric("Error rate", "error_rate", places=4),
        PromptMetric("Days since last use", "days_since_last_use"),
    ),
}
LABEL_KINDS = tuple(PROMPT_METRICS)

RATIONALE_PROMPT = """\
A team is moving its tables and views to a new data platform, and has planned this one as follows.

Name: %s
Found in: %s.%s
Queries in the window: %s
People who use it: %s
Objects built on it: %s
Mean query time in ms: %s
Idle days: %s
Impact label: %s
Risk label: %s
Planned for: %s

Write a rationale of one or two sentences: why these labels and this wave fit, and what to watch."""


def format_number_sql(column: str, scale: int = 0) -> str:
    """Build SQL that formats a column as a fixed-point string with ``scale`` decimal places. Null becomes zero."""
    return f"CAST(CAST(coalesce({column}, 0) AS DECIMAL(38, {scale})) AS STRING)"


def classifier_prompt_sql(kind: str) -> str:
    """Build the impact or risk prompt from the metric columns, as SQL so it can be embedded in a view."""
    metric_exprs = (
        f"'{METRIC_SEPARATOR}{caption}: ', {format_number_sql(column, scale)}"
        for caption, column, scale in PROMPT_METRICS[kind]
    )
    return f"concat('{NAME_CAPTION}', model_name, {', '.join(metric_exprs)})"


def classifier_prompt(kind: str) -> Column:
    """Return the impact or risk prompt as a column named ``<kind>_prompt``."""
    return F.expr(classifier_prompt_sql(kind)).alias(f"{kind}_prompt")


def extract_metric_sql(prompt_sql: str, metric: PromptMetric) -> str:
    """Build SQL that extracts a metric's value from a prompt, or null if it is missing or not numeric.

    Uses the last occurrence of the caption, because the model name comes first and may contain arbitrary text.
    """
    caption_sql = f"'{METRIC_SEPARATOR}{metric.caption}: '"
    value_sql = f"substring_index(substring_index({prompt_sql}, {caption_sql}, -1), '{METRIC_SEPARATOR}', 1)"
    return f"if(contains({prompt_sql}, {caption_sql}), try_cast({value_sql} AS DECIMAL(38, 4)), NULL)"


def is_labelled() -> Column:
    """Return whether a scored model has both labels, which a rationale requires."""
    return F.isnotnull("impact_level") & F.isnotnull("risk_level")


def rationale_prompt() -> Column:
    """Return the rationale prompt for a scored model, or null if either label is null."""
    prompt = F.format_string(
        RATIONALE_PROMPT,
        "model_name",
        "database_name",
        "schema_name",
        "total_queries_90d",
        "distinct_users_90d",
        "downstream_object_count",
        F.expr(format_number_sql("avg_execution_time_ms", 2)),
        "days_since_last_use",
        "impact_level",
        "risk_level",
        "migration_wave",
    )
    return F.when(is_labelled(), prompt)
