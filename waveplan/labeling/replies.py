"""Parse, reuse and analyze the classifier replies recorded by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.strict_json import (
    STRING_MARKER,
    mark_strings,
    unmark_string,
    with_json_object,
)
from waveplan.labeling.prompts import LABEL_KINDS, classifier_prompt
from waveplan.operators.metrics import MODEL_KEY_COLUMNS, MODEL_NAME_COLUMNS
from waveplan.operators.skew import with_lag
from waveplan.settings import LABELS

# Fast path: ignoring whitespace, nearly every reply has this form and can skip JSON parsing.
_SIMPLE_REPLY_PATTERN = r"[ \t\r\n]*+".join(
    [r"\A", r"\{", '"labels"', ":", r"\[", r'"(\w++)"', r"\]", r"\}", r"\z"]
)


def with_labels(replies: DataFrame) -> DataFrame:
    """Add ``label`` (the first element of the reply's ``labels``, if it is a string) and ``is_valid``."""
    regex_label = F.nullif(
        F.regexp_extract("reply", _SIMPLE_REPLY_PATTERN, 1), F.lit("")
    )
    fallback_json = F.when(F.isnull("label"), mark_strings(F.col("reply")))
    parsed_df = with_json_object(
        replies.withColumn("label", regex_label),
        "answer",
        fallback_json,
        f"{STRING_MARKER}labels array<string>",
    )
    json_label = unmark_string(F.get(f"answer.{STRING_MARKER}labels", 0))
    labelled_df = parsed_df.withColumn("label", F.coalesce("label", json_label)).drop(
        "answer"
    )
    return labelled_df.withColumn(
        "is_valid", F.coalesce(F.col("label").isin(*LABELS), F.lit(False))
    )


def valid_replies(replies: DataFrame) -> DataFrame:
    """Return the replies that contain a known label, with ``reply`` replaced by the parsed ``label``."""
    return with_labels(replies).where("is_valid").drop("is_valid", "reply")


def cached_labels(metrics: DataFrame, replies: DataFrame) -> DataFrame:
    """Return both prompts for each model, left-joined to the latest valid reply to an identical prompt."""
    prompt_structs = [
        F.struct(
            F.lit(kind).alias("label_kind"), classifier_prompt(kind).alias("prompt")
        )
        for kind in LABEL_KINDS
    ]
    latest_df = (
        valid_replies(replies)
        .groupBy("prompt", "label_kind")
        .agg(F.max(F.struct("requested_at", "reply_id", "label")).alias("latest"))
    )
    prompts = metrics.select(*MODEL_KEY_COLUMNS, F.inline(F.array(*prompt_structs)))
    return prompts.join(latest_df, ["prompt", "label_kind"], "left").select(
        *prompts.columns,
        "latest.reply_id",
        "latest.label",
        F.isnull("latest").alias("needs_call"),
    )


def label_transitions(replies: DataFrame) -> DataFrame:
    """Count transitions between a model's consecutive valid labels, in total and with an unchanged prompt."""
    partition_cols = [*reversed(MODEL_NAME_COLUMNS), "label_kind"]
    history_df = valid_replies(
        replies.dropna(subset=[*partition_cols, "requested_at"])
    ).select(
        *partition_cols,
        "requested_at",
        "reply_id",
        F.struct("label", "prompt").alias("answer"),
    )
    lagged_df = with_lag(
        history_df, partition_cols, ["requested_at", "reply_id"], "answer"
    )
    return (
        lagged_df.where(F.isnotnull("previous"))
        .groupBy(
            "label_kind",
            F.col("previous.label").alias("old_label"),
            F.col("answer.label").alias("new_label"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_if(F.col("previous.prompt") == F.col("answer.prompt")).alias(
                "same_prompt"
            ),
        )
    )
