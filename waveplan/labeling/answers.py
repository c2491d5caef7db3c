"""Cache answers across runs so each prompt is billed only once, and estimate the cost of the remaining calls."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.scoring import earliest_wave
from waveplan.labeling.model_calls import (
    LanguageModel,
    check_response_rate,
    repartition_for_calls,
)
from waveplan.labeling.prompts import LABEL_KINDS, classifier_prompt, rationale_prompt
from waveplan.labeling.replies import valid_replies
from waveplan.operators.metrics import MODEL_KEY_COLUMNS
from waveplan.operators.skew import find_hot_keys, salted_join
from waveplan.session import write_and_reread
from waveplan.sources.store import Store

ANSWERS_TABLE = "classifier_answers"
ANSWERS_SCHEMA = "prompt string, label string"
PROMPTS_PER_WRITE = 200_000


@dataclass(frozen=True)
class PriceRange:
    """Minimum and maximum price per call, in credits."""

    impact: tuple[float, float] = (0.001, 0.001)
    risk: tuple[float, float] = (0.001, 0.001)
    rationale: tuple[float, float] = (0.01, 0.05)


def label_with_cache(
    metrics_df: DataFrame,
    model: LanguageModel,
    store: Store,
    replies_df: DataFrame | None = None,
) -> DataFrame:
    """Return each model's name, type and labels. A label is null if no valid reply was ever received.

    Only distinct prompts with no answer in the cache or in ``replies_df`` are sent to the language model.
    """
    models_df = write_and_reread(
        metrics_df.select(*MODEL_KEY_COLUMNS, *map(classifier_prompt, LABEL_KINDS))
    )
    exploded_prompt = F.explode(
        F.array(*(f"{kind}_prompt" for kind in LABEL_KINDS))
    ).alias("prompt")
    prompt_counts_df = models_df.select(exploded_prompt).groupBy("prompt").count()
    if replies_df is not None:
        latest_label = F.max(F.struct("requested_at", "reply_id", "label"))[
            "label"
        ].alias("label")
        recorded_labels_df = (
            valid_replies(replies_df).groupBy("prompt").agg(latest_label)
        )
        store.append(
            ANSWERS_TABLE,
            recorded_labels_df.join(
                _find_uncached_prompts(prompt_counts_df, store), "prompt", "left_semi"
            ),
        )
    _classify_and_cache(
        write_and_reread(_find_uncached_prompts(prompt_counts_df, store)), model, store
    )

    answers_df = store.read(ANSWERS_TABLE, ANSWERS_SCHEMA)
    hot_keys = find_hot_keys(prompt_counts_df, "prompt", "count")
    for kind in LABEL_KINDS:
        keyed_df = models_df.withColumnRenamed(f"{kind}_prompt", "prompt")
        models_df = salted_join(
            keyed_df,
            answers_df.toDF("prompt", f"{kind}_level"),
            "prompt",
            hot_keys,
            "left",
        ).drop("prompt")
    return models_df


def estimate_credits(
    scoring_df: DataFrame, replies_df: DataFrame, prices: PriceRange
) -> DataFrame:
    """Return the model count, distinct unanswered prompt count and cost range per wave and call kind.

    A prompt shared by several waves is charged to the earliest one.
    """
    prompts = {kind: classifier_prompt(kind) for kind in LABEL_KINDS} | {
        "rationale": rationale_prompt()
    }
    call_structs = (
        F.struct(F.lit(kind).alias("call_kind"), prompt.alias("prompt"))
        for kind, prompt in prompts.items()
    )
    requests_df = scoring_df.select("migration_wave", F.inline(F.array(*call_structs)))
    requests_df = write_and_reread(
        requests_df.groupBy("migration_wave", "call_kind", "prompt").agg(
            F.count("*").alias("models")
        )
    )
    answered_df = valid_replies(replies_df).where(
        F.col("label_kind").isin(*LABEL_KINDS)
    )
    pending_df = (
        requests_df.groupBy("call_kind", "prompt")
        .agg(
            earliest_wave("migration_wave").alias("migration_wave"),
            F.lit(1).alias("calls"),
        )
        .join(
            answered_df.selectExpr("label_kind AS call_kind", "prompt").distinct(),
            ["call_kind", "prompt"],
            "left_anti",
        )
    )
    totals = requests_df.unionByName(pending_df, allowMissingColumns=True).groupBy(
        "migration_wave", "call_kind"
    )
    totals = totals.agg(
        F.sum("models").alias("models"), F.count("calls").alias("calls")
    )
    price_entries = (
        F.lit(entry)
        for kind in prompts
        for entry in (kind, list(map(float, getattr(prices, kind))))
    )
    price_range = F.create_map(*price_entries)[F.col("call_kind")]
    return totals.withColumns(
        {
            "min_credits": F.col("calls") * price_range[0],
            "max_credits": F.col("calls") * price_range[1],
        }
    )


def _find_uncached_prompts(prompts_df: DataFrame, store: Store) -> DataFrame:
    if store.exists(ANSWERS_TABLE):
        prompts_df = prompts_df.join(
            store.read(ANSWERS_TABLE, ANSWERS_SCHEMA), "prompt", "left_anti"
        )
    return prompts_df.select("prompt")


def _classify_and_cache(
    prompts_df: DataFrame, model: LanguageModel, store: Store
) -> None:
    """Classify prompts and cache the answers in batches, so that a failure loses few paid calls."""
    sent_count, answered_count = prompts_df.count(), 0
    num_batches = max(1, math.ceil(sent_count / PROMPTS_PER_WRITE))
    for batch_index in range(num_batches):
        batch_df = repartition_for_calls(
            prompts_df.where(
                F.pmod(F.xxhash64("prompt"), F.lit(num_batches)) == batch_index
            )
        )
        labeled_df = batch_df.withColumn("label", model.as_classifier()("prompt"))
        answered_count += store.append(
            ANSWERS_TABLE, labeled_df.where(F.isnotnull("label"))
        ).count()
    # On a rerun, the only uncached prompts may be those that the model always refuses.
    check_response_rate(
        "labels",
        sent_count,
        answered_count,
        tolerate_none=not answered_count and bool(store.filled_parts(ANSWERS_TABLE)),
    )
