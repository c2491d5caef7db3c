"""Stub language models for dry runs, with no network access or API cost.

They receive the real prompts and reply in the real format, so the rest of the pipeline is exercised.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

from pyspark import cloudpickle

from waveplan.labeling.classifiers import LABEL_THRESHOLDS
from waveplan.labeling.model_calls import LanguageModel
from waveplan.labeling.prompts import METRIC_SEPARATOR, PROMPT_METRICS
from waveplan.labeling.rationales import WAVE_REASONS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KIND_BY_LAST_CAPTION = {
    metrics[-1].caption: kind for kind, metrics in PROMPT_METRICS.items()
}
_COLUMN_BY_CAPTION = {
    m.caption: m.column for metrics in PROMPT_METRICS.values() for m in metrics
}


def classify(prompts: Sequence[str], labels: Sequence[str]) -> list[str]:
    """Reply to classifier prompts by applying the label thresholds to the metrics in each prompt."""
    replies = []
    for prompt in prompts:
        fields = [part.rpartition(": ") for part in prompt.split(METRIC_SEPARATOR)]
        metrics = {
            _COLUMN_BY_CAPTION.get(caption): value for caption, _, value in fields
        }
        matching_labels = (
            label
            for label, thresholds in LABEL_THRESHOLDS[
                _KIND_BY_LAST_CAPTION[fields[-1][0]]
            ].items()
            if label in labels
            and any(
                float(metrics[column]) > threshold
                for column, threshold in thresholds.items()
            )
        )
        replies.append(json.dumps({"labels": [next(matching_labels, labels[-1])]}))
    return replies


def complete(prompts: Sequence[str]) -> list[str]:
    """Reply to rationale prompts with a template filled in from each prompt's fields."""
    replies = []
    for prompt in prompts:
        fields = dict(
            line.split(": ", 1) for line in prompt.split("\n") if ": " in line
        )
        replies.append(
            f"This model {WAVE_REASONS[fields['Planned for']]}. Expect {fields['Impact label']} impact "
            f"(queries: {fields['Queries in the window']}, users: {fields['People who use it']}) "
            f"and {fields['Risk label']} risk (dependents: {fields['Objects built on it']})."
        )
    return replies


DRY_RUN_CLASSIFIER = LanguageModel(lambda: classify, batch_size=1024)
DRY_RUN_WRITER = LanguageModel(lambda: complete, batch_size=1024)
