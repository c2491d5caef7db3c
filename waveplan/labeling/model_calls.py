"""Call a user-supplied language model from Spark tasks."""

from __future__ import annotations

import json
import logging
import sys
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.session import get_target_parallelism
from waveplan.settings import LABELS

log = logging.getLogger(__name__)

ModelFunction = Callable[..., Sequence[str | None]]
ReplyParser = Callable[[str], str | None]

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ModelOutageError(RuntimeError):
    """Raised when a language model returns no valid replies. The stored result is left unchanged."""


@dataclass(frozen=True)
class LanguageModel:
    """A language model with its batching, retry and concurrency settings.

    Attributes:
        connect: Called once per task. Returns a function that maps prompts to one reply each. For a
            classifier, that function also takes the candidate labels.
        batch_size: Maximum number of prompts per call.
        attempts: Maximum number of attempts per prompt when calls fail or replies are invalid.
        pause_seconds: Initial backoff after a failed call. Doubles with each further attempt.
        calls_per_task: Maximum number of concurrent calls per task.
    """

    connect: Callable[[], ModelFunction]
    batch_size: int = 64
    attempts: int = 3
    pause_seconds: float = 1.0
    calls_per_task: int = 1

    def __post_init__(self) -> None:
        if min(self.batch_size, self.attempts, self.calls_per_task) < 1:
            raise ValueError(
                "batch_size, attempts and calls_per_task must be at least 1"
            )

    def as_classifier(self) -> Callable[[Column], Column]:
        """Return a UDF that classifies each prompt as one of `LABELS`."""
        return self.as_udf(read_label, LABELS)

    def as_udf(
        self, parse_reply: ReplyParser, *model_args: object
    ) -> Callable[[Column], Column]:
        """Return a UDF that sends prompts to the model and parses the replies with ``parse_reply``.

        The model is called with a batch of prompts followed by ``model_args``. The UDF returns null for null
        prompts, which are not sent, and for prompts with no valid reply. It is marked nondeterministic so that
        Catalyst never evaluates it twice for a row within a query.
        """

        def predict_batches(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            client = self.connect()

            def call_model(prompts: Sequence[str]) -> Sequence[str | None]:
                return client(prompts, *model_args)

            with ThreadPoolExecutor(self.calls_per_task) as pool:
                for prompts in arrow_batches:
                    prompt_batches = batched(
                        prompts.drop_null().unique().to_pylist(), self.batch_size
                    )
                    results = {}
                    for batch_results in pool.map(
                        lambda batch: self.ask(call_model, batch, parse_reply),
                        prompt_batches,
                    ):
                        results.update(batch_results)
                    yield pa.array(map(results.get, prompts.to_pylist()), pa.string())

        return F.arrow_udf(predict_batches, "string").asNondeterministic()

    def ask(
        self, model: ModelFunction, prompts: Sequence[str], parse_reply: ReplyParser
    ) -> dict[str, str]:
        """Send one batch of prompts with retries and return the valid parsed replies, keyed by prompt.

        A failed batch is bisected so that one rejected prompt does not fail the rest of the batch.
        Until a call has succeeded, two single-prompt failures abort the attempt, since the model is probably
        down. Those prompts are sent last in the next attempt.
        """
        results: dict[str, str] = {}
        failure_counts, any_succeeded = Counter(), False
        for attempt in range(self.attempts):
            pending = sorted(
                (prompt for prompt in prompts if prompt not in results),
                key=failure_counts.__getitem__,
            )
            if not pending:
                break
            if failure_counts:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            batches = [pending]
            max_failures = failure_counts.total() + 2
            while batches and (any_succeeded or failure_counts.total() < max_failures):
                batch = batches.pop()
                try:
                    replies, any_succeeded = (
                        dict(zip(batch, model(batch), strict=True)),
                        True,
                    )
                except Exception as error:
                    log.warning(
                        "A model call with %d prompts failed: %r", len(batch), error
                    )
                    if midpoint := len(batch) // 2:
                        batches += [batch[midpoint:], batch[:midpoint]]
                    else:
                        failure_counts.update(batch)
                    continue
                for prompt, reply in replies.items():
                    if (
                        isinstance(reply, str)
                        and (parsed := parse_reply(reply)) is not None
                    ):
                        results[prompt] = parsed
        return results


def check_response_rate(
    purpose: str, num_sent: int, num_answered: int, tolerate_none: bool = False
) -> None:
    """Log the unanswered prompt count. Raise `ModelOutageError` if none was answered, unless ``tolerate_none``."""
    if num_sent and not num_answered and not tolerate_none:
        raise ModelOutageError(
            f"The language model answered none of the {num_sent} prompts for {purpose}"
        )
    if num_answered < num_sent:
        log.warning(
            "%d of %d prompts for %s got no usable answer",
            num_sent - num_answered,
            num_sent,
            purpose,
        )


def repartition_for_calls(df: DataFrame) -> DataFrame:
    """Repartition across all cores. Spark sizes partitions by bytes, which could give one task days of calls."""
    return df.repartition(get_target_parallelism(df.sparkSession))


def read_label(reply: str) -> str | None:
    """The label in a reply such as ``{"labels": ["LOW"]}``, if it is a known one."""
    try:
        parsed = json.loads(reply)
    except (ValueError, RecursionError):
        return None
    match parsed:
        case {"labels": [str(label), *_]} if label in LABELS:
            return label
    return None


def read_prose(reply: str) -> str | None:
    """Return the reply stripped of surrounding whitespace, or None if it is blank."""
    return reply.strip() or None
