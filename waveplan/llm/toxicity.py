"""Toxicity classification by compression distance, comparing compressed sizes under two zstandard dictionaries.

A text is split into windows, and each is compressed with one dictionary trained on non-toxic text and one
trained on toxic text. The *gain* of a window is the number of bytes that the toxic dictionary saves. A logistic
regression converts the number of windows that reach each gain threshold into a calibrated probability.

A window is one word, or `WINDOW_BYTES` of a longer token. Abuse is often a few words in a long text, and in a wider
window the spurious matches of neighbouring words outweigh the few bytes that they save. For the same reason, the
toxic dictionary is trained only on those windows of toxic texts that are rare in non-toxic texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from waveplan.llm.corpus import collect_examples
from waveplan.llm.per_text import map_texts

WINDOW_BYTES = 32
WINDOW_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]{1,%d}" % WINDOW_BYTES)
# zstandard does not search for matches in the last bytes of its input, and stores a block raw unless it shrinks.
PADDING = b"\x01" * 24
ORDINARY_BYTES, TOXIC_BYTES = 65_536, 16_384
GAIN_THRESHOLDS = np.arange(1, 7)
# Minimum toxic to non-toxic frequency ratio and log-likelihood ratio for a window to indicate toxicity.
MIN_RATIO, MIN_EVIDENCE = 4, 6
CALIBRATION_FOLDS = 4
RIDGE_PENALTY = 0.3
WINDOW_CACHE_SIZE = 2**18


@dataclass(frozen=True)
class CompressionDictionaries:
    """The trained non-toxic and toxic dictionaries, at most 80 KB in total."""

    ordinary: bytes
    toxic: bytes

    def profiler(self) -> Callable[[Sequence[bytes]], np.ndarray]:
        """Return a function that maps a text's windows to the feature vector used for calibration.

        The features are the count and the fraction of windows that reach each gain threshold. A final feature
        decreases with text length, because longer texts have more spurious matches.
        """
        compress_ordinary = _make_compressor(self.ordinary)
        compress_toxic = _make_compressor(self.toxic or self.ordinary)

        @lru_cache(WINDOW_CACHE_SIZE)
        def compute_gain(window: bytes) -> int:
            padded = b" " + window + b" " + PADDING
            return len(compress_ordinary(padded)) - len(compress_toxic(padded))

        def extract_features(windows: Sequence[bytes]) -> np.ndarray:
            gains = np.fromiter(map(compute_gain, windows), np.int8, len(windows))
            threshold_counts = (gains >= GAIN_THRESHOLDS[:, None]).sum(axis=1)
            scaled_fractions = np.sqrt(100 * threshold_counts / (len(gains) + 50))
            return np.concatenate(
                [
                    np.log1p(threshold_counts),
                    scaled_fractions,
                    [-math.log1p(len(gains) / 100)],
                ]
            )

        return extract_features


@dataclass(frozen=True)
class ToxicityModel:
    """The compression dictionaries and the logistic regression coefficients, intercept first."""

    dictionaries: CompressionDictionaries
    weights: np.ndarray

    def scorer(self) -> Callable[[bytes], float]:
        """Return a function that maps a text to the probability that it is toxic."""
        extract_features = self.dictionaries.profiler()

        def score(text: bytes) -> float:
            windows = extract_windows(text)
            return (
                float(
                    _sigmoid(
                        self.weights[0] + self.weights[1:] @ extract_features(windows)
                    )
                )
                if windows
                else 0.0
            )

        return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5) for every row, including null ids.

    A text that is null or has no words scores 0. No shuffle is required.
    """
    scored_df = docs.select(
        "doc_id", map_texts("text", model.scorer, "double").alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 4_000,
    windows_per_example: int = 2_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``labels``, which has ``doc_id`` and ``toxic``. Labels other than 0 and 1 are ignored.

    At most ``sample_size`` documents are collected, each as at most ``windows_per_example`` windows sampled from its
    whole text. Calibration uses out-of-fold features and weights the two classes to match the full label
    distribution. If there are no toxic examples, every text scores below 0.5.
    """
    labeled_df = labels.where(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    )
    labeled_df = labeled_df.join(docs.select("doc_id"), "doc_id", "left_semi")

    def sample_windows(text: bytes) -> bytes:
        shuffled = sorted(
            extract_windows(text),
            key=lambda window: xxhash.xxh3_64_intdigest(window, len(text)),
        )
        return b" ".join(shuffled[:windows_per_example])

    examples = collect_examples(
        docs,
        labeled_df,
        map_texts("text", lambda: sample_windows, "binary"),
        sample_size,
        seed,
    )
    features = np.zeros((len(examples), 2 * len(GAIN_THRESHOLDS) + 1))
    for fold in range(CALIBRATION_FOLDS):
        train_examples = [
            example
            for index, example in enumerate(examples)
            if index % CALIBRATION_FOLDS != fold
        ]
        extract_features = _train_dictionaries(train_examples).profiler()
        for index in range(fold, len(examples), CALIBRATION_FOLDS):
            features[index] = extract_features(bytes(examples[index].features).split())
    targets, sample_weights = (
        np.array([example[name] for example in examples], float)
        for name in ("label", "weight")
    )
    return ToxicityModel(
        _train_dictionaries(examples), _calibrate(features, targets, sample_weights)
    )


def extract_windows(text: bytes) -> list[bytes]:
    """Return the distinct windows of a text, lowercased and without ASCII punctuation."""
    return list(
        set(WINDOW_PATTERN.findall(text.decode(errors="replace").lower().encode()))
    )


def _train_dictionaries(examples: Sequence[Row]) -> CompressionDictionaries:
    ordinary_texts, toxic_texts = (
        [bytes(row.features) for row in examples if row.label == label]
        for label in (0, 1)
    )
    toxic_windows = _find_toxic_windows(toxic_texts, ordinary_texts)
    toxic_texts = [
        b" ".join(window for window in text.split() if window in toxic_windows)
        for text in toxic_texts
    ]
    return CompressionDictionaries(
        _train_dictionary(ordinary_texts, ORDINARY_BYTES),
        _train_dictionary(toxic_texts, TOXIC_BYTES),
    )


def _find_toxic_windows(
    toxic_texts: Sequence[bytes], ordinary_texts: Sequence[bytes]
) -> set[bytes]:
    toxic_counts, ordinary_counts = (
        Counter(chain.from_iterable(map(bytes.split, texts)))
        for texts in (toxic_texts, ordinary_texts)
    )
    toxic_prior = (toxic_counts.total() + 1) / (
        toxic_counts.total() + ordinary_counts.total() + 2
    )

    def is_overrepresented(toxic_count: int, ordinary_count: int) -> bool:
        if toxic_count * (1 - toxic_prior) < MIN_RATIO * ordinary_count * toxic_prior:
            return False
        counts_and_priors = (
            (toxic_count, toxic_prior),
            (ordinary_count, 1 - toxic_prior),
        )
        return (
            sum(
                n * math.log(n / (toxic_count + ordinary_count) / prior)
                for n, prior in counts_and_priors
                if n
            )
            > MIN_EVIDENCE
        )

    return {
        window
        for window, count in toxic_counts.items()
        if count > 1 and is_overrepresented(count, ordinary_counts[window])
    }


def _train_dictionary(texts: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to the raw texts if there is too little training data."""
    samples = [b" " + text + b" " for text in texts if text]
    try:
        return zstandard.train_dictionary(size, samples, k=64, d=6, level=5).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    """Return a compression function that uses the dictionary with a deep match search.

    A shallow search would miss non-toxic words in the larger dictionary, making them look toxic.
    """
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=17,
        hash_log=16,
        chain_log=16,
        search_log=6,
        min_match=4,
    )
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        dict_data=compression_dict, compression_params=parameters
    ).compress


def _calibrate(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a non-negative logistic regression by dropping features with negative coefficients one at a time."""
    design_matrix = np.column_stack([np.ones(len(targets)), features])
    coefs = np.zeros(design_matrix.shape[1])
    active_mask = np.ones(design_matrix.shape[1], bool)
    if not targets.any():
        coefs[0] = -math.log(len(targets) + 2)
        return coefs
    while True:
        coefs[:] = 0
        coefs[active_mask] = _fit_logistic_newton(
            design_matrix[:, active_mask],
            targets,
            sample_weights / sample_weights.mean(),
        )
        if coefs[1:].min() >= 0:
            return coefs
        active_mask[1 + coefs[1:].argmin()] = False


def _fit_logistic_newton(
    design_matrix: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    coefs = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        probs = _sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * sample_weights * probs * (1 - probs)
        ) @ design_matrix + RIDGE_PENALTY * np.eye(len(coefs))
        coefs -= np.linalg.solve(
            hessian,
            design_matrix.T @ (sample_weights * (probs - targets))
            + RIDGE_PENALTY * coefs,
        )
    return coefs


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
