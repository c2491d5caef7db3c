"""Language identification from averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2016): a text is represented by
the mean embedding of its character n-grams, and a linear softmax layer maps that mean to probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.corpus import collect_examples
from waveplan.llm.per_text import HASH_MULTIPLIER, map_texts

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
EMBEDDING_DIM = 16
CHARACTERS_AT_ONCE = 16_384
CALIBRATION_STRIDE = 5
STEPS_PER_EXAMPLE = 8
MIN_STEPS = 10_000
EMBEDDING_RATE, OUTPUT_RATE = 2.0, 0.02


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model.

    A text is rejected if its top probability is below ``threshold``, or if most of its letters are not in
    ``alphabet``, the set of letters seen in training.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray | None
    output: np.ndarray
    threshold: float = 0.0
    alphabet: frozenset[str] = frozenset()

    def logits(self, subword_chunks: Iterable[np.ndarray]) -> np.ndarray | None:
        """Return per-language logits for a text's chunks of hashed subwords, or None if there are no subwords."""
        embedding_sum, count = np.zeros(EMBEDDING_DIM), 0
        for buckets in subword_chunks:
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count += len(buckets)
        return self.output @ (embedding_sum / count) if count else None

    def identify(self, text: bytes) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether the text is rejected."""
        logits = self.logits(hash_subwords(text))
        if logits is None or not self.languages:
            return UNDETERMINED, 0.0, True
        score = round(float(_softmax(logits).max()), 6)
        return (
            self.languages[logits.argmax()],
            score,
            score < self.threshold or self.is_unfamiliar(text),
        )

    def is_unfamiliar(self, text: bytes) -> bool:
        """Return whether most of the text's letters are out of vocabulary.

        Hash buckets cannot detect this, because unseen subwords collide with known ones.
        """
        if self.alphabet.issuperset(_distinct_letters(text)):
            return False
        counts = Counter(filter(str.isalpha, text.decode(errors="replace").lower()))
        return (
            2 * sum(counts[letter] for letter in counts.keys() - self.alphabet)
            > counts.total()
        )

    def verdict(self, spark: SparkSession, text: str = "text") -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``rejected``. Broadcasts the embeddings (a fixed 8 MB)."""
        broadcast_embeddings = spark.sparkContext.broadcast(self.embeddings)
        base_model = replace(self, embeddings=None)
        return map_texts(
            text,
            lambda: replace(base_model, embeddings=broadcast_embeddings.value).identify,
            "lang_pred string, score double, rejected boolean",
        )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row, including those with a null id.

    No shuffle is needed. Rejected texts still report their most likely language, and ties are broken alphabetically.
    A text that is null or has no letters is rejected as ``und`` with a score of 0, as is every text if the model
    had no training data.
    """
    return docs.select(
        "doc_id", model.verdict(docs.sparkSession).alias("verdict")
    ).select("doc_id", "verdict.*")


def train_identifier(
    docs: DataFrame,
    sample_size: int = 6_000,
    subwords_per_example: int = 1_024,
    min_confidence: float = 0.8,
    max_false_rejection: float = 0.01,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on the documents that have an id, a ``lang`` and at least one letter.

    At most ``sample_size`` documents are collected, each as at most ``subwords_per_example`` subwords sampled
    from its full text. One fifth is held out for calibration, which fits the softmax temperature and lowers the
    threshold from ``min_confidence`` until the expected fraction of correctly classified texts rejected by score
    is at most ``max_false_rejection``.

    That bound requires ``1 / max_false_rejection - 1`` correctly classified calibration examples: 99 by default, or
    about 500 labelled documents. With fewer, nothing is rejected by score. Texts written mostly in letters unseen in
    training are rejected regardless of sample size.
    """
    features = map_texts(
        "text",
        lambda: lambda text: (
            _sample_subwords(text, subwords_per_example),
            _distinct_letters(text),
        ),
        "buckets binary, letters string",
    )
    labels = docs.select("doc_id", F.col("lang").cast("string").alias("label"))
    rows = [
        row
        for row in collect_examples(docs, labels, features, sample_size, seed)
        if row.features.buckets
    ]
    languages = tuple(sorted({row.label for row in rows}))
    train_set = []
    calibration_set = []
    label_counts = dict.fromkeys(languages, 0)
    alphabet = set()
    for label, weight, (buckets, letters) in rows:
        label_counts[label] += 1
        split = (
            train_set if label_counts[label] % CALIBRATION_STRIDE else calibration_set
        )
        split.append((np.frombuffer(buckets, np.int32), languages.index(label), weight))
        if split is train_set:
            alphabet.update(letters)
    model = replace(
        _fit_sgd(languages, train_set, np.random.default_rng(seed)),
        alphabet=frozenset(alphabet),
    )
    return (
        _calibrate(model, calibration_set, min_confidence, max_false_rejection)
        if calibration_set
        else model
    )


def hash_subwords(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each lowercased word's character n-grams, including word boundaries, in chunks."""
    lowered = text.decode(errors="replace").lower()
    if not any(map(str.isalpha, lowered)):
        return
    padded = f" {lowered}{' ' * MAX_SUBWORD_LENGTH}"
    for start in range(0, len(lowered) + 1, CHARACTERS_AT_ONCE):
        codepoints = np.frombuffer(
            padded[start : start + CHARACTERS_AT_ONCE + MAX_SUBWORD_LENGTH].encode(
                "utf-32-le"
            ),
            "<u4",
        )
        # Include the range from U+0300 to cover combining accents and vowel signs, which isalpha rejects.
        in_word = np.strings.isalpha(codepoints.view("<U1")) | (
            (codepoints >= 0x300) & (codepoints < 0x2000)
        )
        symbols = np.where(in_word, codepoints, ord(" ")).astype(np.uint64)
        count = len(codepoints) - MAX_SUBWORD_LENGTH
        hashes = np.zeros(count, np.uint64)
        valid = in_word[:count]
        buckets = []
        for offset in range(MAX_SUBWORD_LENGTH):
            hashes = (hashes + symbols[offset : offset + count]) * HASH_MULTIPLIER
            if offset == 1:
                valid = valid | in_word[1 : 1 + count]
            elif offset > 1:
                valid = valid & in_word[offset - 1 : offset - 1 + count]
            buckets.append(hashes[valid] >> np.uint64(64 - BUCKET_BITS))
        yield np.concatenate(buckets).view(np.int64)


def _distinct_letters(text: bytes) -> str:
    """Return the sorted distinct letters of the lowercased text."""
    return "".join(
        sorted(filter(str.isalpha, set(text.decode(errors="replace").lower())))
    )


def _sample_subwords(text: bytes, limit: int) -> bytes:
    """Sample up to ``limit`` of the text's hashed subwords without replacement, in random order."""
    buckets = np.concatenate(
        [
            np.empty(0, np.int32),
            *(chunk.astype(np.int32) for chunk in hash_subwords(text)),
        ]
    )
    return (
        np.random.default_rng(len(text))
        .choice(buckets, min(limit, len(buckets)), replace=False)
        .tobytes()
    )


def _fit_sgd(
    languages: tuple[str, ...], examples: list[tuple], rng: np.random.Generator
) -> LanguageIdentifier:
    """Fit the model with SGD. Each step uses 8 to 256 subwords of one example, so it also learns short texts."""
    embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(0, 1, (len(languages), EMBEDDING_DIM)).astype(
        np.float32
    )
    num_steps = (
        max(MIN_STEPS, STEPS_PER_EXAMPLE * len(examples)) if len(languages) > 1 else 0
    )
    for step, (rand_example, rand_length, rand_start) in enumerate(
        rng.random((num_steps, 3)).tolist()
    ):
        buckets, label_idx, _ = examples[int(rand_example * len(examples))]
        num_subwords = min(len(buckets), int(8 * 32**rand_length))
        start = int(rand_start * (len(buckets) - num_subwords + 1))
        buckets, bucket_counts = np.unique(
            buckets[start : start + num_subwords], return_counts=True
        )
        frequencies = (bucket_counts / num_subwords).astype(np.float32)
        mean_embedding = frequencies @ embeddings[buckets]
        grad = _softmax(output_weights @ mean_embedding)
        grad[label_idx] -= 1
        grad *= 1 - step / num_steps
        embeddings[buckets] -= EMBEDDING_RATE * np.outer(
            frequencies, grad @ output_weights
        )
        output_weights -= OUTPUT_RATE * np.outer(grad, mean_embedding)
    return LanguageIdentifier(languages, embeddings, output_weights)


def _calibrate(
    model: LanguageIdentifier,
    examples: list[tuple],
    min_confidence: float,
    max_false_rejection: float,
) -> LanguageIdentifier:
    """Apply temperature scaling (Guo et al., 2017), then set the rejection threshold from a conformal bound."""
    bucket_arrays, labels, weights = zip(*examples)
    logits = np.array([model.logits([buckets]) for buckets in bucket_arrays])
    labels = np.array(labels)
    # Label smoothing prevents unbounded confidence when the calibration set has no errors.
    smoothing = 1 / (len(labels) + 2)
    targets = np.eye(len(model.languages))[labels] * (1 - smoothing) + smoothing / len(
        model.languages
    )

    def loss(inv_temperature: float) -> float:
        return -np.dot(
            weights,
            (targets * np.log(_softmax(logits * inv_temperature) + 1e-300)).sum(axis=1),
        )

    inv_temperature = min(np.geomspace(1 / 16, 16, 81), key=loss)
    correct_scores = np.sort(
        _softmax(logits * inv_temperature).max(axis=1)[logits.argmax(axis=1) == labels]
    )
    rank = int(max_false_rejection * (len(correct_scores) + 1))
    threshold = min(min_confidence, float(correct_scores[rank - 1])) if rank else 0.0
    return replace(model, output=model.output * inv_temperature, threshold=threshold)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
