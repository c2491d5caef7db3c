"""Quality filtering with cutoffs calibrated to bound the false rejection rate on good documents.

This is the "learn then test" procedure of Angelopoulos et al. (2021).

1. Candidate cutoffs for the useful rules are fitted on the bad documents and a quarter of the good ones.
2. A *slack* parameter from 0 to 1 relaxes all cutoffs together, until at 1 nothing is rejected.
3. The remaining good documents are the holdout set. For each stratum, slacks are tested from lenient to strict with
   an exact binomial test, and the last to pass is selected. Fixed-sequence testing needs no multiple-testing
   correction, and a Bonferroni correction is applied across strata.

All labels are used. Only fixed-size histograms are collected to the driver.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.llm.corpus import draw
from waveplan.llm.per_text import map_texts, window_hashes, word_hashes
from waveplan.operators.skew import lookup_join
from waveplan.session import write_and_reread

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_capitals",
    "n_digits",
    "n_punctuation",
)
# Each rule is a SQL expression over the count columns that scores a quality issue from 0 to 1.
RULES = {
    "symbols": "n_symbols / (n_symbols + n_words)",
    "long_words": "word_chars / (word_chars + 10 * n_words)",
    "short_words": "n_words / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_passages": "n_repeat_words / n_words",
    "echoed_words": "n_echo_words / n_words",
    "capitals": "n_capitals / word_chars",
    "digits": "n_digits / word_chars",
    "punctuation": "n_punctuation / word_chars",
}
CUTOFF_GRID_SIZE = 1_000
SLACKS = (*(0.8**step for step in range(1, 25)), 0.0)
PROPOSAL_FRACTION = 0.25
# When fitting a cutoff, rejecting 1% of the good documents costs as much as missing this percentage of the bad ones.
FALSE_REJECTION_WEIGHT = 20

_COUNTED_BYTES = [
    list(chars.encode())
    for chars in (SYMBOLS, string.ascii_uppercase, string.digits, string.punctuation)
]
_NOT_WORD_CHARACTERS = [*string.whitespace.encode(), *range(0x80, 0xC0)]
_BYTE_CLASS_MASKS = np.array(
    [
        np.isin(np.arange(256), codes)
        for codes in (_NOT_WORD_CHARACTERS, *_COUNTED_BYTES)
    ],
    np.int64,
)


@dataclass(frozen=True)
class Thresholds:
    """The fitted cutoff of each selected rule, and the slacks validated on the holdout set.

    ``strata`` has a row for each stratum with enough labels to be tested separately: ``stratum`` (a struct, so that
    null is a valid key), ``slack``, and that slack's ``holdout`` size, false rejection count (``lost``) and
    ``p_value``. The remaining strata are pooled for testing, and the guarantee holds for the pool as a whole.
    A slack of 1 rejects nothing.
    """

    rules: Mapping[str, str]
    cutoffs: Mapping[str, float]
    strata: DataFrame
    pool_slack: float


def filter_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate quality thresholds on the labels and apply them to every row, including rows with a null ID.

    Returns ``doc_id``, the `COUNT_COLUMNS`, ``base_failed``, ``kept`` and ``failed_rule``.

    ``labels`` has ``doc_id`` and ``quality``: 1 is good, 0 is bad, and other values are ignored. With probability
    ``confidence``, in all strata simultaneously, the learned rules reject at most ``max_false_rejection`` of the good
    documents that pass the base rules, provided that those were sampled at random for labelling. Where there are too
    few labels for this guarantee, only the base rules apply. Null is treated as a regular stratum, and a value equal
    to a cutoff passes. A null or empty text gets 0 for every count and fails the base rules.
    """
    metrics = write_and_reread(compute_quality_metrics(docs, stratum))
    return apply_thresholds(
        metrics, choose_thresholds(metrics, labels, max_false_rejection, confidence)
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the `COUNT_COLUMNS` and ``base_failed`` (too short or too repetitive) per row."""
    counts = map_texts(
        "text", lambda: count_flaws, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    with_counts = docs.select(
        "doc_id",
        F.struct(F.col(stratum).alias("value")).alias("stratum"),
        counts.alias("counts"),
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return with_counts.select("doc_id", "stratum", "counts.*").withColumn(
        "base_failed", F.expr(base_failed)
    )


def choose_thresholds(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Mapping[str, str] = RULES,
) -> Thresholds:
    """Fit cutoffs and validate them on the holdout set.

    A duplicated document counts once, and is treated as good if any of its labels is good.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError("max_false_rejection and confidence lie between 0 and 1")
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    labelled = write_and_reread(
        metrics.where("NOT base_failed").join(doc_labels, "doc_id").distinct()
    )
    in_holdout = F.col("good") & (draw("quality holdout") >= PROPOSAL_FRACTION)
    cutoffs = _propose_cutoffs(labelled.where(~in_holdout), rules)

    holdout = labelled.where(in_holdout).select(
        "stratum", _worst_rule(rules, cutoffs)["excess"].alias("excess")
    )
    rejections = F.array(*(F.count_if(F.col("excess") > slack) for slack in SLACKS))
    counts = write_and_reread(
        holdout.groupBy("stratum").agg(
            F.count("*").alias("holdout"), rejections.alias("lost")
        )
    )

    # Minimum holdout size for a stratum with no false rejections to pass, assuming every stratum is tested.
    min_holdout_size = math.log((1 - confidence) / (counts.count() + 1)) / math.log1p(
        -max_false_rejection
    )
    has_enough_labels = F.col("holdout") >= min_holdout_size
    alpha = (1 - confidence) / (counts.where(has_enough_labels).count() + 1)
    pooled = counts.withColumn("stratum", F.when(has_enough_labels, F.col("stratum")))
    validated = write_and_reread(_strictest_slacks(pooled, max_false_rejection, alpha))
    pool_row = validated.where(F.isnull("stratum")).first()
    return Thresholds(
        rules,
        cutoffs,
        validated.where(F.isnotnull("stratum")),
        pool_row.slack if pool_row else 1.0,
    )


def apply_thresholds(metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Apply the thresholds to the output of `compute_quality_metrics`.

    ``failed_rule`` is ``base``, the rule with the largest excess over its cutoff, or null if the row passes.
    """
    sizes = metrics.groupBy("stratum").agg(F.count("*").alias("documents"))
    slacks = sizes.join(thresholds.strata.select("stratum", "slack"), "stratum", "left")
    joined = lookup_join(
        metrics, slacks.fillna({"slack": thresholds.pool_slack}), "stratum", "documents"
    )
    worst = _worst_rule(thresholds.rules, thresholds.cutoffs)
    joined = joined.withColumn("worst", F.when(~F.col("base_failed"), worst))
    failed_rule = F.when(F.col("base_failed"), "base").when(
        F.col("worst.excess") > F.col("slack"), F.col("worst.rule")
    )
    return joined.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        failed_rule.isNull().alias("kept"),
        failed_rule.alias("failed_rule"),
    )


def count_flaws(text: bytes) -> tuple[int, ...]:
    """Compute the `COUNT_COLUMNS` for one text. Words are split on ASCII whitespace, and blank lines are ignored."""
    hashes = word_hashes(text.split())
    lines = [line for line in text.split(b"\n") if line.strip()]
    non_word_bytes, symbols, *class_counts = (
        _BYTE_CLASS_MASKS @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ).tolist()
    _, window_ids, window_counts = np.unique(
        window_hashes(hashes, REPEAT_WINDOW), return_inverse=True, return_counts=True
    )
    starts = np.flatnonzero(window_counts[window_ids] > 1)
    repeat_words = int(
        np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW).sum()
    )
    adjacent_dups = int(np.count_nonzero(hashes[1:] == hashes[:-1]))
    dup_lines = len(lines) - len(set(lines))
    return (
        len(hashes),
        len(text) - non_word_bytes,
        symbols,
        dup_lines,
        repeat_words,
        len(lines),
        adjacent_dups,
        *class_counts,
    )


def binomial_cdf(k: int, n: int, p: float) -> float:
    """Return the exact P(X <= k) for X ~ Binomial(n, p), summing from the largest term until the rest are negligible."""
    if k < 0 or k >= n:
        return float(k >= 0)
    if k > n * p:
        return 1 - binomial_cdf(n - k - 1, n, 1 - p)
    log_comb = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    term = math.exp(log_comb + k * math.log(p) + (n - k) * math.log1p(-p))
    total = 0.0
    while total + term > total:
        total += term
        term *= k * (1 - p) / ((n - k + 1) * p)
        k -= 1
    return total


def _propose_cutoffs(labelled: DataFrame, rules: Mapping[str, str]) -> dict[str, float]:
    """Select rules greedily, each time adding the one with the highest gain on the documents not yet rejected.

    If several cutoffs tie for the highest gain, the median is used to leave a margin on both sides.
    """
    cutoffs, totals = {}, None
    bins = F.array(
        *(F.ceil(_rule_score(rule) * CUTOFF_GRID_SIZE) for rule in rules.values())
    )
    while len(cutoffs) < len(rules):
        passing = labelled.where(_worst_rule(rules, cutoffs)["excess"] <= 0).select(
            "good", F.posexplode(bins)
        )
        histogram = np.zeros((len(rules), 2, CUTOFF_GRID_SIZE + 1))
        for good, rule_index, bin_index, count in (
            passing.groupBy("good", "pos", "col").count().collect()
        ):
            histogram[rule_index, int(good), bin_index] = count
        remaining = histogram.sum(axis=2, keepdims=True)
        totals = np.maximum(remaining, 1) if totals is None else totals
        rejected = (remaining - histogram.cumsum(axis=2)) / totals
        gains = {
            name: bad - FALSE_REJECTION_WEIGHT * good
            for name, (bad, good) in zip(rules, rejected)
            if name not in cutoffs
        }
        name, gain = max(gains.items(), key=lambda entry: entry[1].max())
        if gain.max() <= 0:
            break
        best_bins = np.flatnonzero(gain == gain.max())
        cutoffs[name] = int(best_bins[len(best_bins) // 2]) / CUTOFF_GRID_SIZE
    return cutoffs


def _strictest_slacks(
    counts: DataFrame, max_false_rejection: float, alpha: float
) -> DataFrame:
    """Return the smallest slack that passes the binomial test in each stratum.

    False rejections never decrease along the sequence, so all earlier slacks pass too.
    """

    @F.pandas_udf("double")
    def p_value(rejections: pd.Series, holdout_sizes: pd.Series) -> pd.Series:
        return pd.Series(
            [
                binomial_cdf(*test, max_false_rejection)
                for test in zip(rejections, holdout_sizes)
            ],
            dtype=float,
        )

    tests = (
        counts.select(
            "stratum",
            "holdout",
            F.inline(F.arrays_zip(F.lit(list(SLACKS)), "lost")).alias("slack", "lost"),
        )
        .groupBy("stratum", "slack")
        .agg(F.sum("holdout").alias("holdout"), F.sum("lost").alias("lost"))
        .withColumn("p_value", p_value("lost", "holdout"))
    )
    passed = F.when(
        F.col("p_value") <= alpha, F.struct("slack", "holdout", "lost", "p_value")
    )
    return (
        tests.groupBy("stratum")
        .agg(F.min(passed).alias("test"))
        .select("stratum", "test.*")
        .fillna({"slack": 1.0})
    )


def _worst_rule(rules: Mapping[str, str], cutoffs: Mapping[str, float]) -> Column:
    """Return a struct of the largest ``excess``, defined as (score - cutoff) / (1 - cutoff), and its ``rule``."""

    def make_entry(excess: Column, name: str) -> Column:
        return F.struct(excess.alias("excess"), F.lit(name).alias("rule"))

    entries = (
        make_entry((_rule_score(rules[name]) - cutoff) / (1 - cutoff), name)
        for name, cutoff in cutoffs.items()
    )
    return F.array_max(F.array(make_entry(F.lit(0.0), ""), *entries))


def _rule_score(rule: str) -> Column:
    return F.least(F.greatest(F.expr(rule).cast("double"), F.lit(0.0)), F.lit(1.0))
