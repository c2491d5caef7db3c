"""Tests for quality filtering: metrics against brute force, and the statistical guarantee against exact arithmetic."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import make_df, edge_case_documents, generate_text, write_source
from waveplan.llm import jobs, quality
from waveplan.llm.corpus import WORD_PATTERN


def reference_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "a b c ",
                "a a a a ",
                "\n",
                "\r\n",
                "\x0b",
                "é📈#",
                "\xa0",
                "\x1c",
                "|",
                "A ",
            ]
        )
    )
)
def test_counts_match_brute_force(fragments):
    text = "".join(fragments * 2)
    assert quality.count_flaws(text.encode())[:5] == reference_counts(text)


@pytest.mark.parametrize(
    ("events", "trials"),
    [(0, 0), (0, 80), (3, 200), (30, 200), (200, 200), (120, 3_000)],
)
def test_binomial_cdf_matches_exact_arithmetic(events, trials):
    p = Fraction(1, 20)
    expected = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(events + 1)
    )
    assert quality.binomial_cdf(events, trials, 0.05) == pytest.approx(
        float(expected), rel=1e-9
    )


def text_with_symbols(seed, count):
    return generate_text(seed, 40) + "#" * count


def test_relaxes_threshold_for_stratum_whose_good_documents_score_poorly(spark):
    """Symbols indicate low quality in the large text stratum but are normal in the code stratum."""
    groups = [
        ("text", 1, 0, 9_000),
        ("text", 0, 30, 300),
        ("code", 1, 35, 200),
        ("code", 0, 900, 20),
    ]
    groups += [("rare", 1, 35, 5), ("rare", 0, 900, 5)]
    cases = [
        (stratum, label, symbols)
        for stratum, label, symbols, count in groups
        for _ in range(count)
    ]
    docs = make_df(
        spark,
        [
            (n, text_with_symbols(n % 50, symbols), stratum)
            for n, (stratum, _, symbols) in enumerate(cases)
        ],
    )
    labels = make_df(
        spark, [(n, label) for n, (_, label, _) in enumerate(cases)], "labels"
    )

    metrics = quality.compute_quality_metrics(docs).cache()
    thresholds = quality.choose_thresholds(metrics, labels)
    strata = {row.stratum.value: row for row in thresholds.strata.collect()}
    assert (
        strata.keys() == {"text", "code"}
        and strata["text"].slack == 0 < strata["code"].slack < 1
    )
    assert (
        all(row.p_value <= 0.05 / 3 for row in strata.values())
        and thresholds.pool_slack == 1
    )

    outcomes = {
        (*cases[row.doc_id][:2], row.kept)
        for row in quality.apply_thresholds(metrics, thresholds).collect()
    }
    assert outcomes == {
        (stratum, label, bool(label) or stratum == "rare")
        for stratum, label, _ in cases
    }
    metrics.unpersist()


def test_falls_back_to_base_rules_with_edge_case_rows_and_too_few_labels(
    spark, tmp_path
):
    boundary_text = " ".join(
        [generate_text(1, 15), "x", generate_text(1, 15), generate_text(2, 69)]
    )
    texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        boundary_text,
        boundary_text.rpartition(" ")[0],
        text_with_symbols(1, 500),
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    labels = [(4, 0), (1, 1), (1, 1), (2, None), (None, 1), (-1, 1), (99, 0)]
    actual = jobs.document_quality(
        spark, write_source(tmp_path, documents=rows, labels=labels)
    ).collect()
    failing_ids = {0, 3, -1, -2, -3}
    expected = [
        (n, *reference_counts(text or ""), n in failing_ids, n not in failing_ids)
        for n, text, *_ in rows
    ]
    assert Counter(row[:8] for row in actual) == Counter(expected)
