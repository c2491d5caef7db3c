"""Tests for source mixing: the knapsack solver against brute force, and targets against iterative reallocation."""

from collections import Counter
from itertools import cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import edge_case_documents, generate_text, write_source
from waveplan.llm import jobs, mixing


def total_tokens(lengths, counts):
    return sum(length * count for length, count in zip(lengths, counts))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 4), max_size=4), st.floats(0, 1)
)
def test_selects_nearest_sum_for_small_budgets(histogram, budget_fraction):
    lengths = sorted(histogram)
    counts = [histogram[length] for length in lengths]
    budget = int(budget_fraction * total_tokens(lengths, counts))
    sums = {
        total_tokens(lengths, choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    chosen = mixing.choose_counts(lengths, counts, budget)
    assert all(0 <= used <= count for used, count in zip(chosen, counts))
    assert total_tokens(lengths, chosen) == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_backtracks_on_proportional_allocation_to_meet_budget():
    assert mixing.choose_counts([7_000, 20_000], [1, 3], 60_000) == [0, 3]


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(5_000, 40_000), st.integers(1, 20), min_size=1, max_size=3
    ),
    st.floats(0, 1),
)
def test_selects_nearest_sum_for_long_documents(histogram, budget_fraction):
    lengths = sorted(histogram)
    counts = [histogram[length] for length in lengths]
    budget = int(budget_fraction * total_tokens(lengths, counts))
    sums = {
        total_tokens(lengths, choice)
        for choice in product(*(range(count + 1) for count in counts))
    }
    chosen = mixing.choose_counts(lengths, counts, budget)
    assert all(0 <= used <= count for used, count in zip(chosen, counts))
    assert total_tokens(lengths, chosen) == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_selects_nearest_sum_for_large_budget_without_exact_solution():
    assert mixing.choose_counts([7, 20_000], [3, 10**8], 10**12 - 5) == [0, 5 * 10**7]


def test_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = list(range(7, 5_000, 3))
    counts = [10**10 // length for length in lengths]
    budget = total_tokens(lengths, counts) * 3 // 7
    chosen = mixing.choose_counts(lengths, counts, budget)
    assert total_tokens(lengths, chosen) == budget
    assert all(
        used / count == pytest.approx(3 / 7, rel=1e-3)
        for used, count in zip(chosen, counts)
    )


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in allocations if allocations[name] > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining_budget -= targets[name]
            del weights[name]


def test_standard_mix_meets_targets_and_is_deterministic_with_edge_case_rows(
    spark, tmp_path
):
    sources = ["web", "web", "web", "Z", "é", "", "📈", "\uffff", None]
    docs = [
        (n, generate_text(n, 9 if n % 2 else 1 + n % 300), None, sources[n % 9])
        for n in range(1_800)
    ]
    docs += [
        *edge_case_documents(),
        (-7, "", None, "blank"),
        (-8, "one lone text", None, "tiny"),
    ]
    rows = jobs.source_mix(
        spark, write_source(tmp_path / "a", documents=docs)
    ).collect()
    rerun = jobs.source_mix(
        spark, write_source(tmp_path / "b", documents=docs[::-1])
    ).collect()
    assert Counter(rows) == Counter(rerun)

    token_counts = [
        (doc_id, len((text or "").split()))
        for doc_id, text, *_ in docs
        if doc_id is not None
    ]
    assert sorted(row[:2] for row in rows) == sorted(token_counts)
    sizes, sampled_tokens = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.copies in (0, 1, 2) and row.taken == row.copies * row.size
    assert all(
        abs(sampled_tokens[name] - target) <= 0.5 for name, target in targets.items()
    )


def test_supports_named_weights_and_precomputed_token_counts(spark):
    docs = spark.range(400).selectExpr(
        "id AS doc_id", "array('a', 'b', 'c', NULL)[id % 4] AS source", "10 AS tokens"
    )
    mixed = mixing.mix_sources(
        docs, mixing.named_weights({"a": 3, "b": 1}), epochs=0.25, size="tokens"
    )
    assert dict(mixed.groupBy("source").sum("taken").collect()) == {
        "a": 750,
        "b": 250,
        "c": 0,
        None: 0,
    }
