"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_df, edge_case_documents, generate_text, write_source
from waveplan.llm import jobs, near_duplicates
from waveplan.llm.near_duplicates import CirculantMinHash, SimilarityRule
from waveplan.operators import skew


def brute_force_groups(docs, width, percent):
    shingles = {}
    for doc_id, text, *_ in docs:
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - width + 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    shingles.pop(None, None)
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted([component[a], component[b]])
            if low != high:
                component = {
                    doc_id: low if root == high else root
                    for doc_id, root in component.items()
                }
    return [
        (n, len(shingles[n]), component[n], component[n] == n)
        for n, *_ in docs
        if n is not None
    ]


def make_near_duplicate_corpus():
    """Build variants above and below the threshold, a chain of overlapping texts, and texts sharing a long passage."""
    rng = random.Random(3)

    def mutate(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice(
                ["", "the", generate_text(rng.random(), 1)]
            )
        return " ".join(words)

    texts = [generate_text("family", 120)] + [
        mutate(generate_text("family", 120), n % 7) for n in range(150)
    ]
    texts += [mutate(generate_text("orphans", 90), 1 + n % 3) for n in range(60)]
    chain_words = generate_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        f"{generate_text('licence', 80)} {generate_text(n // 2, 4 + n % 40)}"
        for n in range(120)
    ]
    texts += [
        "Ab",
        "aB\t",
        "ab ab",
        "Éb",
        "éb",
        "a b c a b c a b c",
        "b c a b c a b c a b",
        "a\xa0b",
        "a b",
    ]
    unique_words = [f"w{n}" for n in range(24)]
    texts += [" ".join(unique_words[:22]), " ".join(unique_words[:19])] + [
        "same text"
    ] * 30
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_documents()]


def test_groups_match_brute_force(spark, tmp_path):
    docs = make_near_duplicate_corpus()
    result = jobs.near_duplicate_groups(spark, write_source(tmp_path, documents=docs))
    assert_same_rows(collect_rows(result), brute_force_groups(docs, 3, 85))


def test_groups_match_brute_force_with_small_tiles_and_salted_joins(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 8_000)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    docs = make_near_duplicate_corpus()
    assert_same_rows(
        collect_rows(near_duplicates.group_near_duplicates(make_df(spark, docs))),
        brute_force_groups(docs, 5, 80),
    )


def test_minhash_uses_circular_shifts_and_estimates_jaccard_similarity():
    initial_perm, circulant_perm = CirculantMinHash.permutations(seed=1)
    minhash = CirculantMinHash(initial_perm, circulant_perm, 2_000)
    hashes = np.random.default_rng(0).integers(0, 2**64, 5_000, np.uint64)
    signature_a = minhash.signature(hashes[:4_000])
    signature_b = minhash.signature(hashes[1_000:])
    indices = initial_perm[
        hashes[:4_000] >> np.uint64(64 - near_duplicates.UNIVERSE_BITS)
    ]
    assert [signature_a[k] for k in (0, 1, 1_999)] == [
        np.roll(circulant_perm, -k)[indices].min() for k in (0, 1, 1_999)
    ]
    assert np.mean(signature_a == signature_b) == pytest.approx(3_000 / 5_000, abs=0.04)


def test_lsh_band_count_bounds_false_negative_rate():
    assert (1 - 0.8**6) ** SimilarityRule().bands <= 1e-6 and SimilarityRule(
        percent=100
    ).bands == 1
    with pytest.raises(ValueError, match="similarity"):
        SimilarityRule(percent=0)
