"""Tests for benchmark contamination detection against a brute-force reference."""

import random
import re

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_df, edge_case_documents, generate_text, write_source
from waveplan.llm import jobs
from waveplan.llm.decontamination import ContainmentRule, find_contamination
from waveplan.operators import skew


def brute_force_contamination(docs, items, percent):
    def shingles(words, width):
        return set(zip(*(words[offset:] for offset in range(width))))

    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    matches = set()
    for doc_id, text, *_ in docs:
        doc_shingles = {width: shingles(tokenize(text), width) for width in (3, 4, 5)}
        for item_id, item in items:
            if doc_id is not None and (width := min(5, len(tokenize(item)))) >= 3:
                item_shingles = shingles(tokenize(item), width)
                if 100 * len(item_shingles & doc_shingles[width]) >= percent * len(
                    item_shingles
                ):
                    matches.add(
                        (
                            doc_id,
                            item_id,
                            len(item_shingles & doc_shingles[width])
                            / len(item_shingles),
                        )
                    )
    return list(matches)


@pytest.mark.parametrize("percent", [80, 35])
def test_contamination_matches_brute_force_across_item_sizes(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    rng = random.Random(percent)
    items = [
        (n, generate_text(f"item {n}", size))
        for n, size in enumerate([1, 3, 4, 5, 9, 14, 20, 21, 37, 70, 300])
    ]
    items += [
        (
            100 + n,
            f"{generate_text('fixed wording', 12)} {generate_text(f'question {n}', 6)}",
        )
        for n in range(40)
    ]
    items += [
        (50, items[6][1].upper()),
        items[5],
        (None, generate_text("nameless", 12)),
        (51, None),
        (52, ""),
    ]
    docs = [
        *edge_case_documents(),
        (-9, f"{generate_text('haystack', 20_000)} {items[4][1]}"),
    ]
    for doc_id in range(240):
        excerpt = (
            (rng.choice(items[:16] + items[-3:])[1] or "").split()
            if doc_id % 3
            else items[6][1].split()
        )
        excerpt = excerpt[
            : round(len(excerpt) * rng.choice([1, 1, 0.9, 0.86, 0.8, 0.5, 0.3]))
        ]
        sep = rng.choice([" ", ",\n"])
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id, 30)} ({sep.join(excerpt).title()}) {generate_text(-doc_id, 30)}",
            )
        )
    result = find_contamination(
        make_df(spark, docs),
        make_df(spark, items, "benchmark"),
        ContainmentRule(percent=percent),
    )
    expected = brute_force_contamination(docs, items, percent)
    assert (-9, 4, 1.0) in expected and any(
        containment < 1 for *_, containment in expected
    )
    assert_same_rows(collect_rows(result), expected)


def test_reports_contamination_status_for_every_document(spark, tmp_path):
    item = generate_text("repeated")
    words = generate_text("item", 14).split()
    docs = [
        *edge_case_documents(),
        (1, " ".join(words[:12])),
        (2, " ".join(words[:11])),
    ]
    items = [
        (8, item),
        (7, item),
        (9, " ".join(words)),
        (10, generate_text("a whole book", 100_000)),
    ]
    source = write_source(tmp_path, documents=docs, benchmark=items)
    expected = [(n, False, 0, 0.0, None) for n in (-1, -2, -3, -4, 2)] + [
        (-5, True, 2, 1.0, 7)
    ] * 2
    assert_same_rows(
        collect_rows(jobs.benchmark_contamination(spark, source)),
        [*expected, (1, True, 1, 0.8, 9)],
    )
