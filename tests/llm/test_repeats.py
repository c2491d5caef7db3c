"""Tests for line, paragraph and passage deduplication, using a brute-force reference and round-trip checks."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_df, edge_case_documents, generate_text, write_source
from waveplan.llm import jobs
from waveplan.llm.repeats import UnitConfig, find_repeats
from waveplan.operators import skew


@pytest.mark.parametrize(
    ("kind", "separator"), [("line", r"\n"), ("paragraph", r"\n\s*\n")]
)
def test_line_and_paragraph_repeats_match_brute_force(
    spark, monkeypatch, kind, separator
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    rng = random.Random(4)
    lines = [
        "",
        "",
        "  ",
        "é📈 one",
        "É📈\tONE \r",
        "one é📈",
        *(generate_text(n, 3) for n in range(20)),
    ]
    docs = [
        (n, "\n".join(rng.choices(lines, k=8)), rng.choice(["a", "b", None]))
        for n in range(80)
    ]

    first_seen, expected = {}, []
    for doc_id, text, _ in sorted(
        docs, key=lambda doc: (doc[2] is None, doc[2], doc[0])
    ):
        start = 0
        for segment in re.split(f"({separator})", text):
            location = (doc_id, start + len(segment) - len(segment.lstrip()))
            if (
                segment.strip()
                and (
                    earliest := first_seen.setdefault(
                        tuple(segment.lower().split()), location
                    )
                )
                != location
            ):
                expected.append(
                    (*location, start + len(segment.rstrip()), *earliest, False)
                )
            start += len(segment)
    result = find_repeats(
        make_df(spark, docs),
        UnitConfig(kind, min_words=1, passage_words=None),
        rank="lang",
    )
    assert_same_rows(collect_rows(result), expected)


def test_removes_only_repeated_lines_and_embedded_passages(spark, tmp_path):
    passage = generate_text("passage", 50)
    line = generate_text("line", 20)
    phrase = generate_text("phrase", 19)
    docs = [
        (
            n,
            f"{generate_text(n, 5 + n)} {passage} {generate_text(-n - 1, 9, 'cc')}\n{phrase}",
        )
        for n in range(30)
    ]
    docs += [
        (40, f"📈\n{line}\nmiddle\n{line.upper()}\nend"),
        (41, " ".join(passage.split()[:39]) + " x " + generate_text(41)),
    ]
    docs += [
        (42, "round " * 500),
        (43, generate_text("long", 30_000)),
        *edge_case_documents(),
    ]
    rows = jobs.texts_without_repeats(
        spark, write_source(tmp_path, documents=docs)
    ).collect()
    originals = {doc_id: text or "" for doc_id, text, *_ in docs}

    assert len(rows) == len(docs) - 1
    assert {row.doc_id for row in rows if row.has_repeats} == {
        *range(1, 30),
        40,
        42,
        43,
    }
    for row in rows:
        restored = row.text
        original = originals[row.doc_id]
        for start, end in row.removed_spans:
            restored = restored[:start] + original[start:end] + restored[start:]
        assert restored == original and row.n_removed_chars == len(original) - len(
            row.text
        )
        if row.doc_id in range(1, 30):
            [(start, end), short_span] = row.removed_spans
            assert (
                row.short_spans == [short_span]
                and original[short_span.start : short_span.end] == phrase
            )
            assert (
                original[start:end] in passage and len(original[start:end].split()) > 40
            )
    remaining = {row.doc_id: row.text for row in rows}
    assert (remaining[40], remaining[42].split(), remaining[43]) == (
        f"📈\n{line}\nmiddle\n\nend",
        ["round"] * 41,
        "",
    )


def test_removes_short_repeats_and_flags_them_separately_from_copies(spark, tmp_path):
    footer = generate_text("footer", 9)
    verse = "\n".join(generate_text(f"verse {n}", 4) for n in range(3))
    word = generate_text("word", 1, "bb")
    line = generate_text("line", 20)
    # Each case is (input text, expected text, has_repeats, has_short_repeats).
    cases = [
        (f"{line}\n{footer}", f"{line}\n{footer}", False, False),
        *(
            (f"{generate_text(n)}\n{footer}", f"{generate_text(n)}\n", False, True)
            for n in range(12)
        ),
        (verse, verse, False, False),
        (verse, "", True, False),
        (verse.replace(" ", "\n", 1), "", True, False),
        (f"📈\n{verse}\nend", "📈\n\n\n\nend", False, True),
        (word, word, False, False),
        (word.upper(), "", True, False),
        ("once more\n" * 3, "once more\n\n\n", False, True),
        (f"{footer}\nown\n{line}", "\nown\n", True, True),
    ]
    source = write_source(
        tmp_path, documents=[(n, case[0]) for n, case in enumerate(cases)]
    )
    rows = sorted(jobs.texts_without_repeats(spark, source).collect())
    assert [(row.text, row.has_repeats, row.has_short_repeats) for row in rows] == [
        case[1:] for case in cases
    ]


def test_rank_column_can_share_a_name_with_an_internal_column(spark):
    docs = make_df(
        spark, [(1, generate_text(1, 25)), (2, generate_text(1, 25))]
    ).withColumn("start", -F.col("doc_id"))
    assert [
        (row.doc_id, row.first_doc_id)
        for row in find_repeats(docs, rank="start").collect()
    ] == [(1, 2)]


@settings(deadline=None, database=None)
@given(st.text(st.sampled_from("aİß📈\x00 \n\t\x1c\x85\xa0 \u200b")))
def test_offsets_are_correct_for_unicode_and_control_characters(text):
    _, _, starts, ends, _ = UnitConfig(min_words=1, passage_words=None).of(text)
    assert [text[a:b] for a, b in zip(starts, ends)] == [
        line.strip() for line in text.split("\n") if line.strip()
    ]
