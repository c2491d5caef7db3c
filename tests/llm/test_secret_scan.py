"""Tests for secret scanning against a full scan of every text with every rule. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import make_df, edge_case_documents, generate_text, write_source
from waveplan.llm import jobs, trigrams
from waveplan.llm.secret_scan import RULES, SecretRule, find_secrets

TEXT_FRAGMENTS = [
    *(
        "password=",
        "PassWd : '",
        'api_key" = "',
        "APIKEY:",
        "secret=token: ",
        "token",
        "short",
        "abcdef",
        "toKen=İ",
    ),
    *(
        "AKIA",
        "AKIA" + "X" * 15,
        "AKIA" + "Y7" * 8,
        "0f" * 12,
        "a" * 23,
        " ",
        " ",
        "\n",
        "é📈",
        "to\u212aen=",
    ),
    *(
        "ghp_" + "x" * 36,
        "xoxb-" + "0-" * 6,
        "sk_live_" + "x" * 16,
        "AIza" + "x" * 35,
        "db://user:madeup@host",
    ),
    *(
        " eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
        "Authorization: Bearer " + "x" * 16,
        "-----BEGIN TEST PRIVATE KEY-----\nxx",
    ),
]


def reference_report(doc_id, text):
    groups = [0 if rule.kind == "assign" else rule.group for rule in RULES]
    spans = sorted(
        (
            match.start(group),
            rule_index,
            f"{rule.kind}:{match.start(group)}:{match.end(group)}",
        )
        for rule_index, (rule, group) in enumerate(zip(RULES, groups))
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    base_spans = ",".join(span for _, rule_index, span in spans if rule_index < 3)
    counts = (
        sum(matched_index == rule_index for _, matched_index, _ in spans)
        for rule_index in range(3)
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        ",".join(span for *_, span in spans),
    )


def test_report_matches_full_scan(spark, tmp_path):
    rng = random.Random(6)
    docs = [
        (n * 37 - 5_000, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 6))))
        for n in range(600)
    ]
    docs += [(10**6 + pad, "." * pad + "token=abcdefg") for pad in range(1_015, 1_027)]
    docs += [(2**62, generate_text("far", 20_000) + " token=abcdefg" * 3_000)]
    docs = [doc for doc in docs if doc[0] not in range(-5, 0)] + edge_case_documents()
    expected = [
        reference_report(doc_id, text)
        for doc_id, text, *_ in docs
        if doc_id is not None
    ]
    assert all(any(f"{rule.kind}:" in row[-1] for row in expected) for rule in RULES)
    assert_same_rows(
        collect_rows(jobs.secret_report(spark, write_source(tmp_path, documents=docs))),
        expected,
    )


def test_assignment_span_includes_key_and_min_length_applies_to_value(spark, tmp_path):
    cases = [
        ("📈 Token = 'abcdef'", (1, 0, 0), "assign:2:17"),
        ("password=short secret:enough", (1, 0, 0), "assign:15:28"),
        ("api_key=AKIA" + "X" * 16, (1, 1, 0), "assign:0:28,access:8:28"),
        ("0" * 23 + "apikey=" + "f" * 24, (1, 0, 2), "hex:0:24,assign:23:54,hex:30:54"),
    ]
    source = write_source(
        tmp_path, documents=[(n, text) for n, (text, *_) in enumerate(cases)]
    )
    expected = [
        (n, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for n, (_, counts, spans) in enumerate(cases)
    ]
    assert_same_rows(collect_rows(jobs.secret_report(spark, source)), expected)


def test_scans_only_index_candidates_unless_rule_has_no_trigrams(spark):
    docs = make_df(spark, [(1, "key-12"), (2, "key-34")])
    partial_index = trigrams.build_index(docs.where("doc_id = 1"))
    assert_same_rows(
        collect_rows(partial_index),
        [(trigram, 0, 2) for trigram in ("key", "ey-", "y-1", "-12")],
    )
    result = find_secrets(
        docs,
        [SecretRule("key", r"key-\d+"), SecretRule("number", r"\d\d")],
        partial_index,
    )
    assert_same_rows(
        collect_rows(result),
        [(1, 0, "key", 0, 6), (1, 1, "number", 4, 6), (2, 1, "number", 4, 6)],
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text
    return (all if query.needs_all else any)(
        matches_query(part, text) for part in query.parts
    )


@pytest.mark.parametrize(
    "pattern",
    [
        r"(abc|abd)e?fg",
        r"a(bcd)+e",
        r"(?i)x[yz]{2}w\d+end",
        r"ab(cde)*fg",
        r"(one|\d)two|a.b",
        r"né{3,}[^a]bcd",
    ],
)
@settings(deadline=None, database=None, max_examples=40)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert matches_query(
        trigrams.regex_to_query(pattern), re.sub(r"[^\x00-\x7f]", "?", text).lower()
    )


def test_trigram_queries_are_selective_when_possible():
    assign_query = trigrams.regex_to_query(RULES[0].pattern)
    assert (
        matches_query(assign_query, "apikey")
        and matches_query(assign_query, "passwd")
        and not matches_query(assign_query, "a pass key, a toke")
    )
    for pattern in (
        r"[0-9a-f]{24,}",
        r"abc|\d",
        r"(abc)?x",
        r"\p{L}abc",
        r"[a[b]]cd",
        r"(?iu)key",
    ):
        assert trigrams.regex_to_query(pattern).matches_everything
