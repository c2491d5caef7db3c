"""Build a trigram index of a corpus and translate regular expressions into Boolean queries over it.

The method follows Cox, "Regular expression matching with a trigram index" (2012). Texts and patterns are both
normalized to lowercase ASCII, with ``?`` for all other characters, so a query can return false positives but no false
negatives. Patterns are parsed once with Python's own regex parser while the plan is built; indexing and lookups use
built-in Spark functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.llm.corpus import select_texts_with_id
from waveplan.operators.prefilter import bit_mask

CHUNK_BYTES = 1_024
MAX_CLASS, MAX_ALTERNATIVES = 8, 64
SURROGATES = range(0xD800, 0xE000)
# Syntax that Java (which runs the patterns) and Python both accept but interpret differently: nested and intersected
# character classes, vertical whitespace, octal escapes, and the Unicode case and comments flags.
INCOMPATIBLE_REGEX_SYNTAX = re.compile(
    r"\[(?:\\.|[^\]\\])*\[|&&|\\[v0-9]|\(\?[a-z-]*[ux]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of ``parts``, each of which is a trigram or a subquery."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    @property
    def matches_everything(self) -> bool:
        """Whether the query requires no trigram, so the index cannot prune any documents."""
        return self == MATCH_ALL

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def documents(self) -> Column:
        """Return an expression that aggregates one block's postings into a bitmap of matching documents."""
        bitmaps = (
            _posting_bitmap(part) if isinstance(part, str) else part.documents()
            for part in self.parts
        )
        return reduce(
            Column.bitwiseAND if self.needs_all else Column.bitwiseOR, bitmaps
        )


MATCH_ALL = TrigramQuery(True, ())


def build_index(docs: DataFrame) -> DataFrame:
    """Build the postings: a ``documents`` bitmap for each ``trigram`` and ``block`` of 64 consecutive ids.

    Blocking avoids skew, even for the most frequent trigram. The index can be stored and reused for any pattern. If
    it is not materialized, only the postings that `search` needs are computed, because that filter is pushed down
    below the aggregation.
    """
    normalized_text = F.lower(F.regexp_replace("text", r"[^\x00-\x7F]", "?")).cast(
        "binary"
    )
    texts_df = select_texts_with_id(docs).select(
        "doc_id", normalized_text.alias("bytes")
    )

    def start_positions(column: str, step: int) -> Column:
        return F.when(
            F.length(column) >= 3,
            F.sequence(F.lit(1), F.length(column) - 2, F.lit(step)),
        )

    chunks = F.transform(
        start_positions("bytes", CHUNK_BYTES),
        lambda start: F.substring("bytes", start, CHUNK_BYTES + 2),
    )
    chunks_df = texts_df.select("doc_id", F.explode(chunks).alias("piece")).withColumn(
        "start", F.explode(start_positions("piece", 1))
    )
    trigram = F.substring("piece", F.col("start"), 3).cast("string")
    block = F.shiftright("doc_id", 6)
    postings = chunks_df.groupBy(trigram.alias("trigram"), block.alias("block"))
    return postings.agg(F.bit_or(bit_mask(F.col("doc_id"))).alias("documents"))


def search(index: DataFrame, queries: Mapping[int, TrigramQuery]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with the ids of the matching queries in ``numbers``."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    bitmaps = F.array(*(query.documents() for query in queries.values()))
    blocks_df = (
        index.where(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(bitmaps.alias("bitmaps"))
    )
    bit_positions_df = blocks_df.withColumn(
        "seat", F.explode(F.sequence(F.lit(0), F.lit(63)))
    )
    matched_ids = (
        F.when(F.getbit(F.col("bitmaps")[i], "seat") == 1, query_id)
        for i, query_id in enumerate(queries)
    )
    doc_id = F.shiftleft("block", 6) + F.col("seat")
    matches_df = bit_positions_df.select(
        doc_id.alias("doc_id"), F.array_compact(F.array(*matched_ids)).alias("numbers")
    )
    return matches_df.where(F.size("numbers") > 0)


def regex_to_query(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if the pattern cannot be parsed reliably."""
    if INCOMPATIBLE_REGEX_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def _posting_bitmap(trigram: str) -> Column:
    return F.bit_or(
        F.when(F.col("trigram") == trigram, F.col("documents")).otherwise(0)
    )


def _sequence_query(items: Iterable[tuple]) -> TrigramQuery:
    """Build the query for a sequence of parsed regex items.

    A run of items that matches only a few strings requires the trigrams of one of those strings. Other groups,
    alternations and mandatory repeats contribute their own subqueries.
    """
    clauses, run_strings = [], {""}
    for opcode, operand in items:
        item_strings = _enumerate_strings([(opcode, operand)])
        if (
            item_strings is None
            or len(run_strings) * len(item_strings) > MAX_ALTERNATIVES
        ):
            clauses.append(_any_string_query(run_strings))
            run_strings = {""}
        if item_strings is not None:
            run_strings = {
                prefix + suffix for prefix in run_strings for suffix in item_strings
            }
        elif opcode.name == "SUBPATTERN":
            clauses.append(_sequence_query(operand[-1]))
        elif opcode.name == "BRANCH":
            clauses.append(_combine_queries(False, map(_sequence_query, operand[1])))
        elif opcode.name.endswith("_REPEAT") and operand[0] > 0:
            clauses.append(_sequence_query(list(operand[2]) * min(operand[0], 3)))
    return _combine_queries(True, [*clauses, _any_string_query(run_strings)])


def _enumerate_strings(items: Iterable[tuple]) -> set[str] | None:
    """Return all normalized strings that the items can match, or None if there are too many."""
    strings = {""}
    for opcode, operand in items:
        match opcode.name:
            case "LITERAL" if operand not in SURROGATES:
                choices = [{chr(operand).lower() if operand < 128 else "?"}]
            case "RANGE" if operand[1] - operand[0] < MAX_CLASS:
                choices = [
                    _enumerate_strings([(_parser.LITERAL, code)])
                    for code in range(operand[0], operand[1] + 1)
                ]
            case "IN" if len(operand) <= MAX_CLASS:
                choices = [_enumerate_strings([member]) for member in operand]
            case "AT" | "ASSERT" | "ASSERT_NOT":
                choices = [{""}]
            case "SUBPATTERN":
                choices = [_enumerate_strings(operand[-1])]
            case "BRANCH":
                choices = [_enumerate_strings(branch) for branch in operand[1]]
            case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT" if (
                operand[1] <= MAX_CLASS
            ):
                choices = [
                    _enumerate_strings(list(operand[2]) * repeats)
                    for repeats in range(operand[0], operand[1] + 1)
                ]
            case _:
                return None
        if None in choices:
            return None
        strings = {
            prefix + suffix
            for prefix in strings
            for choice in choices
            for suffix in choice
        }
        if len(strings) > MAX_ALTERNATIVES:
            return None
    return strings


def _any_string_query(strings: set[str]) -> TrigramQuery:
    minimal_strings = [
        s
        for s in sorted(strings)
        if not any(other != s and other in s for other in strings)
    ]
    return _combine_queries(
        False,
        (
            _combine_queries(True, (s[i : i + 3] for i in range(len(s) - 2)))
            for s in minimal_strings
        ),
    )


def _combine_queries(
    needs_all: bool, parts: Iterable[TrigramQuery | str]
) -> TrigramQuery:
    parts = list(dict.fromkeys(parts))
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    parts = tuple(part for part in parts if part != MATCH_ALL)
    return (
        parts[0]
        if len(parts) == 1 and isinstance(parts[0], TrigramQuery)
        else TrigramQuery(needs_all, parts)
    )
