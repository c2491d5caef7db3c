"""Deduplicate text across a corpus by hashing its units and keeping only the first occurrence of each.

A unit is a line or a paragraph, compared ignoring case and whitespace. Those alone would miss a passage embedded
in otherwise different lines, so word windows are units too. They are selected by winnowing (Schleimer, Wilkerson
and Aiken, 2003), which picks the same windows in a passage regardless of its position.

Only digests, offsets and the texts that have spans to remove are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.llm.corpus import select_texts_with_id
from waveplan.llm.per_text import (
    OUTPUT_BATCH_ROWS,
    limit_arrow_batch_size,
    window_hashes,
    word_hashes,
)
from waveplan.operators.prefilter import apply_bloom_filter, sparse_left_join
from waveplan.operators.skew import with_group_aggregates
from waveplan.session import write_and_reread

UNIT_SEPARATORS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n[^\S\n]*\n")}


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting a text into deduplication units.

    ``kind`` is ``line`` or ``paragraph``, and each non-blank one is a unit. A unit with fewer than ``min_words`` words
    is short: it is removed like any other, but does not flag its text as a duplicate, because headings and boilerplate
    recur in unrelated texts. To still flag a duplicate made up entirely of short units, the whole text is also a unit
    whenever ``min_words`` is above 1, and is never considered short.

    A repeated passage of at least ``passage_words`` words is detected at any offset and removed, leaving less than a
    fifth of ``passage_words`` at either end. Nothing shorter than four fifths of ``passage_words`` is treated as a
    passage. Set it to None to disable passage detection.
    """

    kind: str = "line"
    min_words: int = 20
    passage_words: int | None = 50

    def __post_init__(self) -> None:
        if (
            self.kind not in UNIT_SEPARATORS
            or self.min_words < 1
            or (self.passage_words is not None and self.passage_words < 5)
        ):
            raise ValueError(f"Not a usable choice of units: {self}")

    def of(self, text: str) -> np.ndarray:
        """Return a (5, n_units) array: 64-bit digest, independent 32-bit checksum, start, end, and 1 if short."""
        hashes = word_hashes(text.lower().split())
        characters = np.frombuffer(f" {text} ".encode("utf-32-le"), "<U1")
        starts, ends = (
            np.flatnonzero(np.diff(np.strings.isspace(characters))).reshape(-1, 2).T
        )

        breaks = [
            0,
            *(match.end() for match in UNIT_SEPARATORS[self.kind].finditer(text)),
            len(text),
        ]
        bounds = np.searchsorted(starts, breaks)
        has_words = np.diff(bounds) > 0
        start_idx, end_idx = bounds[:-1][has_words], bounds[1:][has_words]
        if self.min_words > 1 and len(start_idx) > 1:
            start_idx, end_idx = np.append(start_idx, 0), np.append(
                end_idx, len(hashes)
            )
        is_short = end_idx - start_idx < min(self.min_words, len(hashes))
        digests = np.array(
            [xxhash.xxh3_64_intdigest(hashes[a:b]) for a, b in zip(start_idx, end_idx)],
            np.uint64,
        )

        if self.passage_words and len(hashes) >= self.passage_words:
            winnow_size = self.passage_words // 5
            width = self.passage_words - winnow_size + 1
            windows = window_hashes(hashes, width)
            min_idx = sliding_window_view(windows, winnow_size).argmin(axis=1)
            # Include the first and last windows so that a duplicate of the whole text is covered end to end.
            min_idx = np.concatenate(
                [[0], min_idx + np.arange(len(min_idx)), [len(windows) - 1]]
            )
            selected = min_idx[np.diff(min_idx, prepend=-1) > 0]
            digests = np.concatenate([digests, windows[selected]])
            start_idx, end_idx = np.concatenate([start_idx, selected]), np.concatenate(
                [end_idx, selected + width]
            )
            is_short = np.concatenate([is_short, np.zeros(len(selected), bool)])

        prefix_sums = np.cumulative_sum(hashes, include_initial=True)
        checksums = (prefix_sums[end_idx] - prefix_sums[start_idx]).view(np.int64) >> 32
        return np.stack(
            [
                digests.view(np.int64),
                checksums,
                starts[start_idx],
                ends[end_idx - 1],
                is_short,
            ]
        )


def remove_repeats(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: str = "doc_id"
) -> DataFrame:
    """Remove repeats, returning ``doc_id``, the remaining ``text``, ``removed_spans``, ``n_removed_chars`` and flags.

    The spans come from `find_repeats`, merged and sorted, as ``start`` and ``end`` offsets into the original text.
    Surrounding whitespace is preserved, so a fully duplicated text becomes blank. A null text becomes an empty string.

    ``has_repeats`` is true if a long unit, a passage or the whole text was removed. Spans that consist only of short
    units are also listed in ``short_spans``, and set ``has_short_repeats`` instead.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    flagged = find_repeats(docs, units, rank).withColumn("opens", is_new_span)
    with_span_id = flagged.withColumn("span", F.count_if("opens").over(doc_window))
    spans = with_span_id.groupBy("doc_id", "span").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.bool_and("short").alias("short"),
    )
    span = F.struct("start", "end")
    removals = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("removed_spans"),
        F.sort_array(F.collect_list(F.when(F.col("short"), span))).alias("short_spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_removed_chars"),
    )
    joined = sparse_left_join(
        select_texts_with_id(docs), write_and_reread(removals), "doc_id"
    )
    affected_text = F.when(F.isnotnull("removed_spans"), F.col("text"))
    removed_spans = F.coalesce("removed_spans", F.array())
    short_spans = F.coalesce("short_spans", F.array())
    return joined.select(
        "doc_id",
        F.coalesce(_remove_spans(affected_text, F.col("removed_spans")), "text").alias(
            "text"
        ),
        removed_spans.alias("removed_spans"),
        F.coalesce("n_removed_chars", F.lit(0)).alias("n_removed_chars"),
        (F.size(removed_spans) > F.size(short_spans)).alias("has_repeats"),
        short_spans.alias("short_spans"),
        (F.size(short_spans) > 0).alias("has_short_repeats"),
    )


def find_repeats(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: str = "doc_id"
) -> DataFrame:
    """Find every occurrence of a unit after its first.

    Returns ``doc_id``, ``start``, ``end``, ``first_doc_id``, ``first_start`` and ``short``.

    Offsets are in code points, and ``end`` is exclusive. Occurrences are ordered by the ``rank`` column, with nulls
    last, then by ``doc_id`` and offset, so repeats within a document count too. Duplicate input rows are the same
    occurrence and are not repeats of each other. In periodic text, any part of a repeat that overlaps the first
    occurrence is excluded.
    """
    occurrences = write_and_reread(_extract_occurrences(docs, units, rank))
    dup_digests = write_and_reread(
        occurrences.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates = apply_bloom_filter(occurrences, dup_digests, "digest").withColumn(
        "unit", F.struct("digest", "check")
    )
    sort_keys = (
        [F.isnull("rank").alias("unranked"), "rank"]
        if "rank" in occurrences.columns
        else []
    )
    first = F.min(F.struct(*sort_keys, "doc_id", "start", "end")).alias("first")
    duplicates = with_group_aggregates(
        candidates.drop("digest", "check"), "unit", first, having="group_rows > 1"
    )
    min_start = F.when(F.col("doc_id") == F.col("first.doc_id"), F.col("first.end"))
    return duplicates.select(
        "doc_id",
        F.greatest("start", min_start).alias("start"),
        "end",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.start").alias("first_start"),
        F.col("short").cast("boolean"),
    ).where(F.col("start") < F.col("end"))


def _extract_occurrences(docs: DataFrame, units: UnitConfig, rank: str) -> DataFrame:
    """Return one row per unit with ``doc_id``, ``rank``, ``digest``, ``check``, ``start``, ``end`` and ``short``.

    ``rank`` is omitted when ranking by ``doc_id``.
    """
    rank_cols = [] if rank == "doc_id" else [F.col(rank).alias("rank")]
    texts = docs.select(
        F.col("doc_id").cast("long"), *rank_cols, F.col("text").cast("binary")
    )
    texts = texts.dropna(subset=["doc_id", "text"])
    fields = {
        "digest": pa.int64(),
        "check": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
        "short": pa.int8(),
    }

    def explode_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), OUTPUT_BATCH_ROWS):
                chunk = batch.slice(start, OUTPUT_BATCH_ROWS)
                unit_arrays = [
                    units.of(text.as_py().decode(errors="replace"))
                    for text in chunk["text"]
                ]
                rows = chunk.drop_columns("text").take(
                    np.repeat(range(len(chunk)), [arr.shape[1] for arr in unit_arrays])
                )
                for (name, arrow_type), values in zip(
                    fields.items(), np.concatenate(unit_arrays, axis=1)
                ):
                    rows = rows.append_column(name, pa.array(values, arrow_type))
                yield rows

    limit_arrow_batch_size(docs.sparkSession)
    passthrough_ddl = texts.drop("text").schema.toDDL()
    return texts.mapInArrow(
        explode_units,
        f"{passthrough_ddl}, digest long, check int, start int, end int, short byte",
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the text with the spans removed, or null if the text is null.

    Uses a UDF because Spark's built-in substring would rescan the text for every span.
    """

    def remove_from_text(text: bytes, spans: list[dict]) -> str:
        decoded = text.decode(errors="replace")
        offsets = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(decoded),
        ]
        return "".join(
            decoded[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    @F.arrow_udf("string")
    def without_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                remove_from_text(t.as_py(), s.as_py()) if t.is_valid else None
                for t, s in zip(texts, span_lists)
            ],
            pa.string(),
        )

    return without_spans(text.cast("binary"), spans)
