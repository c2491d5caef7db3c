"""Detect benchmark items in documents using size-partitioned MinHash and exact shingle containment.

The Jaccard similarity of a short item and a long document is near 0 even if the item is copied verbatim, so
fixed-length signatures would almost never match. The search uses bottom-k MinHash instead:

1. Items are partitioned by shingle count, in powers of two. A partition's upper bound sets k, the number of smallest
   hashes each item keeps: the number of shingles a document may be missing, plus `SKETCH_MARGIN`.
2. A partition's *ceiling* is the largest hash in any of its item sketches. A document's sketch contains all its
   hashes up to the ceiling, so it grows with the document's length.
3. An item is a candidate if the number of its sketch hashes missing from the document is within the number of missing
   shingles allowed for the whole item. This filter has no false negatives, regardless of item or document size.
4. Candidates are verified by matching the item's shingles, as strings, against the full document.

Only built-in Spark functions are used. Skewed keys, such as an item quoted by a third of the corpus, are salted.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.llm.corpus import select_texts_with_id, quoted_columns
from waveplan.operators.prefilter import bloom_semi_join, apply_bloom_filter
from waveplan.operators.skew import auto_salted_join, with_group_aggregates
from waveplan.session import write_and_reread

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SKETCH_MARGIN = 2
# Shingles found in more items than this (e.g. prompt boilerplate) are used in a sketch only as a last resort.
COMMON_SHINGLE_THRESHOLD = 32


@dataclass(frozen=True)
class ContainmentRule:
    """A document contains an item if it has at least ``percent`` percent of the item's distinct shingles.

    Words are lowercased runs of letters and digits, so punctuation and spacing are ignored. An item shorter than
    ``shingle_words`` forms a single shingle. Items shorter than ``min_words`` are skipped to avoid chance matches.
    """

    shingle_words: int = 5
    percent: int = 80
    min_words: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.min_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(f"Not a usable containment rule: {self}")

    def may_lack(self, num_shingles: Column) -> Column:
        """Return how many of an item's ``num_shingles`` shingles a document can be missing and still contain it."""
        return F.floor(num_shingles * (100 - self.percent) / 100)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` (0 to 1) for each document and item it contains.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items with identical words are searched once and all reported.
    A null ``item_id`` is reported as null. Null and empty texts never match, and duplicate rows in either input
    do not add output rows.
    """
    texts = select_texts_with_id(docs)
    items = benchmark.select("item_id", _tokenize().alias("words")).where(
        F.size("words") >= rule.min_words
    )
    items = write_and_reread(
        items.withColumn("item", F.unhex(F.md5(F.array_join("words", " ")))).distinct()
    )
    shingles = write_and_reread(_item_shingles(items.dropDuplicates(["item"]), rule))
    sketches = write_and_reread(_item_sketches(shingles, rule))
    partitions = sketches.groupBy("width", "upper_size").agg(
        F.max("minhash").alias("ceiling")
    )
    # Partitions of the same shingle width share a document sketch: the highest ceiling gives a superset of the rest.
    ceilings = dict(partitions.groupBy("width").agg(F.max("ceiling")).collect()) or {
        rule.shingle_words: -(2**63)
    }

    candidates = write_and_reread(_find_candidate_pairs(texts, sketches, ceilings))
    overlap_df = _count_shared_shingles(candidates, texts, shingles, list(ceilings))
    matches_df = write_and_reread(
        overlap_df.where(100 * F.col("shared") >= rule.percent * F.col("size"))
    )
    joined_df = auto_salted_join(matches_df, items.select("item", "item_id"), "item")
    return joined_df.select(
        "doc_id", "item_id", (F.col("shared") / F.col("size")).alias("containment")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return each ``doc_id`` with ``contaminated``, ``n_items``, and the highest ``containment`` and its ``item_id``.

    Ties are broken by the smallest ``item_id``. A clean document has 0 items, 0 containment and a null ``item_id``.
    """
    best_match = F.min(F.struct((-F.col("containment")).alias("lack"), "item_id"))
    matches = find_contamination(docs, benchmark, rule).groupBy("doc_id")
    matches = matches.agg(
        F.count("*").alias("n_items"),
        F.max("containment").alias("containment"),
        best_match.alias("best"),
    )
    flagged_df = (
        select_texts_with_id(docs).select("doc_id").join(matches, "doc_id", "left")
    )
    flagged_df = flagged_df.fillna(0, ["n_items", "containment"]).withColumn(
        "contaminated", F.col("n_items") > 0
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "containment", "best.item_id"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return the documents that contain no benchmark item, keeping all columns."""
    contaminated_ids = (
        find_contamination(docs, benchmark, rule).select("doc_id").distinct()
    )
    return (
        docs.where(F.isnotnull("doc_id"))
        .join(contaminated_ids, "doc_id", "left_anti")
        .select(*quoted_columns(docs))
    )


def _item_shingles(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return one row per ``item`` and distinct ``shingle``, with ``minhash`` and the item's ``width`` and ``size``."""
    with_width_df = items.withColumn(
        "width", F.least(F.size("words"), F.lit(rule.shingle_words))
    )
    shingled_df = with_width_df.select(
        "item", "width", _shingles(F.col("width"), _join_words).alias("shingles")
    )
    exploded_df = shingled_df.withColumn(
        "size", F.size("shingles").cast("long")
    ).withColumn("shingle", F.explode("shingles"))
    return exploded_df.drop("shingles").withColumn(
        "minhash", F.xxhash64(F.split("shingle", " "))
    )


def _item_sketches(shingles: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Build each item's bottom-k sketch. ``needed`` is how many of its hashes a containing document must have."""
    is_common = F.col("group_rows") > COMMON_SHINGLE_THRESHOLD
    counts_df = with_group_aggregates(
        shingles.drop("shingle"), "minhash", having=is_common, how="left"
    )
    window = Window.partitionBy("item").orderBy(F.isnotnull("group_rows"), "minhash")
    ranked_df = counts_df.withColumns(
        {
            "upper_size": F.pow(2, F.ceil(F.log2("size"))),
            "rank": F.row_number().over(window),
        }
    )
    sketch_size = F.least(
        rule.may_lack(F.col("upper_size")) + SKETCH_MARGIN, F.col("size")
    )
    min_matches = sketch_size - rule.may_lack(F.col("size"))
    bottom_k_df = ranked_df.where(F.col("rank") <= sketch_size)
    return bottom_k_df.select(
        "item", "width", "upper_size", "minhash", min_matches.alias("needed")
    )


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, ceilings: dict[int, int]
) -> DataFrame:
    """Return the ``doc_id`` and ``item`` pairs whose sketches share at least ``needed`` hashes."""

    def build_sketch(width: int, ceiling: int) -> Column:
        return F.filter(
            _shingles(F.lit(width), F.xxhash64), lambda minhash: minhash <= ceiling
        )

    hashes = F.concat(*(build_sketch(*partition) for partition in ceilings.items()))
    probes = texts.select("doc_id", _tokenize().alias("words")).select(
        "doc_id", F.explode(hashes).alias("minhash")
    )
    hits = auto_salted_join(
        write_and_reread(apply_bloom_filter(probes, sketches, "minhash")),
        sketches,
        "minhash",
    )
    return (
        hits.groupBy("doc_id", "item", "needed")
        .count()
        .where("count >= needed")
        .select("doc_id", "item")
    )


def _count_shared_shingles(
    candidates: DataFrame, texts: DataFrame, shingles: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each candidate pair with the item's ``size`` and the number of ``shared`` shingles."""
    candidate_docs = bloom_semi_join(texts, candidates, "doc_id").select(
        "doc_id", _tokenize().alias("words")
    )
    shingle_array = F.concat(
        *(_shingles(F.lit(width), _join_words) for width in widths)
    )
    doc_shingles = apply_bloom_filter(
        candidate_docs.select("doc_id", F.explode(shingle_array).alias("shingle")),
        shingles,
        "shingle",
    )
    item_shingles = auto_salted_join(
        candidates, shingles.select("item", "size", "shingle"), "item"
    )
    shared_shingles = item_shingles.join(
        doc_shingles, ["doc_id", "shingle"], "left_semi"
    )
    return shared_shingles.groupBy("doc_id", "item", "size").agg(
        F.count("*").alias("shared")
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)


def _shingles(width: Column, encode: Callable[[Column], Column]) -> Column:
    """Return the distinct ``width``-word shingles of the ``words`` column, each mapped through ``encode``."""
    last_start = F.size("words") - width + 1
    starts = F.when(last_start >= 1, F.sequence(F.lit(1), last_start)).otherwise(
        F.array()
    )
    return F.array_distinct(
        F.transform(starts, lambda start: encode(F.slice("words", start, width)))
    )


def _join_words(run: Column) -> Column:
    return F.array_join(run, " ")
