"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Exact duplicates are collapsed first, so only distinct texts are banded. A bucket may still hold a third of the
corpus, so its candidate pairs are never enumerated:

1. The most central text in each bucket is chosen as its *pivot*. The members of all buckets that share a pivot form
   its *neighbourhood*, and are compared with the pivot only. This resolves near-duplicate clusters in linear time.
2. A member left unconnected to the pivot is flagged as ``stray``. It may still match another member, unless too many
   of its shingles are unique to it. This prunes texts that only share a passage, also in linear time.
3. The remaining unconnected members are compared with their whole neighbourhood, in tiles of bounded size that
   return only a spanning forest.

Any two similar texts that share a bucket therefore end up connected, regardless of the bucket size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, repeat

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.llm.corpus import select_texts_with_id
from waveplan.llm.per_text import map_texts, mix_bits, window_hashes, word_hashes
from waveplan.operators.components import find_connected_components
from waveplan.operators.graph import ENDPOINT_COLUMNS
from waveplan.operators.prefilter import bloom_semi_join
from waveplan.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from waveplan.session import write_and_reread

UNIVERSE_BITS = 21
SHINGLE_BATCH_SIZE = 2_048
# Approximate number of shingles per side of a tile, and the fixed overhead (in shingles) added for each text.
TILE_SHINGLES, TEXT_OVERHEAD = 200_000, 1_000


@dataclass(frozen=True)
class SimilarityRule:
    """Match criteria: two texts match if their shingle sets have a Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. A text shorter than a shingle is one shingle.
    The band count is chosen so that a pair exactly at the threshold is missed with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    rows_per_band: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.rows_per_band) < 1 or not (
            0 < self.percent <= 100 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Not a usable similarity rule: {self}")

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        collision_prob = (self.percent / 100) ** self.rows_per_band
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles in the text."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return a 64-bit hash of each distinct shingle."""
        hashes = np.sort(
            window_hashes(word_hashes(words), min(self.shingle_words, len(words)))
        )
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


class CirculantMinHash:
    """C-MinHash (Li and Li, 2022): derive a MinHash signature of any length from two permutations.

    The first permutation shuffles the set. Hash k is the minimum, over the shuffled set, of the second permutation
    circularly shifted by k.
    """

    def __init__(
        self, initial_perm: np.ndarray, circulant_perm: np.ndarray, num_hashes: int
    ) -> None:
        self.scatter = initial_perm
        self.shifts = sliding_window_view(
            np.concatenate([circulant_perm, circulant_perm[: num_hashes - 1]]),
            num_hashes,
        )

    @staticmethod
    def permutations(seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate the two permutations, 8 MB each."""
        rng = np.random.default_rng(seed)
        universe = np.arange(2**UNIVERSE_BITS, dtype=np.int32)
        return rng.permutation(universe), rng.permutation(universe)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty set of 64-bit hashes."""
        indices = self.scatter[(hashes >> np.uint64(64 - UNIVERSE_BITS)).view(np.int64)]
        starts = range(0, len(indices), SHINGLE_BATCH_SIZE)
        return np.min(
            [
                self.shifts[indices[start : start + SHINGLE_BATCH_SIZE]].min(axis=0)
                for start in starts
            ],
            axis=0,
        )


def group_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and only that document is kept.
    Every match is verified on the full shingle sets, and the threshold is inclusive. A text that is null or has no
    words matches nothing, not even another such text.
    """
    texts = select_texts_with_id(docs)
    sketches = write_and_reread(sketch(texts, rule))
    deduped = sketches.where("n_shingles > 0").groupBy("digest")
    deduped = deduped.agg(
        F.min("doc_id").alias("doc_id"),
        *(F.first(c).alias(c) for c in ("n_shingles", "buckets")),
    )

    members = write_and_reread(_build_neighbourhoods(deduped))
    texts = write_and_reread(bloom_semi_join(texts, members, "doc_id"))
    pivot_edges = write_and_reread(
        _find_similarity_edges(
            members.withColumn("probes", F.expr("doc_id = pivot")), texts, rule
        )
    )
    residual_edges = _find_similarity_edges(
        _find_unresolved_neighbourhoods(members, pivot_edges, texts, rule), texts, rule
    )
    return _assign_components(
        sketches.drop("buckets"), pivot_edges.unionByName(residual_edges)
    )


def sketch(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a ``digest`` of the words and the LSH ``buckets`` (one per band) per row."""
    permutations = texts.sparkSession.sparkContext.broadcast(
        CirculantMinHash.permutations(rule.seed)
    )
    num_hashes = rule.bands * rule.rows_per_band

    def make_sketcher():
        minhash = CirculantMinHash(*permutations.value, num_hashes)
        positions = np.arange(num_hashes, dtype=np.uint64) << np.uint64(32)

        def sketch_text(text: bytes) -> tuple:
            words = text.lower().split()
            if not words:
                return 0, None, None
            hashes = rule.shingle_hashes(words)
            values = mix_bits(
                mix_bits(minhash.signature(hashes).astype(np.uint64) + positions)
            )
            buckets = values.reshape(-1, rule.rows_per_band).sum(axis=1)
            return (
                len(hashes),
                xxhash.xxh3_128_digest(b" ".join(words)),
                buckets.view(np.int64),
            )

        return sketch_text

    sketch_col = map_texts(
        "text", make_sketcher, "n_shingles long, digest binary, buckets array<long>"
    )
    return texts.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _build_neighbourhoods(sketches: DataFrame) -> DataFrame:
    """Return one row per ``pivot`` and ``doc_id`` in its buckets, with ``n_shingles`` and the pivot's ``rank``.

    A pivot is a member of its own neighbourhood. Texts in larger buckets are more central and get a lower rank,
    which favours the original text in a cluster of variants.
    """
    banded = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    collisions = with_group_aggregates(banded, "bucket", having="group_rows > 1")
    rank = -F.sum("group_rows").over(Window.partitionBy("doc_id"))
    collisions = write_and_reread(
        collisions.select("bucket", "doc_id", "n_shingles", rank.alias("rank"))
    )
    with_pivot = with_group_aggregates(
        collisions, "bucket", F.min(F.struct("rank", "doc_id")).alias("leader")
    )
    return with_pivot.select(
        F.col("leader.doc_id").alias("pivot"), "leader.rank", "doc_id", "n_shingles"
    ).distinct()


def _find_unresolved_neighbourhoods(
    members: DataFrame, pivot_edges: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return the neighbourhoods that have a member not connected to the pivot, excluding the pivots themselves.

    ``probes`` flags the unconnected members that could still have a match. A text's ``anchor`` is the most central
    pivot it matches, so texts with the same anchor are already connected.
    """
    matches = (
        pivot_edges.toDF("pivot", "doc_id").distinct().withColumn("linked", F.lit(True))
    )
    is_linked = F.coalesce("linked", F.col("doc_id") == F.col("pivot"))
    anchor = F.min(F.when(is_linked, F.struct("rank", "pivot"))).over(
        Window.partitionBy("doc_id")
    )["pivot"]
    annotated = members.join(matches, ["pivot", "doc_id"], "left")
    annotated = write_and_reread(
        annotated.withColumns(
            {"linked": is_linked, "anchor": F.coalesce(anchor, "doc_id")}
        )
    )
    unresolved = with_group_aggregates(
        annotated,
        "pivot",
        F.expr("max(anchor) FILTER (WHERE doc_id = pivot) AS home"),
        F.expr("min(anchor) FILTER (WHERE NOT linked) AS low"),
        F.expr("max(anchor) FILTER (WHERE NOT linked) AS high"),
        F.min("n_shingles").alias("smallest"),
        having="group_rows > 2 AND (low != home OR high != home)",
    ).where("doc_id != pivot")
    is_unconnected = F.expr("NOT linked AND anchor != home").alias("stray")
    unresolved = write_and_reread(
        unresolved.select("pivot", "doc_id", "n_shingles", "smallest", is_unconnected)
    )

    with_counts = unresolved.join(
        _count_unique_shingles(bloom_semi_join(texts, unresolved, "doc_id"), rule),
        "doc_id",
        "left",
    )
    max_intersection = F.col("n_shingles") - F.coalesce("unique", F.lit(0))
    min_union = F.col("n_shingles") + F.greatest(
        F.col("smallest") - max_intersection, F.lit(0)
    )
    is_probe = F.col("stray") & (100 * max_intersection >= rule.percent * min_union)
    return write_and_reread(
        with_counts.select("pivot", "doc_id", "n_shingles", is_probe.alias("probes"))
    )


def _count_unique_shingles(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Count the shingles that are ``unique`` to each ``doc_id`` among these texts, omitting documents with none."""

    def hash_text(text: bytes) -> np.ndarray:
        return rule.shingle_hashes(text.lower().split()).view(np.int64)

    hashes = map_texts("text", lambda: hash_text, "array<long>")
    by_shingle = texts.select("doc_id", F.explode(hashes).alias("shingle")).groupBy(
        "shingle"
    )
    by_shingle = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    return (
        by_shingle.where("doc_id = last")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unique"))
    )


def _find_similarity_edges(
    members: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return (``probe``, ``target``) edges connecting each member flagged ``probes`` to all its similar neighbours."""
    weight = (F.col("n_shingles") + TEXT_OVERHEAD) / TILE_SHINGLES
    grid = with_group_aggregates(
        members.select("pivot", "doc_id", "n_shingles", "probes"),
        "pivot",
        F.ceil(F.sum(F.when(F.col("probes"), F.least(weight, F.lit(1.0))))).alias(
            "rows"
        ),
        F.ceil(F.sum(F.least(weight, F.lit(1.0)))).alias("columns"),
        having="rows > 0",
    )

    def hash_index(size_col: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), size_col)

    def all_indices(size_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(size_col) - 1)

    def assign_tile(row: Column, column: Column, is_target: bool) -> Column:
        return F.struct(
            row.alias("row"),
            column.alias("column"),
            F.lit(is_target).alias("is_target"),
        )

    probe_tiles = F.transform(
        all_indices("columns"),
        lambda column: assign_tile(hash_index("rows"), column, False),
    )
    target_tiles = F.transform(
        all_indices("rows"), lambda row: assign_tile(row, hash_index("columns"), True)
    )
    assignments = F.concat(
        F.when(F.col("probes"), probe_tiles).otherwise(F.array()),
        F.when(F.col("doc_id") != F.col("pivot"), target_tiles).otherwise(F.array()),
    )
    replicated = grid.join(texts, "doc_id").select(
        "pivot", F.inline(assignments), "doc_id", F.col("text").cast("binary")
    )
    tiles = replicated.repartition("pivot", "row", "column").sortWithinPartitions(
        replicated.columns[:-1]
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(map(lambda value: value.as_py(), c) for c in batch.columns)
            )
        )
        edges = (
            edge
            for _, tile in groupby(rows, lambda row: row[:3])
            for edge in _tile_spanning_forest(tile, rule)
        )
        for chunk in batched(edges, 10_000):
            yield pa.record_batch(
                [pa.array(ids, pa.int64()) for ids in zip(*chunk)],
                names=["probe", "target"],
            )

    return tiles.mapInArrow(compare_tiles, "probe long, target long")


def _tile_spanning_forest(
    tile: Iterable[tuple], rule: SimilarityRule
) -> Iterator[tuple[int, int]]:
    """Yield a tile's spanning forest edges by buffering its probes, which must come first, and streaming its targets."""
    shingle_ids: dict[tuple, int] = {}
    probe_ids = []
    probe_sets = []
    flat_shingles = None
    for *_, is_target, doc_id, text in tile:
        shingles = rule.shingles(text)
        if not shingles:
            continue
        if not is_target:
            probe_ids.append(doc_id)
            probe_sets.append(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in shingles
                ]
            )
            continue
        if not probe_ids:
            return
        if flat_shingles is None:
            flat_shingles = np.concatenate(probe_sets)
            sizes = np.array([len(s) for s in probe_sets])
            roots = np.arange(len(probe_ids))
        in_target = np.zeros(len(shingle_ids) + 1, bool)
        in_target[list(map(shingle_ids.get, shingles, repeat(-1)))] = True
        overlap = np.add.reduceat(
            in_target[flat_shingles], sizes.cumsum() - sizes, dtype=np.int64
        )
        matches = np.flatnonzero(
            100 * overlap >= rule.percent * (sizes + len(shingles) - overlap)
        )
        if len(matches):
            matched_roots, first_indices = np.unique(roots[matches], return_index=True)
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
            yield from (
                (probe_ids[i], doc_id)
                for i in matches[first_indices]
                if probe_ids[i] != doc_id
            )


def _assign_components(sketches: DataFrame, links: DataFrame) -> DataFrame:
    """Find the connected components and propagate each text's component ID to its exact duplicates."""
    components = write_and_reread(
        find_connected_components(links.toDF(*ENDPOINT_COLUMNS))
    )
    min_ids = with_group_aggregates(
        components, "group", F.min("node").alias("least")
    ).select("node", "least")
    non_empty = sketches.where("n_shingles > 0")
    empty = sketches.where("n_shingles = 0")
    deduped = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    duplicates = deduped.join(min_ids, "node", "left").where(
        "copies > 1 OR least IS NOT NULL"
    )
    duplicates = write_and_reread(
        duplicates.select(
            "digest", "copies", F.coalesce("least", "node").alias("least")
        )
    )
    assigned = salted_join(
        non_empty,
        duplicates,
        "digest",
        find_hot_keys(duplicates, "digest", "copies"),
        "left",
    )
    component_id = F.coalesce("least", "doc_id")
    return assigned.unionByName(empty, allowMissingColumns=True).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )
