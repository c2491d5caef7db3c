"""Partition an ordered corpus into shards, minimizing the largest shard without splitting any group.

The minimum feasible capacity is found by binary search with a greedy feasibility check. Groups are never collected
to the driver. The search runs on a histogram: the total sizes of a few thousand group key ranges. It first assumes
that a multi-group range can be split anywhere, a relaxation that can only lower the capacity. Spark then refines
only the ranges that contain a cut, and the search repeats until every cut lies on a group boundary. The resulting
plan is both feasible and optimal. The histogram grows with the number of shards, not with the corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.llm.corpus import draw, quoted_columns
from waveplan.operators.skew import lookup_join
from waveplan.session import write_and_reread, write_parquet

FIRST_BITS, FINER_BITS = 12, 8
BUCKET_BYTES = 64 * 2**20
MIN_BUCKETS = 4_096


@dataclass(frozen=True)
class ShardPlan:
    """The minimized size of the largest shard, and the first group key of every shard except the first."""

    capacity: int
    first_keys: tuple[int, ...]

    def shard_of(self, key: Column) -> Column:
        """Return an expression that maps a group key to its shard index."""

        def build_search_expr(low: int, high: int) -> Column:
            if low == high:
                return F.lit(low)
            mid = (low + high) // 2
            return F.when(
                key < self.first_keys[mid], build_search_expr(low, mid)
            ).otherwise(build_search_expr(mid + 1, high))

        return build_search_expr(0, len(self.first_keys))


def text_key(seed: int = 0) -> Column:
    """Return a seeded hash of the text. As a group key, it co-locates identical texts and shuffles the corpus."""
    return F.xxhash64(F.lit(seed), "text")


def text_size() -> Column:
    """Return the text's UTF-8 byte length plus one for a separator, so a null or empty text has size 1."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int = 16,
    group_key: Column | None = None,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Append ``group_key``, ``size``, ``shard`` and ``slot`` to every row, replacing columns of the same name.

    Rows with the same integer ``group_key`` stay together, and shards are ranges of that key. The defaults are
    `text_key` and `text_size`. A null key is treated as 0, and a size that is null or below 1 as 1.

    ``slot`` is the zero-based row index within a shard, in a seeded random order of ``doc_id``. Duplicate rows and
    rows with a null id each get a slot. Trailing shards are empty only if there are fewer groups than shards. The
    input is scanned twice and shuffled once, into buckets (``lane``) of consecutive slots, so that numbering a very
    large group is spread over many tasks.
    """
    payload_df = docs.drop("group_key", "size", "shard", "slot")
    keyed_df = docs.select(
        F.struct(*quoted_columns(payload_df)).alias("own"),
        F.coalesce(
            (text_key(seed) if group_key is None else group_key).cast("long"), F.lit(0)
        ).alias("group_key"),
        F.greatest(
            (text_size() if size is None else size).cast("long"), F.lit(1)
        ).alias("size"),
        draw("slot", seed).alias("draw"),
    )
    sizes_df = write_and_reread(keyed_df.drop("own"))
    plan = plan_shards(sizes_df, num_shards)

    buckets_per_shard = (
        max(MIN_BUCKETS // num_shards, plan.capacity // BUCKET_BYTES) + 1
    )
    shard = plan.shard_of(F.col("group_key"))
    bucket = F.col("shard") * buckets_per_shard + F.floor(
        F.col("draw") * buckets_per_shard
    )
    counts_df = (
        sizes_df.withColumn("shard", shard)
        .groupBy("shard", bucket.alias("lane"))
        .count()
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - F.col("count")
    offsets_df = counts_df.select("lane", "count", preceding_rows.alias("offset"))
    bucketed_df = lookup_join(
        keyed_df.withColumn("shard", shard).withColumn("lane", bucket),
        offsets_df,
        "lane",
        "count",
    )
    slot = (
        F.col("offset")
        + F.row_number().over(Window.partitionBy("lane").orderBy("draw", "group_key"))
        - 1
    )
    return bucketed_df.select("own.*", "group_key", "size", "shard", slot.alias("slot"))


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory, partitioned as ``shard=<n>`` with files in slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_parquet(sorted_df.write.partitionBy("shard"), output_dir)


def plan_shards(sizes_df: DataFrame, num_shards: int) -> ShardPlan:
    """Compute minimax shard boundaries from ``group_key`` and a positive ``size``. Scans the input a few times."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    ranges = _aggregate_ranges(sizes_df.withColumn("shift", F.lit(64 - FIRST_BITS)))
    if not ranges:
        return ShardPlan(0, ())
    while True:
        layout = _RangeLayout(ranges)
        capacity = layout.least_capacity(num_shards)
        cuts = layout.cut(num_shards, capacity)
        if not layout.entered:
            return ShardPlan(capacity, tuple(layout.key_at(cut) for cut in cuts))
        ranges = sorted(
            {*ranges, *_split_ranges(sizes_df, layout.entered)} - layout.entered
        )


class _KeyRange(NamedTuple):
    """An inclusive range of group keys and the total size of its groups."""

    first: int
    last: int
    size: int


class _RangeLayout:
    """Key ranges addressed by cumulative size offset. ``entered`` holds the ranges assumed to be splittable."""

    def __init__(self, ranges: Sequence[_KeyRange]) -> None:
        self.ranges = ranges
        self.edges = list(
            accumulate((key_range.size for key_range in ranges), initial=0)
        )
        self.total = self.edges[-1]
        self.entered: set[_KeyRange] = set()

    def least_capacity(self, num_shards: int) -> int:
        """Return the minimum capacity at which greedy packing fits all ranges into the shards."""

        def is_feasible(capacity: int) -> bool:
            offset = 0
            for _ in range(num_shards):
                offset = self._edge_near(offset + capacity, after=False)
            return offset == self.total

        capacity = bisect_left(range(self.total), True, key=is_feasible)
        self.entered.clear()
        return capacity

    def cut(self, num_shards: int, capacity: int) -> list[int]:
        """Return the start offset of every shard except the first.

        Greedy packing from the start gives each cut its upper bound, and packing from the end its lower bound. Within
        those bounds, the cut is placed closest to an even split, because greedy packing alone would leave all spare
        capacity in the last shards.
        """
        lower_bounds = [self.total]
        for _ in range(num_shards - 1):
            lower_bounds.append(
                self._edge_near(lower_bounds[-1] - capacity, after=True)
            )
        oversized = [
            (edge, key_range)
            for edge, key_range in zip(self.edges, self.ranges)
            if key_range.size * num_shards > self.total
        ]
        self.entered.update(
            key_range for _, key_range in oversized if key_range.first != key_range.last
        )

        cuts, offset = [], 0
        for remaining_shards in range(num_shards - 1, 0, -1):
            remaining_oversized = [
                key_range.size for edge, key_range in oversized if edge >= offset
            ]
            even_split = offset + (
                self.total - offset - sum(remaining_oversized)
            ) // max(1, remaining_shards + 1 - len(remaining_oversized))
            target = min(
                self._edge_near(even_split, False),
                self._edge_near(even_split, True),
                key=lambda edge: abs(edge - even_split),
            )
            if target > (
                max_target := self.edges[max(0, len(self.ranges) - remaining_shards)]
            ):
                self.entered.update(
                    key_range
                    for key_range in self.ranges[-remaining_shards:]
                    if key_range.first != key_range.last
                )
                target = max_target
            min_offset = max(
                lower_bounds[remaining_shards], self._edge_near(offset + 1, after=True)
            )
            offset = min(
                max(target, min_offset), self._edge_near(offset + capacity, after=False)
            )
            if offset == self.total:
                break
            cuts.append(offset)
        return cuts

    def key_at(self, edge: int) -> int:
        """Return the first group key after a range boundary."""
        return self.ranges[bisect_left(self.edges, edge)].first

    def _edge_near(self, offset: int, after: bool) -> int:
        """Return the nearest offset at or before this one (at or after, with ``after``) not known to split a group."""
        offset = min(max(offset, 0), self.total)
        index = bisect_right(self.edges, offset) - 1
        if self.edges[index] == offset:
            return offset
        key_range = self.ranges[index]
        if key_range.first == key_range.last:
            return self.edges[index + after]
        self.entered.add(key_range)
        return offset


def _split_ranges(
    sizes_df: DataFrame, ranges: Collection[_KeyRange]
) -> list[_KeyRange]:
    """Split each range on the bits that follow the common prefix of its keys."""
    suffix_bits = {
        key_range: (key_range.first ^ key_range.last).bit_length()
        for key_range in ranges
    }
    prefixes = [
        (bits, key_range.first >> bits, max(0, bits - FINER_BITS))
        for key_range, bits in suffix_bits.items()
    ]
    prefixes_df = sizes_df.sparkSession.createDataFrame(
        prefixes, "bits int, prefix long, shift int"
    )
    candidates_df = sizes_df.withColumn(
        "bits", F.explode(F.lit(sorted(set(suffix_bits.values()))))
    )
    candidates_df = candidates_df.withColumn(
        "prefix", F.expr("shiftright(group_key, bits)")
    )
    return _aggregate_ranges(
        candidates_df.join(F.broadcast(prefixes_df), ["bits", "prefix"])
    )


def _aggregate_ranges(sizes_df: DataFrame) -> list[_KeyRange]:
    """Aggregate keys that differ only in their lowest ``shift`` bits into sorted ranges."""
    grouped = sizes_df.groupBy("shift", F.expr("shiftright(group_key, shift)"))
    totals = grouped.agg(
        F.min("group_key"), F.max("group_key"), F.sum("size")
    ).collect()
    return sorted(_KeyRange(*row[2:]) for row in totals)
