"""Mix sources to target weights using whole documents, solving each source's token budget as a subset-sum problem.

A source's target is first filled with full epochs. For the remaining budget, its documents are counted by exact
length. The same fraction is sampled from every length, which preserves the length distribution, until about
`KNAPSACK_RESERVE` tokens remain. A bounded knapsack over the remaining counts then closes that gap. If it cannot,
the allocation is retried with a larger reserve, up to the whole budget, so the total is always the closest achievable.
Documents of the same length are selected in seeded random order.

No task loads all of a source's documents, only its length histogram with one row per distinct length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from math import gcd, sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.llm.corpus import draw, word_count
from waveplan.operators.skew import lookup_join, with_row_index
from waveplan.session import write_and_reread

KNAPSACK_RESERVE = 32_768

Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Return a weighting that looks up sources by name. Unlisted and null sources get ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(*map(F.lit, chain(*weights.items()))).cast(
            "map<string, double>"
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source"), F.lit(default))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_idx = (F.col("position") % len(weights)).cast("int")
        ranked_df = with_row_index(sources, F.asc_nulls_last("source"))
        return ranked_df.withColumn(
            "weight", F.get(F.lit(list(weights)), weight_idx)
        ).drop("position")

    return add_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    epochs: float = 1.0,
    max_epochs: int = 2,
    size: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in a weighted mix of sources.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source`` per document.
    Pass the result to `corpus.replicate_documents` to build the mixed corpus.

    The total budget is ``epochs`` times the corpus size, split across sources by weight. Each source is capped at
    ``max_epochs`` times its size, and the excess is redistributed to the others. ``size`` names a column of token
    counts; word counts are used by default.

    Null is treated as a separate source. A null or negative size counts as 0, and such documents are included once per
    full epoch. Sources with no tokens or no weight contribute nothing. Duplicate rows are counted separately. If no
    subset of documents meets a target exactly, the closest total is used, with ties going to the smaller one.
    """
    token_count = (
        word_count() if size is None else F.greatest(F.col(size).cast("long"), F.lit(0))
    )
    doc_sizes = write_and_reread(
        docs.select("doc_id", "source", token_count.alias("size")).where(
            F.isnotnull("doc_id")
        )
    )
    sources = write_and_reread(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    return sample_to_targets(
        doc_sizes, allocate_budget(weighting(sources), epochs, max_epochs), seed
    )


def allocate_budget(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column from ``source_size`` and ``weight``, redistributing until no source exceeds its cap."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = max_epochs * F.col("source_size")
    tokens_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = tokens_per_weight * weight >= cap
        total_size, capped_tokens, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(tokens_per_weight * weight, cap.cast("double"))
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (epochs * total_size - (capped_tokens or 0)) / uncapped_weight,
        )
        prev_num_capped = num_capped


def sample_to_targets(
    doc_sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample rows of ``doc_id``, ``source`` and ``size`` to meet the ``target`` of each ``source``."""
    ranked_df = with_row_index(doc_sizes, "source", "size", draw("mix", seed), "doc_id")
    length_counts = ranked_df.groupBy(F.struct("source").alias("key"), "size")
    length_counts = length_counts.agg(
        F.count("*").alias("documents"), F.min("position").alias("first")
    )
    length_counts = length_counts.join(
        targets.select(F.struct("source").alias("key"), "source_size", "target"), "key"
    )

    def plan_source(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        source_size = histogram["source_size"][0].as_py()
        target = histogram["target"][0].as_py()
        full_epochs, budget = (
            divmod(round(target), source_size) if source_size else (0, 0)
        )
        selected = choose_counts(
            histogram["size"].to_pylist(),
            histogram["documents"].to_pylist(),
            budget,
            seed,
        )
        full_epochs = pa.array([full_epochs] * len(histogram), pa.int64())
        return histogram.append_column("whole", full_epochs).append_column(
            "chosen", pa.array(selected, pa.int64())
        )

    plan_df = length_counts.groupBy("key").applyInArrow(
        plan_source,
        f"{length_counts.schema.toNullable().toDDL()}, whole long, chosen long",
    )
    plan_df = plan_df.withColumn("key", F.struct("key.source", "size")).drop("size")
    joined_df = lookup_join(
        ranked_df.withColumn("key", F.struct("source", "size")),
        plan_df,
        "key",
        "documents",
    )
    copies = F.col("whole") + (
        F.col("position") < F.col("first") + F.col("chosen")
    ).cast("long")
    sampled_tokens = (F.col("size") * copies).alias("taken")
    return joined_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_tokens,
        copies.alias("copies"),
        "source",
    )


def choose_counts(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int = 0
) -> list[int]:
    """Return how many documents to select per length for the total closest to ``budget``. Lengths must be ascending."""
    # Every total is a multiple of the GCD, so the multiple closest to the budget is the best possible result.
    divisor = gcd(*lengths) or 1
    ideal_total = (budget + (divisor - 1) // 2) // divisor * divisor
    reserve, candidates = KNAPSACK_RESERVE, {}
    while True:
        selected = _allocate_proportionally(lengths, counts, max(0, budget - reserve))
        remaining_counts = [count - used for count, used in zip(counts, selected)]
        for length_idx, count in _solve_knapsack(
            lengths, remaining_counts, budget - sumprod(lengths, selected), seed
        ):
            selected[length_idx] += count
        candidates.setdefault(sumprod(lengths, selected), selected)
        if ideal_total in candidates or reserve >= budget:
            return candidates[
                min(candidates, key=lambda total: (abs(total - budget), total))
            ]
        reserve *= 4


def _allocate_proportionally(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> list[int]:
    """Select roughly the same fraction of documents from each length, using at most ``budget`` tokens."""
    total_tokens = sumprod(lengths, counts)
    selected = [0] * len(lengths)
    cumulative_tokens = 0
    allocated_tokens = 0
    for length_idx, length in reversed(list(enumerate(lengths))):
        if length:
            cumulative_tokens += length * counts[length_idx]
            selected[length_idx] = min(
                counts[length_idx],
                (cumulative_tokens * budget // total_tokens - allocated_tokens)
                // length,
            )
            allocated_tokens += length * selected[length_idx]
    return selected


def _solve_knapsack(
    lengths: Sequence[int], counts: Sequence[int], budget: int, seed: int
) -> Iterator[tuple[int, int]]:
    """Yield the knapsack items, as (length index, document count), whose token total is closest to ``budget``.

    Each level from `_knapsack_levels` has a dynamic programming table, initialized with the reachable sums of the next
    coarser level. For backtracking, the table records the item that first reached each new sum.
    """
    reachable_sums = np.zeros(1, np.int64)
    dp_tables = []
    for level, (low, high, items) in reversed(
        list(enumerate(_knapsack_levels(lengths, counts, budget)))
    ):
        reachable = np.zeros(high - low + 1, bool)
        backpointers = np.full(high - low + 1, -1, np.int32)
        reachable[2 * reachable_sums[2 * reachable_sums >= low] - low] = True
        for item_idx in np.random.default_rng(seed).permutation(len(items)):
            if level == 0 and reachable[budget - low]:
                break
            tokens = lengths[items[item_idx][0]] * items[item_idx][1]
            newly_reachable = reachable[:-tokens] & ~reachable[tokens:]
            backpointers[tokens:][newly_reachable] = item_idx
            reachable[tokens:] |= newly_reachable
        reachable_sums = np.flatnonzero(reachable) + low
        dp_tables.append((low, items, backpointers))
    remaining = int(reachable_sums[np.abs(reachable_sums - budget).argmin()])
    for level, (low, items, backpointers) in enumerate(reversed(dp_tables)):
        while backpointers[remaining - low] >= 0:
            length_idx, count = items[backpointers[remaining - low]]
            yield length_idx, count << level
            remaining -= lengths[length_idx] * count
        remaining //= 2


def _knapsack_levels(
    lengths: Sequence[int], counts: Sequence[int], budget: int
) -> Iterator[tuple[int, int, list]]:
    """Yield (minimum sum, maximum sum, items) for each level, where level k selects documents in groups of 2**k.

    While sums are large, one or two documents of each length stay at the current level and the rest are paired, which
    halves the sums. Table size therefore depends on the lengths rather than the budget. The last level uses binary
    splitting: the remaining counts become items of size 1, 2, 4 and so on, which can combine into any smaller count.
    """
    slack = max(min(budget, max(lengths, default=0)), budget - sumprod(lengths, counts))
    low = budget - slack
    high = budget + slack
    max_tokens = 2 * budget
    while low > KNAPSACK_RESERVE:
        unpaired_counts = [
            min(count, 2 - count % 2) if length else 0
            for length, count in zip(lengths, counts)
        ]
        low = max(0, low - sumprod(lengths, unpaired_counts))
        yield low, high, [
            (length_idx, 1)
            for length_idx, count in enumerate(unpaired_counts)
            for _ in range(count)
        ]
        counts = [
            (count - unpaired) // 2 for count, unpaired in zip(counts, unpaired_counts)
        ]
        low = low // 2
        high = high // 2
        max_tokens = max_tokens // 2
    items = []
    for length_idx, (length, count) in enumerate(zip(lengths, counts)):
        remaining = min(count, max_tokens // length) if length else 0
        item_size = 1
        while remaining:
            items.append((length_idx, min(item_size, remaining)))
            remaining = remaining - items[-1][1]
            item_size = 2 * item_size
    yield 0, high, items
