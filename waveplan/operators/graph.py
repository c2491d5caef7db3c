"""Graph traversals over *links*: directed edges from ``source`` to ``dependent``.

Depth is unbounded. Each pass is a few equi-joins and aggregations checkpointed to shared storage,
so query plans stay short and a lost executor costs at most one pass. The edges of hubs (high-degree
nodes) are salted, or joined in a way that lets adaptive query execution split the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, repeat
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.operators import skew
from waveplan.session import checkpoint_to_storage

ENDPOINT_COLUMNS = ("source", "dependent")

# Double the jump length only if the self-join fits the per-edge or the absolute row budget, whichever is larger.
STRIDE_ROWS_PER_LINK = 4
STRIDE_ROWS_IN_ANY_CASE = 1_000_000
STEPS_PER_PASS = 5


def get_nodes(links: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``node``."""
    return links.select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias("node")).distinct()


def compute_degrees(links: DataFrame) -> DataFrame:
    """Return each ``node``'s out-degree (``starting``) and in-degree (``ending``)."""
    is_source = F.col("end") == "source"
    endpoints = links.unpivot([], ENDPOINT_COLUMNS, "end", "node")
    return endpoints.groupBy("node").agg(
        F.count_if(is_source).alias("starting"), F.count_if(~is_source).alias("ending")
    )


def reverse_edges(links: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return links.select(
        F.col("dependent").alias("source"), F.col("source").alias("dependent")
    )


def find_hubs(links: DataFrame, size: int) -> DataFrame | None:
    """Find high-degree nodes with `skew.find_hot_keys`; return None if all ``size`` edges fit in one task."""
    if size <= skew.ROWS_PER_SALT:
        return None
    degrees = compute_degrees(links).withColumn(
        "links", F.greatest("starting", "ending")
    )
    return checkpoint_to_storage(skew.find_hot_keys(degrees, "node", "links"))


def label_endpoints(
    links: DataFrame,
    labels: DataFrame,
    label: str,
    how: str = "inner",
    hubs: DataFrame | None = None,
) -> DataFrame:
    """Join each endpoint ``node``'s ``label`` onto the edges as ``source_<label>`` and ``dependent_<label>``.

    The edges of ``hubs`` are salted to spread them across tasks.
    """
    for endpoint in ENDPOINT_COLUMNS:
        endpoint_labels = labels.select("node", label).toDF(
            endpoint, f"{endpoint}_{label}"
        )
        if hubs is None:
            links = links.join(endpoint_labels, endpoint, how)
        else:
            links = skew.salted_join(
                links,
                endpoint_labels,
                endpoint,
                hubs.withColumnRenamed("node", endpoint),
                how,
            )
    return links


def find_reachable_nodes(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return every ``node`` reachable per ``route`` with its minimum ``hops``, including the start nodes at 0 hops.

    This is the only result in this module that can outgrow the edge list, so use it only for exact counts on a reduced graph.
    """
    return _propagate(
        start_nodes,
        links,
        lambda df: df.groupBy("route", "node").agg(F.min("hops").alias("hops")),
    )


def propagate_min_label(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Return the minimum ``label`` among each ``node`` and its labelled ancestors."""

    def keep_min_label(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("node")
            .agg(F.min(F.struct("label", "hops")).alias("least"))
            .select("node", "least.*")
        )

    return _propagate(labels, links, keep_min_label).drop("hops")


def find_nearest_source(start_nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``nearest`` start node that reaches each ``node`` and its ``hops``; ties go to the smallest node."""

    def keep_nearest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("node")
            .agg(F.min(F.struct("hops", "nearest")).alias("best"))
            .select("node", "best.*")
        )

    return _propagate(
        start_nodes.select("node", F.col("node").alias("nearest")), links, keep_nearest
    )


def compute_depths(links: DataFrame) -> DataFrame:
    """Return the length of the longest path to each ``node`` as ``depth``; null on or downstream of a cycle."""
    longest_paths = _propagate(
        get_nodes(links),
        links,
        lambda df: df.groupBy("node").agg(F.max("hops").alias("hops")),
    )
    return longest_paths.withColumnRenamed("hops", "depth")


def find_cycle_candidates(links: DataFrame) -> DataFrame:
    """Return every ``node`` on a cycle, usually with few false positives.

    A node remains a candidate as long as walks of increasing length both start and end at it.
    """
    candidates = get_nodes(links)
    candidate_count = None
    for jump_table in _iter_jump_tables(links):
        candidates = checkpoint_to_storage(
            compute_degrees(jump_table.walks)
            .where(F.least("starting", "ending") > 0)
            .select("node")
        )
        previous_count = candidate_count
        candidate_count = candidates.count()
        if candidate_count == previous_count:
            break
    return candidates


def _propagate(
    seeds: DataFrame, links: DataFrame, keep_best: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Propagate the rows of ``seeds`` from their ``node`` along the edges, counting ``hops``.

    Each jump keeps a row and also forwards a copy, so all walks of up to ``radius`` edges are
    covered, and ``keep_best`` reduces the rows at each node. Long jumps are applied first, while
    there are still few rows. Only frontier rows take part in a pass, since every longer walk goes
    through one of them; the settled rows are merged back once, at the end of the pass.

    Final hop counts are contiguous, so the first gap signals convergence. Rows beyond the gap
    come from looping around a cycle indefinitely, and get null hops.
    """
    hops = F.col("hops")
    payload_columns = seeds.drop("node").columns
    best = seeds.withColumn("hops", F.lit(0).cast("long"))
    radius = 0
    for jump_tables in batched(_iter_jump_tables(links), STEPS_PER_PASS):
        frontier_cutoff = radius - jump_tables[0].length
        settled = best.where(hops <= frontier_cutoff)
        best = best.where(hops > frontier_cutoff)
        for jump_table in reversed(jump_tables):
            destination = F.struct(
                F.col("dependent").alias("node"),
                (hops + jump_table.length).alias("hops"),
            )
            expanded = jump_table.follow(best).select(
                *payload_columns, F.inline(F.array(F.struct("node", hops), destination))
            )
            best = keep_best(expanded.where(F.isnotnull("node")))
            radius += jump_table.length
        best = checkpoint_to_storage(
            best if frontier_cutoff < 0 else keep_best(best.unionByName(settled))
        )
        if not all(
            best.agg(F.count_if(hops == radius), F.count_if(hops == radius - 1)).first()
        ):
            return best.withColumn("hops", F.when(hops < radius, hops))
    return best


class _JumpTable(NamedTuple):
    """The node pairs connected by a walk of ``length`` edges, and the hot start nodes that need salting."""

    length: int
    walks: DataFrame
    hubs: DataFrame | None

    def follow(self, df: DataFrame) -> DataFrame:
        """Join each row to every ``dependent`` one jump from its ``node``, or to null if there is none."""
        walks = self.walks.withColumnRenamed("source", "node")
        if self.hubs is None:
            return df.join(walks, "node", "left")
        return skew.salted_join(walks, df, "node", self.hubs, "right")


def _iter_jump_tables(links: DataFrame) -> Iterator[_JumpTable]:
    """Yield jump tables of length 1, 2, 4, ... while walks of that length exist.

    Path doubling covers a chain of depth d in log d jumps. At a hub with high in-degree and
    out-degree the self-join would pair all of its edges, so the cost is estimated first. If it
    exceeds the budget, the last jump table is repeated instead.
    """
    length, walks = 1, checkpoint_to_storage(links)
    walk_count = walks.count()
    row_budget = max(walk_count * STRIDE_ROWS_PER_LINK, STRIDE_ROWS_IN_ANY_CASE)
    while walk_count:
        estimated_rows, hubs = _estimate_doubling_cost_and_hubs(walks, walk_count)
        if estimated_rows > row_budget:
            yield from repeat(_JumpTable(length, walks, hubs))
        yield _JumpTable(length, walks, hubs)
        length = 2 * length
        walks = checkpoint_to_storage(_double_walks(walks))
        walk_count = walks.count()


def _estimate_doubling_cost_and_hubs(
    walks: DataFrame, size: int
) -> tuple[float, DataFrame | None]:
    """Return an upper bound on the row count of the walks' self-join, and the start nodes that need salting."""
    if size**2 <= STRIDE_ROWS_IN_ANY_CASE:
        return size**2, None
    degrees = compute_degrees(walks)
    estimated_rows, max_out_degree = degrees.agg(
        F.sum(F.col("ending").cast("double") * F.col("starting")), F.max("starting")
    ).first()
    if max_out_degree <= skew.ROWS_PER_SALT:
        return estimated_rows, None
    return estimated_rows, checkpoint_to_storage(
        skew.find_hot_keys(degrees, "node", "starting")
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    joined = walks.withColumnRenamed("dependent", "via").join(
        walks.withColumnRenamed("source", "via"), "via"
    )
    return joined.select(*ENDPOINT_COLUMNS).distinct()
