"""Exact aggregates over each object's descendants, without materializing the transitive closure.

The graph is reduced in three ways before traversal. Subtrees are *pruned* and their totals rolled up into the parent
node. Where distances do not matter, each strongly connected component is *collapsed* into a representative node.
Origins with the same direct dependents share one *route*, which is traversed once. The cost of a hub or a cycle
therefore scales with its edge count rather than with the number of node pairs it connects.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waveplan.operators import components, graph, skew
from waveplan.operators.graph import ENDPOINT_COLUMNS
from waveplan.operators.prefilter import bit_mask
from waveplan.session import checkpoint_to_storage, write_and_reread

# Prune one level of leaves at a time while both the fraction of edges removed and the edge count exceed these thresholds.
FOLD_SHARE, FOLD_FROM_LINKS = 0.05, 10_000
# Up to this many edges connect at most a million pairs, which is faster to enumerate than to detect the cycles.
COLLAPSE_FROM_LINKS = 1_000


class ReducedGraph(NamedTuple):
    """A reduced graph and its reachability results.

    Attributes:
        folds: The edges into the pruned nodes, one DataFrame per level, starting from the leaves.
        cycles: Maps each collapsed ``node`` to its representative ``group``. None if cycle detection was skipped.
        routes: Maps each remaining ``origin`` with dependents to its ``route``.
        reached: Each remaining ``node`` reachable per ``route``, with the minimum ``hops`` from the route's origins.
    """

    folds: list[DataFrame]
    cycles: DataFrame | None
    routes: DataFrame
    reached: DataFrame


def reduce_graph(
    links: DataFrame, origins: DataFrame | None = None, keep_hops: bool = False
) -> ReducedGraph:
    """Reduce the graph and compute reachability from ``origins`` (default: all). ``links`` is read multiple times.

    Collapsing a cycle shortens the paths through it. ``keep_hops`` skips that step, so hop counts stay exact.
    """
    pruned_levels, links = _prune_trees(links)
    cycles, links = (None, links) if keep_hops else _collapse_cycles(links)
    origin_edges = links.withColumnRenamed("source", "origin")
    if origins is not None:
        origin_edges = origin_edges.join(origins, "origin", "left_semi")
    # Identify each set of dependents by a 128-bit digest to avoid collecting the set.
    digest = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "dependent")).alias(half)
            for half in ("high", "low")
        )
    )
    routes = checkpoint_to_storage(
        origin_edges.groupBy("origin").agg(digest.alias("route"))
    )
    first_hops = (
        routes.groupBy("route")
        .agg(F.min("origin").alias("origin"))
        .join(origin_edges, "origin")
    )
    reachable = graph.find_reachable_nodes(
        first_hops.select("route", F.col("dependent").alias("node")), links
    )
    return ReducedGraph(
        pruned_levels, cycles, routes, reachable.withColumn("hops", F.col("hops") + 1)
    )


def count_marked_descendants(
    reduced_graph: ReducedGraph, marked_nodes: DataFrame
) -> DataFrame:
    """Count the marked nodes reachable from each ``node``, including itself; nodes that reach none are omitted.

    Returns the count as ``marked`` and the hops to the ``farthest`` one, which is only valid with ``keep_hops``.
    """

    def add_hops(hops: Column) -> list[Column]:
        return [F.col("marked"), (F.col("farthest") + hops).alias("farthest")]

    def aggregate_totals(df: DataFrame, key: str = "node") -> DataFrame:
        return df.groupBy(key).agg(
            F.sum("marked").alias("marked"), F.max("farthest").alias("farthest")
        )

    node_totals = _roll_up_values(
        marked_nodes.selectExpr("node", "1L AS marked", "0L AS farthest"),
        reduced_graph,
        add_hops(F.lit(1)),
        aggregate_totals,
    )
    route_nodes = checkpoint_to_storage(
        reduced_graph.reached.join(node_totals, "node").select(
            "route", "node", *add_hops(F.col("hops"))
        )
    )

    # An origin on a cycle appears in its own route. It must not be counted twice or be its own farthest node.
    distance_rank = F.row_number().over(
        Window.partitionBy("route").orderBy(F.desc("farthest"), "node")
    )
    two_farthest = (
        route_nodes.withColumn("place", distance_rank)
        .where("place <= 2")
        .groupBy("route")
    )
    two_farthest = two_farthest.agg(
        F.collect_list(F.struct("node", "farthest")).alias("ends")
    )
    farthest_excluding_origin = F.filter("ends", lambda x: x["node"] != F.col("origin"))
    downstream_totals = reduced_graph.routes.join(
        aggregate_totals(route_nodes, "route").join(two_farthest, "route"), "route"
    ).select(
        F.col("origin").alias("node"),
        "marked",
        F.array_max(farthest_excluding_origin["farthest"]).alias("farthest"),
    )
    cyclic_origins = route_nodes.join(
        reduced_graph.routes.toDF("node", "route"), ["node", "route"], "left_semi"
    )
    double_count_offsets = cyclic_origins.select(
        "node", (-F.col("marked")).alias("marked")
    )
    return aggregate_totals(
        node_totals.unionByName(downstream_totals).unionByName(
            double_count_offsets, allowMissingColumns=True
        )
    )


def count_distinct_downstream(
    reduced_graph: ReducedGraph, node_values: DataFrame
) -> DataFrame:
    """Count the ``distinct`` values of ``number`` across each ``node`` and its descendants, omitting nodes with none.

    The numbers should be dense, because they are encoded as 64-bit bitmaps.
    """

    def merge_bitmaps(df: DataFrame, key: str = "node") -> DataFrame:
        return df.groupBy(key, "block").agg(F.bit_or("bits").alias("bits"))

    node_bitmaps = node_values.select(
        "node",
        F.shiftright("number", 6).alias("block"),
        bit_mask(F.col("number")).alias("bits"),
    )
    node_bitmaps = _roll_up_values(
        checkpoint_to_storage(merge_bitmaps(node_bitmaps)),
        reduced_graph,
        [F.col("block"), F.col("bits")],
        merge_bitmaps,
    )
    hot_keys = checkpoint_to_storage(
        skew.find_hot_keys(
            reduced_graph.reached.groupBy("node").count(), "node", "count"
        )
    )
    route_bitmaps = checkpoint_to_storage(
        merge_bitmaps(
            skew.salted_join(reduced_graph.reached, node_bitmaps, "node", hot_keys),
            "route",
        )
    )

    route_counts = route_bitmaps.groupBy("route").agg(
        F.sum(F.bit_count("bits")).alias("distinct")
    )
    routes = reduced_graph.routes.toDF("node", "route")
    joined_bitmaps = node_bitmaps.join(routes, "node").join(
        route_bitmaps.toDF("route", "block", "known"), ["route", "block"], "left"
    )
    joined_bitmaps = joined_bitmaps.unionByName(
        node_bitmaps.join(routes, "node", "left_anti"), allowMissingColumns=True
    )
    node_only_count = F.bit_count(
        F.col("bits").bitwiseAND(F.bitwise_not(F.zeroifnull("known")))
    )
    partial_counts = (
        routes.join(route_counts, "route")
        .select("node", "distinct")
        .union(joined_bitmaps.select("node", node_only_count))
    )
    return partial_counts.groupBy("node").agg(F.sum("distinct").alias("distinct"))


def _prune_trees(links: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Iteratively prune leaves with a single parent; return the pruned edges per level and the remaining edges."""
    pruned_levels, edge_count = [], links.count()
    while edge_count > FOLD_FROM_LINKS:
        leaves = (
            graph.compute_degrees(links)
            .where("starting = 0 AND ending = 1")
            .select(F.col("node").alias("dependent"))
        )
        leaf_edges = write_and_reread(links.join(leaves, "dependent", "left_semi"))
        if (leaf_count := leaf_edges.count()) <= edge_count * FOLD_SHARE:
            break
        pruned_levels.append(leaf_edges)
        links = write_and_reread(
            links.join(leaf_edges, "dependent", "left_anti").select(*ENDPOINT_COLUMNS)
        )
        edge_count = edge_count - leaf_count
    return pruned_levels, links


def _collapse_cycles(links: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Return the strongly connected components and the condensed edges.

    Each component's edges move to its representative, and the other members point only to that node.
    """
    if (edge_count := links.count()) <= COLLAPSE_FROM_LINKS:
        return None, links
    cycles = write_and_reread(components.find_strongly_connected_components(links))
    representatives = (
        F.coalesce(f"{endpoint}_group", endpoint).alias(endpoint)
        for endpoint in ENDPOINT_COLUMNS
    )
    condensed_edges = graph.label_endpoints(
        links, cycles, "group", "left", graph.find_hubs(links, edge_count)
    ).select(*representatives)
    return cycles, write_and_reread(
        condensed_edges.union(cycles).where("source != dependent").distinct()
    )


def _roll_up_values(
    values: DataFrame,
    reduced_graph: ReducedGraph,
    parent_columns: list[Column],
    aggregate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Roll up values from pruned subtrees into their parents, then move each cycle's values to its representative."""
    for leaf_edges in reduced_graph.folds:
        leaf_values = values.join(
            leaf_edges.withColumnRenamed("dependent", "node"), "node"
        )
        values = write_and_reread(
            aggregate(
                values.unionByName(
                    leaf_values.select(F.col("source").alias("node"), *parent_columns)
                )
            )
        )
    if reduced_graph.cycles is None:
        return values
    remapped = values.join(reduced_graph.cycles, "node", "left").withColumn(
        "node", F.coalesce("group", "node")
    )
    return write_and_reread(aggregate(remapped))
