"""Cutover batches: community detection that groups objects that are queried together or depend on each other."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waveplan.operators.access import with_full_name
from waveplan.operators.components import resolve_merges, label_components
from waveplan.operators.graph import ENDPOINT_COLUMNS, label_endpoints
from waveplan.operators.skew import prepare_for_skew_join
from waveplan.session import checkpoint_to_storage, write_and_reread

VOLUME_COLUMNS = ("source_volume", "dependent_volume")


def assign_cutover_batches(
    accesses: DataFrame, links: DataFrame, link_weight: int = 2, min_pull: float = 0.1
) -> DataFrame:
    """Return the batch ID (smallest member name) and batch size for every accessed or linked object.

    Edges are weighted by the queries that read both objects; a dependency link counts as ``link_weight``
    queries. In each iteration, every batch merges with its best neighbour, ranked by the edge weight in
    excess of what their volumes would give by chance (the modularity gain). Merging stops only when no
    gain exceeds ``min_pull`` times the smaller batch's volume. A table that everybody reads, such as a
    calendar, has no gain with any neighbour, so it does not merge the whole warehouse into one batch.
    """
    edges = write_and_reread(_build_weighted_edges(accesses, links, link_weight))
    endpoints = edges.select(
        F.explode(F.array(*ENDPOINT_COLUMNS)).alias("node"), "weight"
    )
    singleton_batches = endpoints.groupBy("node", F.col("node").alias("group")).agg(
        F.sum("weight").cast("double").alias("volume")
    )
    merges = [write_and_reread(singleton_batches)]
    total_volume = merges[0].agg(F.sum("volume")).first()[0] or 1.0
    for iteration in count():
        edges = _get_inter_batch_edges(edges, merges[-1])
        if iteration:
            edges = write_and_reread(
                edges.groupBy(*ENDPOINT_COLUMNS, *VOLUME_COLUMNS).agg(
                    F.sum("weight").alias("weight")
                )
            )
        best_neighbors = checkpoint_to_storage(
            _find_best_neighbors(edges, total_volume, min_pull)
        )
        if best_neighbors.isEmpty():
            break
        merges.append(write_and_reread(_merge_batches(merges[-1], best_neighbors)))
    return label_components(resolve_merges(merges), "batch")


def _build_weighted_edges(
    accesses: DataFrame, links: DataFrame, link_weight: int
) -> DataFrame:
    """Build undirected weighted edges from co-accessed objects and dependency links.

    Each query connects its objects in a pseudo-randomly ordered path rather than a clique. Its total
    weight therefore grows linearly with its object count, and over many queries every pair of objects
    is equally likely to be connected. The last object in a path gets a zero-weight self-loop.
    """
    reads = with_full_name(accesses).select("query_id", "full_name").distinct()
    null_query_key = F.when(F.isnull("query_id"), F.col("full_name"))
    query_window = Window.partitionBy("query_id", null_query_key).orderBy(
        F.xxhash64("query_id", "full_name"), "full_name"
    )
    co_access_edges = reads.withColumn(
        "next", F.lead("full_name").over(query_window)
    ).select(
        F.col("full_name").alias("source"),
        F.coalesce("next", "full_name").alias("dependent"),
        F.isnotnull("next").cast("long").alias("weight"),
    )
    edge_key = (
        F.least(*ENDPOINT_COLUMNS).alias("source"),
        F.greatest(*ENDPOINT_COLUMNS).alias("dependent"),
    )
    dependency_edges = links.withColumn("weight", F.lit(link_weight))
    return (
        co_access_edges.unionByName(dependency_edges)
        .groupBy(*edge_key)
        .agg(F.sum("weight").alias("weight"))
    )


def _get_inter_batch_edges(edges: DataFrame, batches: DataFrame) -> DataFrame:
    """Map edge endpoints to their batches and drop intra-batch edges. A batch's volume is its weighted degree."""
    labelled = label_endpoints(
        edges, batches.withColumn("batch", F.struct("group", "volume")), "batch"
    )
    min_batch = F.least("source_batch", "dependent_batch")
    max_batch = F.greatest("source_batch", "dependent_batch")
    relabelled = labelled.select(
        min_batch["group"],
        max_batch["group"],
        min_batch["volume"],
        max_batch["volume"],
        "weight",
    )
    return relabelled.toDF(*ENDPOINT_COLUMNS, *VOLUME_COLUMNS, "weight").where(
        F.col("source") != F.col("dependent")
    )


def _find_best_neighbors(
    edges: DataFrame, total_volume: float, min_pull: float
) -> DataFrame:
    source_volume, dependent_volume = map(F.col, VOLUME_COLUMNS)
    modularity_gain = F.col("weight") - source_volume * dependent_volume / total_volume
    directed_pairs = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("partner"))
        for a, b in (ENDPOINT_COLUMNS, ENDPOINT_COLUMNS[::-1])
    ]
    candidates = edges.where(
        modularity_gain > min_pull * F.least(source_volume, dependent_volume)
    ).select("*", F.inline(F.array(*directed_pairs)))
    rank_key = F.struct(
        modularity_gain / F.sqrt(source_volume * dependent_volume),
        F.xxhash64(*ENDPOINT_COLUMNS),
        "partner",
    )
    return candidates.groupBy("node").agg(F.max(rank_key)["partner"].alias("partner"))


def _merge_batches(batches: DataFrame, best_neighbors: DataFrame) -> DataFrame:
    """Merge each batch into the mutual pair that ends its chain of best neighbours, using pointer jumping."""
    two_hop = best_neighbors.toDF("node", "near").join(
        best_neighbors.toDF("near", "far"), "near"
    )
    is_mutual = F.col("node") == F.col("far")
    pointers = two_hop.select(
        "node",
        F.when(is_mutual, F.least("near", "far")).otherwise(F.col("far")),
        is_mutual,
    )
    pointers = pointers.toDF("node", "via", "arrived")
    while True:
        jumped = pointers.select("node", "via").join(
            pointers.toDF("via", "further", "arrived"), "via"
        )
        pointers = write_and_reread(
            jumped.select("node", F.col("further").alias("via"), "arrived")
        )
        if pointers.where("NOT arrived").isEmpty():
            break
    old_batches = batches.select(F.col("group").alias("node"), "volume").distinct()
    group = F.coalesce("via", "node").alias("group")
    assignments = checkpoint_to_storage(
        old_batches.join(pointers, "node", "left").select("node", group, "volume")
    )
    volumes = assignments.groupBy("group").agg(F.sum("volume").alias("volume"))
    return assignments.drop("volume").join(prepare_for_skew_join(volumes), "group")
