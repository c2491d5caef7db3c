"""Connected and strongly connected components of a graph."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.operators import graph
from waveplan.operators.graph import ENDPOINT_COLUMNS, label_endpoints
from waveplan.operators.skew import auto_salted_join, with_group_aggregates
from waveplan.session import checkpoint_to_storage, write_and_reread

ENDPOINT_GROUP_COLUMNS = ("source_group", "dependent_group")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its connected component as ``group``, ignoring edge direction.

    Each iteration contracts every node into the minimum node within two hops, under a new
    pseudo-random ordering. The graph shrinks by a constant factor regardless of its diameter (Łącki, Mirrokni
    and Włodarczyk, "Connected components at scale via local contractions", 2018).
    """
    merges = []
    edges = write_and_reread(edges)
    edge_count = edges.count()
    for seed in count():
        hubs = graph.find_hubs(edges, edge_count)
        one_hop_min = _find_min_neighbor(edges, ENDPOINT_COLUMNS, seed)
        two_hop_min = checkpoint_to_storage(
            _find_min_neighbor(
                label_endpoints(edges, one_hop_min, "group", hubs=hubs),
                ENDPOINT_GROUP_COLUMNS,
                seed,
            )
        )
        merges.append(two_hop_min)
        contracted = label_endpoints(edges, two_hop_min, "group", hubs=hubs).select(
            F.least(*ENDPOINT_GROUP_COLUMNS), F.greatest(*ENDPOINT_GROUP_COLUMNS)
        )
        edges = write_and_reread(
            contracted.toDF(*ENDPOINT_COLUMNS)
            .where(F.col("source") != F.col("dependent"))
            .distinct()
        )
        if not (edge_count := edges.count()):
            return resolve_merges(merges)


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its strongly connected component as ``group``.

    Each node is labelled with its minimum ancestor and minimum descendant. If both are the same node,
    it belongs to that node's component. An edge whose endpoints differ in either label cannot be on a
    cycle and is dropped, and the process repeats on the unresolved edges.
    """
    candidates = graph.find_cycle_candidates(edges).withColumn("suspect", F.lit(True))
    edges = checkpoint_to_storage(
        label_endpoints(edges, candidates, "suspect").select(*ENDPOINT_COLUMNS)
    )
    components = [edges.limit(0).toDF("node", "group")]
    while not edges.isEmpty():
        same_label_edges = write_and_reread(
            label_endpoints(
                edges,
                checkpoint_to_storage(_find_min_ancestor_and_descendant(edges)),
                "first",
            )
            .where(F.col("source_first") == F.col("dependent_first"))
            .select(*ENDPOINT_COLUMNS, "source_first.*")
        )
        is_resolved = F.col("above") == F.col("below")
        components.append(
            same_label_edges.where(is_resolved)
            .select("source", "above")
            .toDF("node", "group")
        )
        edges = same_label_edges.where(~is_resolved).select(*ENDPOINT_COLUMNS)
    return reduce(DataFrame.unionByName, components).distinct()


def resolve_merges(merges: Sequence[DataFrame]) -> DataFrame:
    """Compose successive ``node``-to-``group`` mappings; a node missing from a mapping keeps its group.

    The mappings are joined in reverse, from the last and smallest, so the first and largest is shuffled only once.
    They are read twice, to detect skewed groups that are too large for one task.
    """
    groups = merges[-1].select("node", "group")
    for mapping in reversed(merges[:-1]):
        joined = auto_salted_join(
            mapping.select("node", "group"),
            groups.toDF("group", "final"),
            "group",
            "left",
        )
        groups = joined.select("node", F.coalesce("final", "group").alias("group"))
    return groups


def label_components(members: DataFrame, prefix: str) -> DataFrame:
    """Convert ``node`` and ``group`` to ``full_name``, ``<prefix>_id`` (the smallest member) and ``<prefix>_size``."""
    labelled = with_group_aggregates(
        checkpoint_to_storage(members), "group", F.min("node").alias("first")
    )
    return labelled.select("node", "first", "group_rows").toDF(
        "full_name", f"{prefix}_id", f"{prefix}_size"
    )


def _find_min_neighbor(
    edges: DataFrame, label_columns: Sequence[str], seed: int
) -> DataFrame:
    """Return, as ``group``, the ``label_columns`` value with the lowest seeded hash across each ``node``'s edges."""
    min_label = F.least(
        *(
            F.struct(F.xxhash64(column, F.lit(seed)), F.col(column).alias("name"))
            for column in label_columns
        )
    )
    endpoints = edges.select(
        F.explode(F.array(*ENDPOINT_COLUMNS)).alias("node"), min_label.alias("first")
    )
    return endpoints.groupBy("node").agg(F.min("first")["name"].alias("group"))


def _find_min_ancestor_and_descendant(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s minimum ancestor and descendant, in hash order, as the struct ``first``.

    The graph and its reverse are combined in a disjoint union, so one traversal covers both directions.
    """

    def tag_direction(df: DataFrame, direction: str) -> DataFrame:
        tagged = (
            F.struct(F.col(endpoint).alias("id"), F.lit(direction).alias("side"))
            for endpoint in ENDPOINT_COLUMNS
        )
        return df.select(*tagged).toDF(*ENDPOINT_COLUMNS)

    combined_edges = tag_direction(edges, "above").unionByName(
        tag_direction(graph.reverse_edges(edges), "below")
    )
    labels = graph.get_nodes(combined_edges).withColumn(
        "label", F.struct(F.xxhash64("node.id"), "node.id")
    )
    min_labels = (
        F.max(F.when(F.col("node.side") == direction, F.col("label.id"))).alias(
            direction
        )
        for direction in ("above", "below")
    )
    by_node = graph.propagate_min_label(labels, combined_edges).groupBy(
        F.col("node.id").alias("node")
    )
    return by_node.agg(F.struct(*min_labels).alias("first"))
