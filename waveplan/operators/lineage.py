"""Transitive dependency analysis for migration planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.functions.scoring import wave_at_position, wave_position
from waveplan.operators import components, downstream, graph, skew
from waveplan.operators.access import with_full_name
from waveplan.session import checkpoint_to_storage
from waveplan.settings import DEPRECATE


def blast_radius(links: DataFrame) -> DataFrame:
    """Return the direct and total dependent counts and maximum hop distance for each object with dependents."""
    links = checkpoint_to_storage(links)
    direct_counts = links.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("direct_dependents")
    )
    reduced_graph = downstream.reduce_graph(links, keep_hops=True)
    return direct_counts.join(
        downstream.count_marked_descendants(reduced_graph, graph.get_nodes(links)),
        "node",
    ).select(
        F.col("node").alias("full_name"),
        "direct_dependents",
        (F.col("marked") - 1).alias("all_dependents"),
        F.col("farthest").alias("max_hops"),
    )


def user_impact(accesses: DataFrame, links: DataFrame) -> DataFrame:
    """Count the direct and affected users of each object with dependents.

    Affected users are the distinct users of the object and all its transitive dependents.
    """
    links = checkpoint_to_storage(links)
    node_users = (
        with_full_name(accesses)
        .select(F.col("full_name").alias("node"), "user_name")
        .dropna()
        .distinct()
    )
    node_users = checkpoint_to_storage(node_users)
    indexed_users = skew.with_row_index(
        node_users.groupBy("user_name").count(), "user_name"
    )
    node_user_ids = skew.lookup_join(
        node_users,
        indexed_users.withColumnRenamed("position", "number"),
        "user_name",
        "count",
    )
    affected_counts = downstream.count_distinct_downstream(
        downstream.reduce_graph(links), node_user_ids
    )
    sources = links.select(F.col("source").alias("node")).distinct()
    user_counts = sources.join(node_users.groupBy("node").count(), "node", "left").join(
        affected_counts, "node", "left"
    )
    return user_counts.fillna(0).toDF("full_name", "direct_users", "affected_users")


def build_levels(links: DataFrame) -> DataFrame:
    """Assign each object a topological build level, or mark it ``blocked`` if a cycle prevents one."""
    return graph.compute_depths(links).select(
        F.col("node").alias("full_name"),
        F.col("depth").alias("build_level"),
        F.isnull("depth").alias("blocked"),
    )


def cycles(links: DataFrame) -> DataFrame:
    """Return objects in dependency cycles, with the smallest name and size of their strongly connected component."""
    return components.label_components(
        components.find_strongly_connected_components(links), "cycle"
    )


def compute_build_steps(links: DataFrame) -> DataFrame:
    """Like `build_levels`, but collapse each of the `cycles` into one ``unit_id`` so every object gets a build step."""
    cycle_nodes = cycles(links).withColumnRenamed("full_name", "node")
    unit_id = F.coalesce("cycle_id", "node").alias("unit")
    node_units = checkpoint_to_storage(
        graph.get_nodes(links).join(cycle_nodes, "node", "left").select("node", unit_id)
    )
    cross_unit_edges = graph.label_endpoints(links, node_units, "unit").where(
        F.col("source_unit") != F.col("dependent_unit")
    )
    depths = graph.compute_depths(
        cross_unit_edges.select("source_unit", "dependent_unit")
        .toDF(*graph.ENDPOINT_COLUMNS)
        .distinct()
    )
    return node_units.join(depths.toDF("unit", "depth"), "unit", "left").select(
        F.col("node").alias("full_name"),
        F.col("unit").alias("unit_id"),
        F.zeroifnull("depth").alias("build_step"),
    )


def independent_groups(links: DataFrame) -> DataFrame:
    """Label each object with the smallest name and size of its connected component."""
    return components.label_components(
        components.find_connected_components(links), "group"
    )


def adjust_waves_for_dependencies(waves: DataFrame, links: DataFrame) -> DataFrame:
    """Move each object to the earliest wave among itself and its transitive dependents.

    ``pulled_by`` names the dependent that caused the move.
    """
    wave_positions = checkpoint_to_storage(
        waves.select(
            F.col("full_name").alias("node"),
            wave_position("migration_wave").alias("own"),
        )
    )
    labels = wave_positions.select(
        "node",
        F.struct(F.col("own").alias("wave"), F.col("node").alias("name")).alias(
            "label"
        ),
    )
    earliest_waves = graph.propagate_min_label(labels, graph.reverse_edges(links))
    node_waves = (
        graph.get_nodes(links)
        .join(wave_positions, "node", "full")
        .join(earliest_waves, "node", "left")
    )
    return node_waves.select(
        F.col("node").alias("full_name"),
        wave_at_position(F.col("own")).alias("own_wave"),
        wave_at_position(F.col("label.wave")).alias("adjusted_wave"),
        F.when(
            ~F.col("own").eqNullSafe(F.col("label.wave")), F.col("label.name")
        ).alias("pulled_by"),
    )


def find_retirement_blockers(waves: DataFrame, links: DataFrame) -> DataFrame:
    """Count the active transitive dependents of each retirement candidate and identify the nearest one."""
    waves = checkpoint_to_storage(waves)
    links = checkpoint_to_storage(links)
    is_deprecated = F.col("migration_wave") == DEPRECATE
    candidates = waves.where(is_deprecated).select(F.col("full_name").alias("origin"))
    active_nodes = waves.where(~is_deprecated).select(F.col("full_name").alias("node"))
    blocker_counts = downstream.count_marked_descendants(
        downstream.reduce_graph(links, candidates), active_nodes
    )
    nearest_blockers = graph.find_nearest_source(
        active_nodes, graph.reverse_edges(links)
    )
    return (
        candidates.toDF("node")
        .join(blocker_counts, "node", "left")
        .join(nearest_blockers, "node", "left")
        .select(
            F.col("node").alias("full_name"),
            F.zeroifnull("marked").alias("active_dependents"),
            F.isnotnull("marked").alias("blocked"),
            F.col("nearest").alias("nearest_blocker"),
        )
    )
