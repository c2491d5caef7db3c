"""Test graph algorithms against brute-force results on deep, dense and cyclic graphs."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.warehouse import NOW, access_row, make_df
from waveplan import Settings
from waveplan.operators import co_access, communities, downstream, graph, lineage, skew
from waveplan.operators.access import extract_accesses
from waveplan.session import write_and_reread


def make_edges_df(spark, edges):
    columns = {
        name: pa.array([edge[n] for edge in edges], pa.string())
        for n, name in enumerate(["source", "dependent"])
    }
    return spark.createDataFrame(pa.table(columns))


def make_accesses_df(spark, objects_per_query):
    rows = [
        access_row(f"q{i}", *objects) for i, objects in enumerate(objects_per_query)
    ]
    return extract_accesses(
        make_df(spark, "access_history", rows), Settings(run_time=NOW)
    )


@cache
def tangle():
    """Return edges for random graphs of increasing density, a path with skip edges, a long cycle and chained cycles."""
    rng = random.Random(11)
    edges = set()
    for subgraph, num_edges in enumerate((20, 35, 50, 70)):
        edges |= {
            tuple(f"R{subgraph}.{node}" for node in rng.sample(range(35), 2))
            for _ in range(num_edges)
        }
    edges |= {(f"L{n}", f"L{n + step}") for n in range(40) for step in (1, 3)}
    edges |= {(f"O{n}", f"O{(n + 1) % 19}") for n in range(19)}
    for n in range(5):
        edges |= {
            (f"C{n}a", f"C{n}b"),
            (f"C{n}b", f"C{n}a"),
            (f"C{n}b", f"C{n}~"),
            (f"C{n}~", f"C{n + 1}a"),
        }
    return sorted(edges)


def shortest_path_lengths(edges):
    """Return the shortest path length from each node to every node reachable in at least one hop."""
    successors = defaultdict(set)
    for source, dependent in edges:
        successors[source].add(dependent)
    distances = {node: {} for edge in edges for node in edge}
    for origin, reached in distances.items():
        frontier, hops = successors[origin], 1
        while frontier:
            reached.update(dict.fromkeys(frontier, hops))
            frontier, hops = (
                set().union(*(successors[node] for node in frontier)) - reached.keys(),
                hops + 1,
            )
    return distances


@pytest.fixture(params=[False, True], ids=["unfolded", "folded"])
def folding(request, monkeypatch):
    if request.param:
        monkeypatch.setattr(downstream, "FOLD_FROM_LINKS", 0)
        monkeypatch.setattr(downstream, "FOLD_SHARE", 0)
        monkeypatch.setattr(downstream, "COLLAPSE_FROM_LINKS", 0)


def test_blast_radius(spark, folding):
    descendant_hops = {
        node: [n for target, n in reached.items() if target != node]
        for node, reached in shortest_path_lengths(tangle()).items()
    }
    expected = [
        (node, hops.count(1), len(hops), max(hops))
        for node, hops in descendant_hops.items()
        if hops
    ]
    assert_same_rows(
        collect_rows(lineage.blast_radius(make_edges_df(spark, tangle()))), expected
    )


def test_transitive_user_impact(spark, folding):
    edges = [(source.upper(), dependent.upper()) for source, dependent in tangle()]
    rng = random.Random(1)
    distances = shortest_path_lengths(edges)
    users = {
        node: {f"U{rng.randrange(200)}" for _ in range(rng.randrange(4))}
        for node in [*distances, "ALONE"]
    }
    accesses_df = make_edges_df(
        spark, [(node, user) for node in users for user in users[node]]
    ).toDF("object_path", "user_name")
    affected_by_node = {
        node: users[node].union(*map(users.get, reached))
        for node, reached in distances.items()
        if reached
    }
    expected = [
        (node, len(users[node]), len(affected_users))
        for node, affected_users in affected_by_node.items()
    ]
    assert_same_rows(
        collect_rows(lineage.user_impact(accesses_df, make_edges_df(spark, edges))),
        expected,
    )


def test_find_retirement_blockers(spark, folding):
    rng = random.Random(2)
    distances = shortest_path_lengths(tangle()) | {"ALONE": {}}
    waves = {
        node: rng.choice(["Wave 1", "DEPRECATE", "DEPRECATE", None])
        for node in distances
    } | {"ALONE": "DEPRECATE"}
    expected = []
    for node in (node for node in distances if waves[node] == "DEPRECATE"):
        blockers = sorted(
            (hops, dependent)
            for dependent, hops in distances[node].items()
            if waves[dependent] == "Wave 1"
        )
        expected.append(
            (node, len(blockers), bool(blockers), blockers[0][1] if blockers else None)
        )
    plan_df = (
        make_edges_df(spark, list(waves.items()))
        .toDF("full_name", "migration_wave")
        .dropna()
    )
    assert_same_rows(
        collect_rows(
            lineage.find_retirement_blockers(plan_df, make_edges_df(spark, tangle()))
        ),
        expected,
    )


def test_cycles(spark):
    distances = shortest_path_lengths(tangle())
    scc_members = {
        node: [other for other in reached if node in distances[other]]
        for node, reached in distances.items()
    }
    expected = [
        (node, min(members), len(members))
        for node, members in scc_members.items()
        if members
    ]
    assert_same_rows(
        collect_rows(lineage.cycles(make_edges_df(spark, tangle()))), expected
    )


@pytest.mark.parametrize("rows_per_salt", [skew.ROWS_PER_SALT, 2])
def test_independent_groups(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    distances = shortest_path_lengths(tangle() + [edge[::-1] for edge in tangle()])
    expected = [
        (node, min(members), len(members)) for node, members in distances.items()
    ]
    assert_same_rows(
        collect_rows(lineage.independent_groups(make_edges_df(spark, tangle()))),
        expected,
    )


def test_build_levels(spark):
    distances = shortest_path_lengths(tangle())
    blocked = {
        descendant
        for node, reached in distances.items()
        if node in reached
        for descendant in reached
    }

    @cache
    def compute_level(node):
        return max(
            (
                compute_level(source) + 1
                for source, dependent in tangle()
                if dependent == node
            ),
            default=0,
        )

    expected = [
        (node, None, True) if node in blocked else (node, compute_level(node), False)
        for node in distances
    ]
    assert_same_rows(
        collect_rows(lineage.build_levels(make_edges_df(spark, tangle()))), expected
    )


@pytest.mark.parametrize("depth", [1, 3, 1000])
def test_compute_depths_has_no_depth_limit(spark, depth):
    chain = [f"N{i}" for i in range(depth + 1)]
    assert dict(
        collect_rows(graph.compute_depths(make_edges_df(spark, list(pairwise(chain)))))
    ) == dict(zip(chain, range(depth + 1)))


def test_compute_depths_avoids_join_explosion_at_hub(spark, monkeypatch):
    """Joining the hub's sources to its dependents would produce 2.5 billion rows."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 5000)
    edges = [
        edge for n in range(50_000) for edge in ((f"IN{n}", "HUB"), ("HUB", f"OUT{n}"))
    ] + [("OUT0", "END")]
    depth_counts_df = (
        graph.compute_depths(make_edges_df(spark, edges)).groupBy("depth").count()
    )
    assert dict(collect_rows(depth_counts_df)) == {0: 50_000, 1: 1, 2: 50_000, 3: 1}


def test_counts_hub_descendants_without_materializing_transitive_closure(spark):
    """The transitive closure would have 5 billion rows. Each source and each dependent also has its own branch."""
    branches = [("IN", "SIDE"), ("OUT", "END")]
    edges = [
        edge for n in range(50_000) for edge in ((f"IN{n}", "HUB"), ("HUB", f"OUT{n}"))
    ]
    edges += [
        (f"{parent}{n}", f"{leaf}{n}")
        for n in range(50_000)
        for parent, leaf in branches
    ]
    edges_df = write_and_reread(make_edges_df(spark, edges))

    def count_by_values(df):
        return {
            row[:-1]: row[-1] for row in df.groupBy(df.columns[1:]).count().collect()
        }

    assert count_by_values(lineage.blast_radius(edges_df)) == {
        (2, 100_002, 3): 50_000,
        (50_000, 100_000, 2): 1,
        (1, 1, 1): 50_000,
    }
    accesses_df = spark.range(50_000).selectExpr(
        "'END' || id AS object_path", "string(id) AS user_name"
    )
    assert count_by_values(lineage.user_impact(accesses_df, edges_df)) == {
        (0, 50_000): 50_001,
        (0, 1): 50_000,
    }
    waves_df = spark.range(50_000).selectExpr(
        "stack(2, 'IN' || id, 'DEPRECATE', 'END' || id, 'Wave 3')"
    )
    blockers_df = lineage.find_retirement_blockers(
        waves_df.toDF("full_name", "migration_wave"), edges_df
    )
    assert count_by_values(blockers_df) == {(50_000, True, "END0"): 50_000}


def test_large_cycle_avoids_all_pairs_expansion(spark):
    """Expanding all node pairs in the cycle would produce 400 million rows."""
    size = 20_000
    edges = [(f"N{n}", f"N{(n + 1) % size}") for n in range(size)] + [
        ("IN", "N1"),
        ("N5", "OUT"),
    ]
    edges_df = write_and_reread(make_edges_df(spark, edges))

    accesses_df = spark.range(size).selectExpr(
        "if(id = 0, 'OUT', 'N' || id) AS object_path", "string(id) AS user_name"
    )
    assert collect_rows(
        lineage.user_impact(accesses_df, edges_df).groupBy("affected_users").count()
    ) == [(size, size + 1)]
    waves_df = graph.get_nodes(edges_df).selectExpr(
        "node", "if(node IN ('N0', 'OUT'), 'Wave 1', 'DEPRECATE')"
    )
    blockers_df = lineage.find_retirement_blockers(
        waves_df.toDF("full_name", "migration_wave"), edges_df
    )
    counts_df = blockers_df.groupBy("active_dependents", "nearest_blocker").count()
    assert_same_rows(collect_rows(counts_df), [(2, "OUT", 6), (2, "N0", size - 6)])


def test_finds_all_reachable_nodes_with_zero_stride_row_budget(spark, monkeypatch):
    monkeypatch.setattr(graph, "STRIDE_ROWS_IN_ANY_CASE", 0)
    monkeypatch.setattr(graph, "STRIDE_ROWS_PER_LINK", 0)
    edges_df = write_and_reread(make_edges_df(spark, tangle()))
    actual_df = graph.find_reachable_nodes(
        graph.get_nodes(edges_df).selectExpr("node AS route", "node"), edges_df
    )
    expected = [
        (node, *target_and_hops)
        for node, reached in shortest_path_lengths(tangle()).items()
        for target_and_hops in (reached | {node: 0}).items()
    ]
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.parametrize(
    "algorithm",
    [
        lineage.blast_radius,
        lineage.cycles,
        lineage.independent_groups,
        lineage.build_levels,
    ],
)
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(make_edges_df(spark, [])).count() == 0


@pytest.mark.parametrize(("min_shared", "narrow_objects"), [(1, 3), (5, 1), (5, 6)])
def test_co_accessed_pairs_are_exact_for_any_wide_query_threshold(
    spark, monkeypatch, min_shared, narrow_objects
):
    monkeypatch.setattr(co_access, "BLOCK_OBJECTS", 6)
    rng = random.Random(5)
    names = [f"D.S.T{i}" for i in range(30)]
    objects_per_query = [
        rng.sample(names, rng.choice([1, 2, 3, 5, 8, 20])) for _ in range(40)
    ]
    objects_per_query += [objects_per_query[0], [f"D.S.PANEL{i}" for i in range(9)]] * 5
    query_ids = defaultdict(set)
    for i, objects in enumerate(objects_per_query):
        for name in objects:
            query_ids[name].add(i)
    expected = [
        (
            a,
            b,
            len(query_ids[a] & query_ids[b]),
            len(query_ids[a] & query_ids[b]) / len(query_ids[a] | query_ids[b]),
        )
        for a, b in combinations(sorted(query_ids), 2)
        if len(query_ids[a] & query_ids[b]) >= min_shared
    ]
    actual_df = co_access.find_co_accessed_pairs(
        make_accesses_df(spark, objects_per_query), min_shared, narrow_objects
    )
    assert_same_rows(collect_rows(actual_df), expected)


def test_counts_queries_over_all_objects_without_pair_expansion(spark):
    """Expanding the four queries that read every object into pairs would produce 3.2 billion rows."""
    names = [f"D.S.T{i}" for i in range(40_000)]
    objects_per_query = [names] * 4 + [[name] for name in names] + [names[:2]]
    assert collect_rows(
        co_access.find_co_accessed_pairs(make_accesses_df(spark, objects_per_query), 5)
    ) == [("D.S.T0", "D.S.T1", 5, 5 / 7)]


def test_deduplicates_repeated_wide_queries_before_pair_expansion(spark):
    """Expanding every run of the query into pairs would produce 135 million rows."""
    accesses_df = spark.range(3000 * 300).selectExpr(
        "string(id % 3000) AS query_id", "'D.S.T' || id DIV 3000 AS object_path"
    )
    pairs_df = co_access.find_co_accessed_pairs(accesses_df, 5)
    assert collect_rows(pairs_df.groupBy("shared_queries", "overlap").count()) == [
        (3000, 1.0, 300 * 299 // 2)
    ]


def test_cutover_batches_recover_communities_connected_only_by_hub(spark):
    rng = random.Random(2)
    teams = [[f"D.TEAM{team}.T{i}" for i in range(8)] for team in range(12)]
    objects_per_query = [
        [*rng.sample(team[:7], 3), "D.CORE.CALENDAR"]
        for team in teams
        for _ in range(60)
    ]
    edges_to_unqueried = [(team[0], team[7]) for team in teams]
    batches = communities.assign_cutover_batches(
        make_accesses_df(spark, [*objects_per_query, ["D.S.LONER"]]),
        make_edges_df(spark, edges_to_unqueried),
    ).collect()

    members_by_batch = defaultdict(list)
    for row in batches:
        members_by_batch[row.batch_id].append(row.full_name)
    assert {(row.batch_id, row.batch_size) for row in batches} == {
        (min(members), len(members)) for members in members_by_batch.values()
    }
    actual = [
        sorted(name for name in members if name != "D.CORE.CALENDAR")
        for members in members_by_batch.values()
    ]
    assert sorted(filter(None, actual)) == sorted([*teams, ["D.S.LONER"]])


def test_cutover_batches_merge_until_modularity_gain_is_within_threshold(spark):
    edges = list(pairwise(f"N{i}" for i in range(400)))
    batches_df = communities.assign_cutover_batches(
        make_accesses_df(spark, []), make_edges_df(spark, edges), 1, min_pull=0.001
    )
    batch_by_node = dict(collect_rows(batches_df.select("full_name", "batch_id")))
    volumes = Counter(batch_by_node[node] for edge in edges for node in edge)
    cut_edge_volumes = [
        (volumes[batch_by_node[a]], volumes[batch_by_node[b]])
        for a, b in edges
        if batch_by_node[a] != batch_by_node[b]
    ]
    assert cut_edge_volumes and all(
        1 - volume_a * volume_b / volumes.total() <= 0.001 * min(volume_a, volume_b)
        for volume_a, volume_b in cut_edge_volumes
    )
