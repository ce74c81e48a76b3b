"""Tests for graph operators against exact solutions on small graphs."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import (
    to_multiset,
    get_executed_plan,
    create_df,
    read_table,
    settings,
)
from threadmill.operators import communities, skew
from threadmill.operators import page_rank as ranking
from threadmill.operators.communities import find_communities
from threadmill.operators.graphs import connected_components, trace_roots
from threadmill.plans.insights import commenter_communities, commenter_reply_rank
from threadmill.runtime import materialize_measured

EDGES_SCHEMA = "source string, target string, weight long"


def groups(node_labels):
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return {frozenset(nodes) for nodes in members.values()}


def count_replies(data_dir):
    columns = ("url", "c_author", "c_datetime", "c_content")
    rows = {
        tuple(row[name] for name in columns)
        for row in read_table(data_dir, "forum_warehouse")
    }
    comments = [row for row in rows if None not in row and row[1]]
    participants = {(url, author) for url, author, *_ in comments}
    return Counter(
        (author, mention[1])
        for url, author, _, text in comments
        if (mention := re.match("@([^ ]+) ", text))
        if mention[1] != author and (url, mention[1]) in participants
    )


def reference_page_rank(weights, damping=0.85):
    index = {
        node: n for n, node in enumerate({node for edge in weights for node in edge})
    }
    transitions = np.zeros((len(index), len(index)))
    for (source, target), weight in weights.items():
        transitions[index[target], index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    system = np.eye(len(index)) - damping * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(system, np.full(len(index), (1 - damping) / len(index)))
    return pytest.approx(dict(zip(index, scores, strict=True)), rel=1e-6)


def modularity(weights, community_by_node):
    total_volume = 2 * sum(weights.values())
    volumes = Counter()
    for edge, weight in weights.items():
        for node in edge:
            volumes[community_by_node[node]] += weight
    internal_weight = sum(
        2 * w
        for (a, b), w in weights.items()
        if community_by_node[a] == community_by_node[b]
    )
    return internal_weight / total_volume - sum(
        (volume / total_volume) ** 2 for volume in volumes.values()
    )


def test_connected_components_of_path_star_and_ring(spark):
    path = [f"p{n}" for n in random.Random(1).sample(range(300), 300)]
    star = [f"s{n}" for n in range(200)]
    ring = ["r0", "r1", "r2"]
    edges = [
        *pairwise(path),
        *((leaf, "s77") for leaf in star),
        *pairwise(ring * 3),
        ("x", "x"),
    ]
    actual = connected_components(
        create_df(spark, edges, "a string, b string")
    ).collect()
    assert len(actual) == 503
    assert groups(actual) == {frozenset(path), frozenset(star), frozenset(ring)}


@pytest.mark.parametrize("length", [1, 8, 130])
def test_trace_roots_handles_any_depth_and_excludes_cycles(spark, length):
    chain = [(f"c{n + 1}", f"c{n}") for n in range(length)]
    cycles = [("a", "b"), ("b", "a"), ("tail", "a"), *pairwise("wxyzw")]
    actual = trace_roots(create_df(spark, chain + cycles, "node string, parent string"))
    assert to_multiset(actual) == to_multiset(
        (f"c{n}", "c0", n) for n in range(1, length + 1)
    )


def test_page_rank_splits_hubs_and_handles_dangling_nodes_and_rank_sinks(
    spark, monkeypatch
):
    monkeypatch.setattr(ranking, "LINKS_PER_TASK", 3)
    weights = {("hub", f"leaf{n}"): n + 1 for n in range(10)}
    weights |= {("leaf0", "hub"): 1, ("leaf1", "a"): 2, ("a", "b"): 1, ("b", "a"): 5}
    edges = create_df(
        spark, [(*edge, weight) for edge, weight in weights.items()], EDGES_SCHEMA
    )
    assert dict(ranking.page_rank(edges).collect()) == reference_page_rank(weights)


def test_reply_rank_matches_converged_page_rank(spark, data_dir):
    weights = count_replies(data_dir)
    rows = commenter_reply_rank(spark, data_dir).collect()
    assert {row.c_author: row.score for row in rows} == reference_page_rank(weights)
    assert sum(row.score for row in rows) == pytest.approx(1)
    for row in rows:
        assert row.n_sent == sum(
            w for (source, _), w in weights.items() if source == row.c_author
        )
        assert row.n_received == sum(
            w for (_, target), w in weights.items() if target == row.c_author
        )


def test_detects_loosely_linked_cliques_regardless_of_edge_order_and_partitioning(
    spark,
):
    cliques = [[f"{letter}{n}" for n in range(5)] for letter in "abcd"]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [("a0", "b0", 1), ("b1", "c1", 1), ("x", "y", 1)]
    schema = "a string, b string, weight long"
    actual = find_communities(create_df(spark, edges, schema)).collect()
    assert groups(actual) == {frozenset("xy"), *map(frozenset, cliques)}
    assert to_multiset(
        find_communities(create_df(spark, edges[::-1], schema).repartition(3))
    ) == to_multiset(actual)


def test_community_iteration_joins_edges_once_and_shuffles_no_strings(
    spark, monkeypatch
):
    plans = []

    def materialize_spy(df, **aggregates):
        if "merit" in aggregates and not plans:
            plans.append(get_executed_plan(df))
        return materialize_measured(df, **aggregates)

    monkeypatch.setattr(communities, "materialize_measured", materialize_spy)
    edges = create_df(
        spark, [("a", "b", 1), ("c", "d", 2)], "a string, b string, weight long"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert groups(find_communities(edges).collect()) == {
            frozenset("ab"),
            frozenset("cd"),
        }
    # One join is on the edges; the other looks up each node's community volume.
    assert plans[0].count("Join") == 2
    assert ":string" not in plans[0]


def test_salting_hubs_does_not_change_communities(spark, monkeypatch):
    pairs = [*(("hub", leaf) for leaf in "abcdef"), *combinations("xyz", 2), ("a", "x")]
    edges = create_df(
        spark, [(*pair, 1) for pair in pairs], "a string, b string, weight long"
    )
    expected = to_multiset(find_communities(edges))
    monkeypatch.setattr(communities, "TIES_PER_TASK", 4)
    monkeypatch.setattr(skew, "MIN_BYTES_WORTH_SALTING", 0)
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 4)
    assert to_multiset(find_communities(edges)) == expected


def test_communities_merge_across_levels_until_convergence(spark):
    # Each level only merges adjacent pairs on this path, but optimal communities have dozens of nodes.
    weights = {(n - 1, n): 100 - (n & -n).bit_length() for n in range(1, 2048)}
    edges = create_df(
        spark,
        [(*edge, w) for edge, w in weights.items()],
        "a long, b long, weight long",
    )
    community_by_node = dict(find_communities(edges).collect())
    assert min(map(len, groups(community_by_node.items()))) > 2**3
    assert modularity(weights, community_by_node) > 0.95


def test_reply_communities_cover_all_authors_with_high_modularity(
    spark, data_dir, sample_dir
):
    weights = count_replies(data_dir)
    rows = commenter_communities(spark, data_dir).collect()
    community_by_author = {row.c_author: row.community for row in rows}
    assert to_multiset(row.c_author for row in rows) == to_multiset(
        {node for edge in weights for node in edge}
    )
    if data_dir == sample_dir:
        assert modularity(weights, community_by_author) > 0.5
    for row in rows:
        members = [
            author
            for author, label in community_by_author.items()
            if label == row.community
        ]
        assert (row.community, row.community_size) == (min(members), len(members))
        assert row.n_replies == sum(
            w for edge, w in weights.items() if row.c_author in edge
        )
