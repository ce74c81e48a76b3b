"""Connected components and root finding, each in a number of passes logarithmic in path length.

Each pass is materialized to shared storage, so losing an executor costs at most that pass. Hubs of
any degree are supported: their rows are aggregated before shuffles and salted in joins.
"""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from threadmill.operators.skew import salted_lookup
from threadmill.runtime import (
    keeps_only_result,
    materialize,
    materialize_measured,
    union_all,
)


def _find_min_neighbours(edges: DataFrame, hash_seed: int | None) -> DataFrame:
    """Return the minimum of each `node` and its neighbours, in natural or seeded hash order."""
    if hash_seed is None:
        leader_sql = "min(least(node, neighbour))"
    else:
        leader_sql = f"""min(least(
            struct(xxhash64({hash_seed}, node) AS rank, node AS leader),
            struct(xxhash64({hash_seed}, neighbour) AS rank, neighbour AS leader))).leader"""
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    return symmetric_edges.groupBy("node").agg(expr(leader_sql).alias("leader"))


def join_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Join `(node, label)` to both ends of materialized `edges` `(a, b)` as `of_a` and `of_b`."""
    labelled_df = edges
    for end in "ab":
        labelled_df = salted_lookup(
            labelled_df, labels.toDF(end, f"of_{end}"), [end], "left", like=edges
        )
    return labelled_df


@keeps_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each `node` of the undirected edges `(a, b)` a `component`, named by a member node.

    Each pass contracts every node into its leader and keeps only the edges between different
    leaders (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Natural
    node order contracts a star centred on its smallest node in one pass. If a pass fails to halve
    the edge count, the next one randomizes the order, which shrinks any graph geometrically. Nodes
    with no edge to another node are omitted.
    """
    leaders_by_pass, prev_edge_count = [], math.inf
    for seed in count():
        edges, metrics = materialize_measured(
            edges.filter("a != b").distinct(), n="count(*)"
        )
        if not metrics["n"]:
            break
        leaders = materialize(
            _find_min_neighbours(
                edges, seed if 2 * metrics["n"] > prev_edge_count else None
            )
        )
        leaders_by_pass.append(leaders)
        prev_edge_count = metrics["n"]
        edges = join_endpoint_labels(edges, leaders)
        edges = edges.selectExpr("least(of_a, of_b) AS a", "greatest(of_a, of_b) AS b")

    components = leaders_by_pass.pop() if leaders_by_pass else edges
    for leaders in reversed(leaders_by_pass):
        joined_df = salted_lookup(
            leaders, components.toDF("leader", "later"), ["leader"], "left"
        )
        components = joined_df.select("node", coalesce("later", "leader"))
    return components.toDF("node", "component")


@keeps_only_result
def trace_roots(parents: DataFrame) -> DataFrame:
    """Return the `root` and `depth` of each node in a `(node, parent)` table.

    A root is a node with no row in `parents`. Nodes whose path leads into a cycle are omitted.

    Uses pointer jumping: each pass advances unresolved nodes to their ancestor's ancestor. Every
    acyclic path resolves at least one node per pass, so once none is resolved, only cycles remain.
    """
    pending_df = materialize(
        parents.selectExpr(
            "node", "parent AS ancestor", "1L AS depth", "false AS is_done"
        )
    )
    resolved_dfs = []
    while True:
        ancestors = union_all([pending_df, *resolved_dfs]).toDF(
            "ancestor", "further", "steps", "at_root"
        )
        updated_df, metrics = materialize_measured(
            salted_lookup(pending_df, ancestors, ["ancestor"], "left").selectExpr(
                "node",
                "coalesce(further, ancestor) AS ancestor",
                "depth + coalesce(steps, 0) AS depth",
                "coalesce(at_root, true) AS is_done",
            ),
            n_done="count_if(is_done)",
            n_pending="count_if(NOT is_done)",
        )
        resolved_dfs.append(updated_df.filter("is_done"))
        pending_df = updated_df.filter("NOT is_done")
        if not metrics["n_done"] or not metrics["n_pending"]:
            return union_all(resolved_dfs).selectExpr(
                "node", "ancestor AS root", "depth"
            )
