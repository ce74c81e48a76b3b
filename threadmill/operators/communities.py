"""Modularity-based community detection using a parallel variant of the Louvain method.

Blondel, Guillaume, Lambiotte and Lefebvre, "Fast unfolding of communities in large networks", 2008.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from threadmill.operators.graphs import join_endpoint_labels
from threadmill.operators.skew import salted_lookup
from threadmill.runtime import keeps_only_result, materialize, materialize_measured

# A node with more edges than this is a hub, whose edges must be spread across tasks to avoid skew.
TIES_PER_TASK = 100_000


def _with_community_volume(members: DataFrame) -> DataFrame:
    """Return each node with its community's `volume`, the sum of the members' degrees."""
    members = members.select("node", "degree", "community")
    volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
    return salted_lookup(members, volumes, ["community"], "left")


def _options(members: DataFrame, edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Return one row per node and candidate community (`option`).

    `size` is the candidate's volume, and `pull` is the total edge weight from the node to it.

    Without hubs, one shuffle co-locates all of a node's candidates, and its self-loop identifies
    its current community. With hubs, both endpoints of each edge are looked up with salted joins.
    """
    outgoing = edges.withColumnRenamed("a", "node")
    neighbours = members.selectExpr(
        "node AS b", "community AS option", "volume AS size", "degree"
    )
    weight_sum = expr("sum(IF(node = b, 0, weight)) AS pull")
    if has_hubs:
        labelled_edges = salted_lookup(
            outgoing, neighbours.drop("degree"), ["b"], "left"
        )
        options = labelled_edges.groupBy("node", "option", "size").agg(weight_sum)
        return salted_lookup(options, members, ["node"], "left", like=outgoing)

    def get_self_loop_value(col_name: str) -> Column:
        return expr(f"max(IF(is_own, {col_name}, NULL)) OVER (PARTITION BY node)")

    return (
        outgoing.join(neighbours.hint("shuffle_hash"), "b")
        .repartition("node")
        .groupBy("node", "option", "size")
        .agg(
            weight_sum,
            expr("bool_or(node = b) AS is_own"),
            expr("max(IF(node = b, degree, NULL)) AS degree"),
        )
        .withColumns(
            {
                "degree": get_self_loop_value("degree"),
                "community": get_self_loop_value("option"),
                "volume": get_self_loop_value("size"),
            }
        )
    )


def _run_local_move_sweep(
    options: DataFrame, total_weight: int, move_to_larger: bool
) -> DataFrame:
    """Move each node, in parallel, to the neighbouring community with the highest modularity gain.

    A sweep allows moves either to larger or to smaller communities only, so that neighbours cannot
    swap communities. `merit` is a node's contribution to modularity before the moves, scaled by the
    squared total weight. This makes it an integer, so its sum is independent of summation order.
    """
    volume_without_node = "size - IF(option = community, degree, 0)"
    gain_sql = f"pull - degree * (({volume_without_node}) / {total_weight})"
    score_sql = (
        f"pull::decimal(18) * {total_weight} - degree::decimal(18) * size::decimal(18)"
    )
    return (
        options.filter(
            f"(size, option) {'>=' if move_to_larger else '<='} (volume, community)"
        )
        .groupBy("node", "degree")
        .agg(
            expr(
                f"max(struct({gain_sql}, option = community, option)).option AS community"
            ),
            expr(f"sum(IF(option = community, {score_sql}, 0)) AS merit"),
        )
    )


def _optimize_modularity(
    edges: DataFrame, total_weight: int, tolerance: float
) -> DataFrame | None:
    """Return the best `community` for each `node`, or None if no sweep improves on singletons."""
    degrees, degree_metrics = materialize_measured(
        edges.groupBy(col("a").alias("node")).agg(
            F.sum("weight").alias("degree"), F.count("*").alias("n_ties")
        ),
        n_hubs=f"count_if(n_ties > {TIES_PER_TASK})",
    )
    members = degrees.withColumn("community", col("node"))
    best_members, best_scores = None, []
    for sweep in count():
        options = _options(
            _with_community_volume(members), edges, degree_metrics["n_hubs"] > 0
        )
        next_members, metrics = materialize_measured(
            _run_local_move_sweep(options, total_weight, sweep % 2 == 0),
            merit="coalesce(sum(merit), 0)",
        )
        if best_scores and metrics["merit"] > best_scores[-1]:
            best_members = members.select("node", "community")
        best_scores.append(max([int(metrics["merit"]), *best_scores[-1:]]))
        if (
            sweep >= 2
            and best_scores[-1] - best_scores[-3] <= tolerance * total_weight**2
        ):
            return best_members
        members = next_members


def _run_louvain_levels(edges: DataFrame, tolerance: float) -> DataFrame:
    """Return each `node` with its `community` at the last level that improves modularity."""
    # A zero-weight self-loop makes each node's current community one of its candidates.
    adjacency = edges.selectExpr(
        "stack(4, a, b, weight, b, a, weight, a, a, weight * 0, b, b, weight * 0) AS (a, b, weight)"
    )
    members_by_level = []
    while True:
        merged_edges = adjacency.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        adjacency, metrics = materialize_measured(
            merged_edges, total="greatest(sum(weight), 1)"
        )
        members = _optimize_modularity(adjacency, metrics["total"], tolerance)
        if members is None:
            break
        members_by_level.append(members)
        adjacency = join_endpoint_labels(adjacency, members).selectExpr(
            "of_a AS a", "of_b AS b", "weight"
        )

    result = adjacency.filter("a = b").selectExpr("a AS node", "b AS community")
    for level_df in reversed(members_by_level):
        joined_df = salted_lookup(
            level_df, result.toDF("community", "coarser"), ["community"], "left"
        )
        result = joined_df.selectExpr("node", "coarser AS community")
    return result


@keeps_only_result
def find_communities(edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Assign each `node` of the undirected edges `(a, b, weight)` a `community`, named by a node.

    Each level's communities become the next level's nodes, until modularity stops improving.
    Weights must be integers. Nodes only move to a neighbour's community, so no community spans
    disconnected components. Ties are broken by node name, so the result is deterministic.

    The sweeps use numeric IDs, which preserve the order of the names and are much cheaper to
    shuffle.

    Args:
        tolerance: A level ends once two consecutive sweeps improve modularity by at most this much.
    """
    edges = materialize(edges.select("a", "b", "weight"))
    node_names = edges.selectExpr("stack(2, a, b) AS name").distinct().orderBy("name")
    node_ids = materialize(
        node_names.withColumn("number", monotonically_increasing_id())
    )
    indexed_edges = join_endpoint_labels(edges, node_ids).selectExpr(
        "of_a AS a", "of_b AS b", "weight"
    )
    members = materialize(_run_louvain_levels(indexed_edges, tolerance).toDF("a", "b"))
    named_members = join_endpoint_labels(members, node_ids.select("number", "name"))
    return named_members.selectExpr("of_a AS node", "of_b AS community")
