"""Shared helpers for near-duplicate detection: sharding skewed buckets and labelling components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, count, expr, greatest, least, pmod

from threadmill.operators.graphs import connected_components
from threadmill.operators.membership import adaptive_lookup
from threadmill.operators.skew import salted_lookup

TILE_KEYS = ["bucket", "low_shard", "high_shard"]


def assign_tiles(members: DataFrame, shard_size: int) -> DataFrame:
    """Assign the distinct `node`s of each `bucket` to tiles so that every pair shares a tile.

    A bucket is split into shards of roughly `shard_size` nodes or fewer, and each pair of shards
    forms a tile. Comparing nodes from different `shard`s, or all nodes in a single-shard tile,
    covers every pair in the bucket exactly once. Nearly all buckets fit in a single tile.
    """
    oversized_buckets = (
        members.groupBy("bucket")
        .agg(ceil(count("*") / shard_size).cast("int").alias("n_shards"))
        .filter("n_shards > 1")
    )
    return (
        adaptive_lookup(members, oversized_buckets, ["bucket"], "left")
        .fillna(1, "n_shards")
        .withColumn("shard", pmod(F.hash("node"), "n_shards"))
        .withColumn("other", expr("explode(sequence(0, n_shards - 1))"))
        .select(
            *members.columns,
            "shard",
            least("shard", "other").alias("low_shard"),
            greatest("shard", "other").alias("high_shard"),
        )
    )


def union_sets(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Run union-find in place on pairs `(a, b)`, pointing every row at its set's lowest index."""
    while (is_disjoint := parents[a] != parents[b]).any():
        a = parents[a[is_disjoint]]
        b = parents[b[is_disjoint]]
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while (parents[parents] != parents).any():
            parents[:] = parents[parents]


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's connected component.

    `nodes` must have one row per `node`, and `edges` must have columns `a` and `b`.
    """
    components = connected_components(edges.select("a", "b"))
    component_ids = (
        components.join(nodes.select("node", "first_id"), "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("component_id"))
    )
    connected_nodes = salted_lookup(components, component_ids, ["component"]).drop(
        "component"
    )
    return nodes.join(connected_nodes, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )
