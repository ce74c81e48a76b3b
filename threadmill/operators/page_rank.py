"""Weighted PageRank, iterated to convergence."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from threadmill.operators.skew import salted_lookup
from threadmill.runtime import keeps_only_result, materialize_measured

LINKS_PER_TASK = 100_000

_STEPS_PER_PASS = 8


def _links(edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge with the `share` of its source's rank that it propagates.

    A high-degree node's edges are split into `n_parts`, so that no single task joins them all.
    Each node also gets a self-loop with a null share, which preserves its state between steps.
    """
    outgoing = (
        edges.selectExpr("stack(2, source, weight, target, NULL) AS (source, weight)")
        .groupBy("source")
        .agg(
            F.sum("weight").alias("total"),
            expr(f"CAST(count(weight) div {LINKS_PER_TASK} + 1 AS INT)").alias(
                "n_parts"
            ),
        )
    )
    weighted_links = salted_lookup(edges, outgoing, ["source"]).selectExpr(
        "source AS node",
        "pmod(hash(target), n_parts) AS part",
        "target",
        f"{damping}D * weight / total AS share",
    )
    self_loops = outgoing.selectExpr(
        "source AS node", "0 AS part", "source AS target", "n_parts"
    )
    return weighted_links.unionByName(self_loops, allowMissingColumns=True)


def _run_pass(ranks: DataFrame, links: DataFrame, has_hubs: bool) -> DataFrame:
    """Add `gain_1`, `gain_2`, ...: the rank deltas from propagating the previous step's deltas.

    Without hubs, every step reuses the same partitioning of the links and adds a single shuffle.
    """
    state_cols = ["rank"]
    for step in range(1, _STEPS_PER_PASS + 1):
        if has_hubs:
            ranks = ranks.withColumn("part", expr("explode(sequence(0, n_parts - 1))"))
        ranks = (
            links.join(ranks.drop("n_parts"), ["node", "part"] if has_hubs else "node")
            .groupBy(expr("target AS node"))
            .agg(
                expr("max(n_parts) AS n_parts"),
                expr(f"coalesce(sum(share * gain_{step - 1}), 0) AS gain_{step}"),
                *(
                    expr(f"max(IF(share IS NULL, {name}, NULL)) AS {name}")
                    for name in state_cols
                ),
            )
        )
        state_cols.append(f"gain_{step}")
    return ranks


def _compute_extrapolation_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of a pass's gains."""
    scale = np.sqrt(np.diag(gram_matrix))
    correlation = gram_matrix / np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    weights = np.linalg.solve(correlation, 1 / scale) / scale
    return weights / weights.sum()


def _weighted_gains_sql(weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight:.17e} * gain_{step}" for step, weight in enumerate(weights, 1)
    )


@keeps_only_result
def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the `score` of each `node` of the edges `(source, target, weight)`. Scores sum to 1.

    Teleportation and the rank of dangling nodes are distributed uniformly. This scales all ranks
    equally, so it is deferred to the final normalization and no step needs a global sum.

    Each pass starts from the best linear combination of the previous pass's steps, which roughly
    halves the step count (reduced rank extrapolation: Sidi, "Vector extrapolation methods with
    applications to solution of large systems of equations and to PageRank computations", 2008). If
    a pass misses the convergence bound of plain power iteration, extrapolation is disabled for all
    remaining passes.

    Args:
        tolerance: Stop once no rank changes by more than this fraction in a step.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("PageRank needs a damping in [0, 1) and a positive tolerance.")
    links, link_metrics = materialize_measured(
        _links(edges, damping), hubs="count_if(n_parts > 1)"
    )
    ranks = links.filter("share IS NULL").selectExpr(
        "node", "n_parts", "1D AS rank", "1D AS gain_0"
    )
    steps = range(1, _STEPS_PER_PASS + 1)
    step_pairs = combinations_with_replacement(steps, 2)
    dot_products = {f"p_{i}_{j}": f"sum(gain_{i} * gain_{j})" for i, j in step_pairs}
    new_rank_sql = f"(rank + {_weighted_gains_sql(np.ones(len(steps)))})"
    last_gain_col = f"gain_{steps[-1]}"
    residual_bound, extrapolate = np.inf, True
    while True:
        ranks, metrics = materialize_measured(
            _run_pass(ranks, links, has_hubs=bool(link_metrics["hubs"])),
            total=f"coalesce(sum({new_rank_sql}), 1)",
            change=f"sum(abs({last_gain_col}))",
            n_moving=f"count_if(abs({last_gain_col}) > {tolerance} * {new_rank_sql})",
            **dot_products,
        )
        if not metrics["n_moving"]:
            return ranks.select(
                "node", (expr(new_rank_sql) / metrics["total"]).alias("score")
            )
        extrapolate = extrapolate and metrics["change"] <= residual_bound
        residual_bound = min(residual_bound, 10 * metrics["change"]) * damping ** len(
            steps
        )
        gram_matrix = np.array(
            [[metrics[f"p_{min(i, j)}_{max(i, j)}"] for j in steps] for i in steps]
        )
        weights = (
            _compute_extrapolation_weights(gram_matrix)
            if extrapolate
            else np.eye(len(steps))[-1]
        )
        ranks = ranks.selectExpr(
            "node",
            "n_parts",
            f"rank + {_weighted_gains_sql(np.cumsum(weights[::-1])[::-1])} AS rank",
            f"{_weighted_gains_sql(weights)} AS gain_0",
        )
