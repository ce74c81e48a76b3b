"""Mix sources to target weights by entropy balancing, with built-in functions only.

Of all rates at which documents could be taken so that every source gives its target of words, the
ones closest to one in relative entropy are `min(cap, exp(tilt * size))`, with one tilt per source
(Hainmueller, "Entropy Balancing for Causal Effects", 2012). Newton's method finds the tilts as the
minimum of the convex dual. All of that works on counts per source and size, so a source that holds
a third of the corpus costs no more than another.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from threadmill.llm.columns import columns_except, text_or_empty, words
from threadmill.runtime import keeps_only_result, materialize, materialize_measured

_OUTPUT_COLUMNS = ["size", "source_size", "target", "rate", "copies"]
# `origin` is the source wrapped in a struct, so that a null source joins like any other.
_STRATUM_KEYS = ["origin", "size"]
_BUCKET_KEYS = [*_STRATUM_KEYS, "lot"]
_DOCS_PER_LOT = 10_000
_MAX_BUCKETS = 4096
_TOLERANCE = 1e-4


def _allocate_word_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Share out the words by `weight`, and again whatever exceeds a source's cap.

    That ends with every source at its cap or at one level of words per weight. Supposing that the
    first so many sources to fill up are capped never gives a higher level than the true one, so
    the highest of those levels is it.
    """
    filled = "sum(cap) OVER (ORDER BY filled_at, origin) - cap"
    open_weight = "sum(weight) OVER (ORDER BY filled_at DESC, origin DESC)"
    level = (
        f"try_divide({share}D * sum(source_size) OVER () - ({filled}), {open_weight})"
    )
    return (
        sources.withColumn(
            "cap", expr(f"IF(weight > 0, {max_copies} * source_size, 0)")
        )
        .withColumn("filled_at", try_divide("cap", "weight"))
        .withColumn("level", expr(level))
        .withColumn("target", expr("least(cap, weight * max(level) OVER ())"))
    )


def _sampling_rate(max_copies: int) -> Column:
    return (
        when(expr("weight = 0"), 0.0)
        .when(expr("size > 0 AND target >= cap"), max_copies)
        .otherwise(expr(f"least({max_copies}, exp(tilt * size))"))
    )


def _solve_tilts(cells: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Add each source's `tilt`. Every pass aggregates the dual's gradient and diagonal Hessian.

    The caps put kinks into the gradient. So a tilt is kept between bounds known to enclose it, and
    their geometric mean replaces a Newton step that would leave them.
    """
    described = ["origin", "source_size", "weight", "cap", "target"]
    log_ratio = "coalesce(ln(try_divide(target, source_size)), 0)"
    extremes = f"{log_ratio} / greatest(longest, 1), {log_ratio}"
    state = materialize(
        sources.selectExpr(
            *described,
            f"{log_ratio} * source_size / greatest(square_sum, 1) AS next_tilt",
            f"least({extremes}) AS low",
            f"greatest({extremes}) AS high",
        )
    )
    while True:
        slopes = (
            cells.join(state.withColumn("tilt", col("next_tilt")), "origin")
            .withColumn("rate", _sampling_rate(max_copies))
            .groupBy(*described, "tilt", "low", "high")
            .agg(
                expr("sum(rate * n_docs * size) - target AS gradient"),
                expr(
                    f"sum(IF(rate < {max_copies}, rate * n_docs * size * size, 0)) AS hessian"
                ),
            )
        )
        stepped = slopes.withColumns(
            {
                "is_met": expr(f"abs(gradient) <= {_TOLERANCE} * greatest(target, 1)"),
                "low": expr("IF(gradient < 0, tilt, low)"),
                "high": expr("IF(gradient > 0, tilt, high)"),
                "newton": expr("tilt - try_divide(gradient, hessian)"),
            }
        )
        next_tilt = """CASE WHEN is_met THEN tilt WHEN low < newton AND newton < high THEN newton
                       ELSE sign(tilt) * sqrt(low * high) END"""
        state, measured = materialize_measured(
            stepped.withColumn("next_tilt", expr(next_tilt)),
            n_open="count_if(NOT is_met)",
        )
        if not measured["n_open"]:
            return state.select(*described, "tilt")


def _correct_rounding_residual(
    cells: DataFrame, order: Column, fewest: str, most: str
) -> DataFrame:
    """Add or take back one copy per document, in `order`, while that nears a source's target."""
    source = Window.partitionBy("origin")
    earlier = source.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    room = f"IF(gap > 0, n_docs * {most} - n_copies, n_copies - n_docs * {fewest})"
    fitting = (
        "coalesce(floor(try_divide(abs(gap) - coalesce(offered, 0), size) + 0.5), 0)"
    )
    return (
        cells.withColumn(
            "gap", col("target") - F.sum(expr("n_copies * size")).over(source)
        )
        .withColumn(
            "movable", expr(f"IF(size <= abs(gap) + 0.5, least(n_docs, {room}), 0)")
        )
        .withColumn("offered", F.sum(expr("movable * size")).over(earlier))
        .withColumn("moved", expr(f"greatest(0, least(movable, {fitting}))"))
        .withColumn("n_copies", expr("n_copies + IF(gap > 0, moved, -moved)"))
        .select(*cells.columns)
    )


def _round_copy_counts(cells: DataFrame, max_copies: int) -> DataFrame:
    """Add `n_copies`, the whole number of copies that a cell's documents get together.

    Fractions are carried from each size to the next smaller one. The words that are then missing
    or over are settled by rounding some documents the other way, and by other copies only if that
    is not enough.
    """
    longest_first = Window.partitionBy("origin").orderBy(desc("size"))
    due = expr("n_docs * rate")
    so_far = F.sum(due).over(longest_first)
    carried = floor(so_far + 0.5) - floor(so_far - due + 0.5)
    cells = cells.withColumn(
        "n_copies", greatest(floor(due), least(ceil(due), carried))
    )
    for fewest, most in [("floor(rate)", "ceil(rate)"), ("0", str(max_copies))]:
        for order in (desc("size"), asc("size")):
            cells = _correct_rounding_residual(cells, order, fewest, most)
    return cells


@keeps_only_result
def _compute_bucket_quotas(
    placed: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """For each lot, its cell's figures and how many of the cell's documents are in earlier lots."""
    lots = materialize(placed.groupBy(*_BUCKET_KEYS).count())
    cells = materialize(
        lots.groupBy(*_STRATUM_KEYS).agg(F.sum("count").alias("n_docs"))
    )
    given = weights.filter("weight > 0 AND weight < double('inf')").groupBy(
        struct("source").alias("origin")
    )
    sources = (
        cells.groupBy("origin")
        .agg(
            expr("sum(n_docs * size) AS source_size"),
            expr("sum(double(n_docs) * size * size) AS square_sum"),
            F.max("size").alias("longest"),
        )
        .join(given.agg(expr("double(sum(weight)) AS weight")), "origin", "left")
        .fillna(0, "weight")
    )
    tilts = _solve_tilts(
        cells, _allocate_word_targets(sources, share, max_copies), max_copies
    )
    rated = cells.join(tilts, "origin").select(
        *cells.columns,
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
    )
    n_before = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEYS).orderBy("lot")
    ) - col("count")
    return lots.select(*_BUCKET_KEYS, n_before.alias("n_before")).join(
        _round_copy_counts(rated, max_copies), _STRATUM_KEYS
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add how many `copies` of each document give every `source` its `target` of words.

    Its `size` and `source_size` in words and its unrounded `rate` are added too. A null source is
    a source like any other, and one without a positive weight gets no copies. Otherwise a text
    without words is taken once. Repeated rows are separate documents. Among documents of one
    source and size, a hash of the id and text decides which are rounded up, so reruns agree.

    Texts may be of any length, no rows give no rows, and columns of the added names are replaced.

    Args:
        weights: Rows of `(source, weight)`. Those of one source add up.
        share: The size of the mix, as a multiple of the words in `docs`.
        max_copies: The cap on any document. What a source cannot give is shared out by weight.
    """
    if share <= 0 or max_copies < 1:
        raise ValueError("The share and the number of copies must be positive.")
    n_lots = min(math.ceil((docs.count() + 1) / _DOCS_PER_LOT), _MAX_BUCKETS)
    placed = docs.select(
        struct("source").alias("origin"),
        size(words(text_or_empty())).cast("long").alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
        struct(*columns_except(docs, _OUTPUT_COLUMNS)).alias("others"),
    ).withColumn("lot", pmod("draw", lit(n_lots)))
    quotas = _compute_bucket_quotas(placed, weights, share, max_copies)
    rank = row_number().over(Window.partitionBy(*_BUCKET_KEYS).orderBy("draw"))
    copies = "int(n_copies DIV n_docs) + int(n_before + rank <= n_copies % n_docs)"
    return (
        placed.withColumn("rank", rank)
        .join(quotas, _BUCKET_KEYS, "left")
        .withColumn("copies", expr(copies))
        .select("others.*", *_OUTPUT_COLUMNS)
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Each row of a `plan_mix` as often as it says, with `copy` counting from zero."""
    numbers = expr("explode(slice(sequence(0, copies), 1, copies))")
    return plan.select(*columns_except(plan, ["copy"]), numbers.alias("copy"))
