"""Skew-resistant joins and row replication that keep a hot key from overloading one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    expr,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from threadmill.runtime import estimate_size_bytes

MAX_LOCAL_COPIES = 64
MIN_BYTES_WORTH_SALTING = 4 << 20
MIN_ROWS_PER_SALT = 2000

_KEY_BUCKETS = 1 << 15


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup_df` that has at most one row per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition of `df` only if both sides come
    directly from a shuffle. With plain equality, a lookup table just aggregated on the join keys
    reuses its partitioning, so the split never happens. Null-safe equality partitions on different
    expressions, which forces the required shuffle of the lookup table.
    """
    aliases = {key: f"_{key}_in_table" for key in keys}
    condition = " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    joined_df = df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how)
    return joined_df.drop(*aliases.values())


def _find_skewed_buckets(df: DataFrame, bucket: Column) -> DataFrame:
    """Return buckets with over twice the mean row count, and the number of salts each needs."""
    rows_per_salt = f"greatest(2 * total / {_KEY_BUCKETS}, {MIN_ROWS_PER_SALT})"
    return (
        df.groupBy(bucket)
        .count()
        .selectExpr(
            "collect_list(struct(_bucket, count)) AS sizes", "sum(count) AS total"
        )
        .selectExpr("inline(sizes)", "total")
        .selectExpr("_bucket", f"ceil(count / {rows_per_salt}) AS _n_salts")
        .filter("_n_salts > 1")
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup` with salted join keys, to handle arbitrary key skew in `df`.

    AQE detects skew by compressed size, so it underestimates partitions with many similar rows.
    Instead, rows are counted in a fixed number of key hash buckets, which bounds the broadcast
    size. Rows in skewed buckets are spread across salts, and their lookup rows replicated per salt.

    Args:
        like: A DataFrame with a similar key distribution. It is counted instead of `df`, so that
            `df` is computed only once.
    """
    stats_df = df if like is None else like
    if estimate_size_bytes(stats_df) < MIN_BYTES_WORTH_SALTING:
        return lookup(df, lookup_df, keys, how)
    bucket = pmod(xxhash64(*keys), lit(_KEY_BUCKETS)).alias("_bucket")
    skewed_buckets = _find_skewed_buckets(stats_df, bucket)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        bucketed_df = side_df.select("*", bucket).join(
            broadcast(skewed_buckets), "_bucket", "left"
        )
        return bucketed_df.fillna(1, "_n_salts").select(
            *side_df.columns, salt.alias("_salt")
        )

    # The partition ID distinguishes exact duplicates and is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    row_salt = when(expr("_n_salts > 1"), pmod(row_hash, "_n_salts")).otherwise(0)
    all_salts = expr("explode(sequence(0, _n_salts - 1))")
    replicated_df = with_salt(lookup_df, all_salts).hint("merge")
    return lookup(with_salt(df, row_salt), replicated_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def replicate_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Return `n_copies` copies of each row.

    Most rows are replicated within their partition. A row with many copies is first split into
    about sqrt(n_copies) chunks, which are repartitioned across the cluster.
    """
    with_counts_df = df.withColumn("_copies", n_copies.cast("long"))
    low_fanout_df = with_counts_df.filter(f"_copies <= {MAX_LOCAL_COPIES}")
    chunks_df = (
        with_counts_df.filter(f"_copies > {MAX_LOCAL_COPIES}")
        .withColumn("_share", ceil(sqrt("_copies")))
        .withColumn("_done", expr("explode(sequence(0, _copies - 1, _share))"))
        .select(*df.columns, expr("least(_share, _copies - _done) AS _copies"))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    copy_expr = expr("explode(array_repeat(true, CAST(_copies AS INT)))")
    return (
        low_fanout_df.unionByName(chunks_df)
        .withColumn("_copy", copy_expr)
        .select(*df.columns)
    )
