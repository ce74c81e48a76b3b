"""Incremental loading: find the batch rows that are not yet in the warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    sequence,
    struct,
)

from threadmill.functions.identity import fingerprint, concat_identity_parts
from threadmill.functions.text import all_not_null
from threadmill.operators.membership import filter_by_keys, prefilter
from threadmill.runtime import estimate_size_bytes, materialize, materialize_measured
from threadmill.schemas import BATCH_COLUMNS

TEXT_IDENTITY = ("title", "content", "c_content")
COMMENT_IDENTITY = ("url", "c_author", "c_datetime", "c_content")

MIN_PREFILTER_BYTES = 256 << 20

# An empty file contains only a footer, so larger batches skip the emptiness check.
_MAX_FOOTER_BYTES = 16 << 10
_DAY_BYTES = 8
_DEDUP_ORDER = (
    "batch_date",
    "url",
    "datetime",
    "c_datetime",
    "c_author",
    "title",
    "content",
)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any of the seven batch columns. Empty strings are kept."""
    return df.filter(all_not_null(*BATCH_COLUMNS))


def null_column_names() -> Column:
    """Return the comma-separated names of a row's null batch columns; empty for a complete row."""
    names_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in BATCH_COLUMNS
    )
    return expr(f"concat_ws(',', {names_sql})")


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Return the rows that `drop_incomplete` drops, with their `null_columns`."""
    return df.withColumn("null_columns", null_column_names()).filter(
        "null_columns != ''"
    )


def with_fingerprint(
    df: DataFrame, identity_cols: Sequence[str] = TEXT_IDENTITY
) -> DataFrame:
    """Set `dup_hash` from the identity columns."""
    return df.withColumn("dup_hash", fingerprint(concat_identity_parts(*identity_cols)))


def with_identity_text(
    df: DataFrame, identity_cols: Sequence[str] = TEXT_IDENTITY
) -> DataFrame:
    """Set `concatenated`. It doubles the row size, so add it after the last shuffle."""
    return df.withColumn("concatenated", concat_identity_parts(*identity_cols))


def aggregate_fingerprint_days(
    batch: DataFrame, target: DataFrame, keys: Sequence[str] = ("dup_hash",)
) -> DataFrame:
    """Return each batch key with its `first_day`, `last_day` and `is_stored` flag.

    Both tables go through a single aggregation, which collapses duplicates in each before the
    shuffle. Only the key columns are read from the target.
    """
    occurrences = batch.selectExpr(
        *keys, "batch_date", "false AS is_stored"
    ).unionByName(
        target.selectExpr(
            *keys, "CAST(NULL AS DATE) AS batch_date", "true AS is_stored"
        )
    )
    return (
        occurrences.groupBy(*keys)
        .agg(
            F.min("batch_date").alias("first_day"),
            F.max("batch_date").alias("last_day"),
            bool_or("is_stored").alias("is_stored"),
        )
        .filter("first_day IS NOT NULL")
    )


def select_new_keys(fingerprint_days: DataFrame) -> DataFrame:
    """Select the new keys from `aggregate_fingerprint_days`, each with its first `batch_date`."""
    new_keys = fingerprint_days.filter("NOT is_stored").drop("last_day", "is_stored")
    return new_keys.withColumnRenamed("first_day", "batch_date")


def prefilter_history(
    batch_keys: DataFrame, target: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return both tables, dropping nearly all rows of a large target with no matching `dup_hash`.

    If either is large, the narrow `batch_keys` table is materialized to avoid recomputing hashes.
    """
    if estimate_size_bytes(target) < MIN_PREFILTER_BYTES:
        is_large = estimate_size_bytes(batch_keys) >= MIN_PREFILTER_BYTES
        return materialize(batch_keys) if is_large else batch_keys, target
    batch_keys, metrics = materialize_measured(batch_keys, n="count(*)")
    return batch_keys, prefilter(target, batch_keys, ["dup_hash"], metrics["n"])


def find_new_rows(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Return the batch rows whose `dup_hash` is not currently in the target, including duplicates.

    If the batch has a `batch_date`, only the rows from each fingerprint's earliest day are kept.
    This matches running daily loads in date order, at the cost of a single load. Full rows are read
    only for the date range that has new keys, so a restart hashes already loaded days only once.

    The selection uses only the fingerprints, and a large target is prefiltered during the scan. The
    selection is materialized eagerly, so appending the result to the target does not change it. If
    the batch is the empty file of a day without rows, the target is not read.
    """
    if "batch_date" not in batch.columns:
        dated_batch = batch.withColumn("batch_date", expr("DATE '1970-01-01'"))
        return find_new_rows(dated_batch, target).drop("batch_date")
    if estimate_size_bytes(batch) <= _MAX_FOOTER_BYTES and batch.isEmpty():
        return batch.limit(0)
    batch_keys, target = prefilter_history(
        batch.select("dup_hash", "batch_date"), target
    )
    new_day_sql = "IF(is_stored, NULL, first_day)"
    fingerprint_days, metrics = materialize_measured(
        aggregate_fingerprint_days(batch_keys, target),
        n="count_if(NOT is_stored)",
        key_bytes=f"coalesce(avg(octet_length(dup_hash)), 0) + {_DAY_BYTES}",
        span=f"array(min({new_day_sql}), max({new_day_sql}))",
        batch_span="array(min(first_day), max(last_day))",
    )
    seen_keys = (
        fingerprint_days.withColumn(
            "batch_date", explode(sequence("first_day", "last_day"))
        )
        .filter("is_stored OR batch_date > first_day")
        .select("dup_hash", "batch_date")
    )
    if metrics["span"] != metrics["batch_span"]:
        in_range = col("batch_date").between(*metrics["span"])
        batch, batch_keys, seen_keys = (
            df.filter(in_range) for df in (batch, batch_keys, seen_keys)
        )
    return filter_by_keys(
        batch,
        select_new_keys(fingerprint_days),
        seen_keys,
        metrics["n"],
        like=batch_keys,
        key_bytes=metrics["key_bytes"],
    )


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Keep the first row per `dup_hash`, ordered by date, URL, timestamps, author and text."""
    order_cols = [name for name in _DEDUP_ORDER if name in df.columns]
    other_cols = [name for name in df.columns if name not in (*order_cols, "dup_hash")]
    deduped_df = df.groupBy("dup_hash").agg(
        F.min(struct(*order_cols, *other_cols)).alias("first")
    )
    return deduped_df.select("dup_hash", "first.*").select(*df.columns)


def count_new_rows(
    df: DataFrame,
    *group_cols: str,
    into: Observation | None = None,
    among: Sequence[object] = (),
) -> DataFrame:
    """Count rows as `n_new`, in total or per group.

    When grouping by a single column with a few known values, pass those values as `among` and an
    observation as `into` to count without an extra scan. The input rows are then returned instead.
    Once they are written, the observation's `n_new` holds one count per value in `among`.
    """
    if into is None:
        return df.groupBy(*group_cols).agg(count("*").alias("n_new"))
    if len(group_cols) != 1 or not among:
        raise ValueError(
            "Counting into an observation takes one column and its values."
        )
    counts = [count_if(col(group_cols[0]) == value) for value in among]
    return df.observe(into, array(*counts).alias("n_new"))
