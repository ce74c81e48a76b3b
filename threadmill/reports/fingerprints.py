"""Audits of fingerprint-based deduplication. None of these reports shuffles post bodies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    first,
    length,
    lit,
    lower,
    unhex,
    when,
    xxhash64,
)

from threadmill.functions.identity import digest, fingerprint, concat_identity_parts
from threadmill.operators.incremental import (
    TEXT_IDENTITY,
    drop_incomplete,
    aggregate_fingerprint_days,
    select_new_keys,
    null_column_names,
    prefilter_history,
    with_fingerprint,
)
from threadmill.operators.membership import prefilter
from threadmill.operators.skew import lookup, salted_lookup
from threadmill.runtime import keeps_only_result, materialize
from threadmill.schemas import COMMENT_COLUMNS, WAREHOUSE_COLUMNS


def _with_hash_and_lengths(rows: DataFrame) -> DataFrame:
    """Add the 32-byte fingerprint and two lengths, which together identify the three text values."""
    return rows.withColumns(
        {
            "dup_hash": unhex(fingerprint(concat_identity_parts(*TEXT_IDENTITY))),
            "title_length": length("title"),
            "content_length": length("content"),
        }
    )


def _hex_encode_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("dup_hash", lower(F.hex("dup_hash")))


def reconcile_batches(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Dry-run a load, counting each batch's rows as incomplete, stored, seen earlier or new."""
    dup_hash = when(
        null_column_names() == "", fingerprint(concat_identity_parts(*TEXT_IDENTITY))
    )
    batch_hashes, stored_hashes = prefilter_history(
        batches.select("feed", dup_hash.alias("dup_hash"), "batch_date"),
        stored.select("feed", "dup_hash").filter("dup_hash IS NOT NULL"),
    )
    # Stored rows have a null date and sort first. The window has one row per fingerprint and day.
    date_window = Window.partitionBy("feed", "dup_hash").orderBy(
        asc_nulls_first("batch_date")
    )
    outcome_expr = """
        CASE WHEN dup_hash IS NULL THEN 'incomplete'
             WHEN first_day IS NULL THEN 'stored'
             WHEN first_day < batch_date THEN 'earlier'
             ELSE 'new' END
    """
    return (
        batch_hashes.unionByName(stored_hashes, allowMissingColumns=True)
        .groupBy("feed", "dup_hash", "batch_date")
        .agg(count("*").alias("n"))
        .withColumn("first_day", first("batch_date").over(date_window))
        .filter("batch_date IS NOT NULL")
        .withColumn("outcome", expr(outcome_expr))
        .groupBy("feed", "batch_date")
        .agg(
            F.sum("n").alias("n_rows"),
            *(
                expr(f"sum(IF(outcome = '{name}', n, 0))").alias(f"n_{name}")
                for name in ("incomplete", "stored", "earlier", "new")
            ),
            expr("count_if(outcome = 'new')").alias("n_new_hashes"),
        )
    )


def find_in_batch_duplicates(batches: DataFrame) -> DataFrame:
    """Find fingerprints duplicated within a batch, with distinct row, author and URL counts.

    Most rows are unique, so a first pass over 8-byte hashes filters out nearly all of them.
    """
    key = ("feed", "batch_date", "dup_hash")
    non_key_cols = (
        "title_length",
        "content_length",
        "url",
        "datetime",
        "c_author",
        "c_datetime",
    )
    short_hash = xxhash64("feed", "batch_date", concat_identity_parts(*TEXT_IDENTITY))
    rows = drop_incomplete(batches).withColumn("code", short_hash)
    duplicate_hashes = materialize(rows.groupBy("code").count().filter("count > 1"))
    return (
        _with_hash_and_lengths(prefilter(rows, duplicate_hashes, ["code"]))
        .groupBy(*key, *non_key_cols)
        .agg(count("*").alias("n"))
        .groupBy(*key)
        .agg(
            F.sum("n").alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            count_distinct("c_author").alias("n_authors"),
            count_distinct("url").alias("n_urls"),
        )
        .filter("n_rows > 1")
        .transform(_hex_encode_hash)
    )


def find_collisions(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Find fingerprint collisions where different field values concatenate to the same string."""
    key = ["feed", "dup_hash"]
    texts = batches.select("feed", *TEXT_IDENTITY).union(
        stored.select("feed", *TEXT_IDENTITY)
    )
    signatures = _with_hash_and_lengths(texts.dropna()).select(
        *key, "title_length", "content_length"
    )
    variants = signatures.distinct()
    collisions = (
        variants.groupBy(*key)
        .agg(count("*").alias("n_variants"))
        .filter("n_variants > 1")
    )
    return _hex_encode_hash(lookup(variants, collisions, key))


@keeps_only_result
def suppressed_comments(batches: DataFrame, stored: DataFrame) -> DataFrame:
    """Find comments never loaded because another author or URL already had their fingerprint."""
    comment_key = ("feed", "url", "c_author", "c_content")
    join_keys = ["feed", "dup_hash", "batch_date"]
    incoming = materialize(
        with_fingerprint(drop_incomplete(batches)).select(
            *comment_key, "dup_hash", "batch_date"
        )
    )
    new_keys = select_new_keys(
        aggregate_fingerprint_days(incoming, stored, ("feed", "dup_hash"))
    )
    kept_flag = lit(True).alias("kept")
    return (
        salted_lookup(incoming, new_keys.select("*", kept_flag), join_keys, "left")
        .unionByName(stored.select(*comment_key, kept_flag), allowMissingColumns=True)
        .groupBy(*comment_key)
        .agg(
            bool_or("kept").alias("kept"),
            F.min("batch_date").alias("first_seen"),
            count_distinct("batch_date").alias("n_days"),
        )
        .filter("kept IS NULL")
        .drop("kept")
    )


def compute_edit_reinsert_cost(stored: DataFrame) -> DataFrame:
    """Count the comments reinserted after a title or body change, per edited post."""
    return (
        drop_incomplete(stored)
        .groupBy(
            "feed",
            "url",
            unhex(digest("title", "content")).alias("version"),
            unhex(digest(*COMMENT_COLUMNS)).alias("comment"),
        )
        .agg(count("*").alias("n"))
        .groupBy("feed", "url")
        .agg(
            count_distinct("version").alias("n_versions"),
            count_distinct("comment").alias("n_comments"),
            F.sum("n").alias("n_rows"),
            expr("count(*) - count(DISTINCT comment)").alias("n_reinserted"),
        )
        .filter("n_versions > 1")
    )


def audit_hashes(stored: DataFrame) -> DataFrame:
    """Find stored rows with nulls, or whose `concatenated` or `dup_hash` mismatches their text."""
    expected_text = concat_identity_parts(*TEXT_IDENTITY)
    has_null = expr(" OR ".join(f"{name} IS NULL" for name in WAREHOUSE_COLUMNS))
    problem = (
        when(has_null, "null_value")
        .when(col("concatenated") != expected_text, "text_mismatch")
        .when(col("dup_hash") != fingerprint(expected_text), "hash_mismatch")
    )
    return stored.select(
        "feed",
        "dup_hash",
        "url",
        "c_author",
        "c_datetime",
        problem.alias("problem"),
        fingerprint(expected_text).alias("expected_hash"),
    ).filter("problem IS NOT NULL")
