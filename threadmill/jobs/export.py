"""Export threads as nested JSON, one record per line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, pmod, row_number, struct

from threadmill.operators.comments import deduplicate_comments
from threadmill.operators.incremental import drop_incomplete
from threadmill.schemas import COMMENT_COLUMNS

_THREAD_KEYS = ["feed", "url"]
_BUCKET_KEYS = [*_THREAD_KEYS, "bucket"]
_BUCKETS_PER_THREAD = 1 << 14
_EXPORT_SCHEMA = (
    "url string, title string, datetime string, content string, n_comments bigint, "
    "part int, n_parts int, "
    "comments array<struct<c_author: string, c_datetime: string, c_content: string>>, feed string"
)
_ORDERED_COMMENTS_SQL = """
    transform(
        sort_array(collect_list(struct(c_datetime, c_author, c_content))),
        c -> struct(c.c_author AS c_author, c.c_datetime AS c_datetime, c.c_content AS c_content))
    AS comments
"""


def _posts(df: DataFrame) -> DataFrame:
    """Return one post per thread, choosing the version with the minimum (title, datetime, content)."""
    min_version = F.min(struct("title", "datetime", "content")).alias("post")
    return (
        df.groupBy(*_THREAD_KEYS)
        .agg(min_version)
        .select(*_THREAD_KEYS, "post.*")
        .hint("merge")
    )


def build_threads(warehouse_df: DataFrame) -> DataFrame:
    """Build one record per post, with distinct comments from all versions sorted by time and author.

    The largest thread must fit in a single task's memory. Otherwise, use `build_paginated_threads`.
    """
    complete_df = drop_incomplete(warehouse_df)
    by_thread = deduplicate_comments(complete_df).groupBy(*_THREAD_KEYS)
    nested_comments_df = by_thread.agg(
        count("*").alias("n_comments"), expr(_ORDERED_COMMENTS_SQL)
    )
    return _posts(complete_df).join(nested_comments_df, _THREAD_KEYS)


def build_paginated_threads(warehouse_df: DataFrame, part_size: int) -> DataFrame:
    """Like `build_threads`, but split threads with over `part_size` comments into `n_parts` records.

    Parts are numbered from 1, and all but the last contain exactly `part_size` comments. A comment's
    position is its rank within its hash bucket plus the total size of the preceding buckets, so no
    task has to hold or sort an entire thread.
    """
    if part_size < 1:
        raise ValueError("A part must hold at least one comment.")
    complete_df = drop_incomplete(warehouse_df)
    bucket = pmod(F.hash(*COMMENT_COLUMNS), lit(_BUCKETS_PER_THREAD))
    comments_df = deduplicate_comments(complete_df).withColumn("bucket", bucket)
    bucket_counts_df = comments_df.groupBy(*_BUCKET_KEYS).count()
    bucket_offset = F.sum("count").over(
        Window.partitionBy(*_THREAD_KEYS).orderBy("bucket")
    ) - col("count")
    rank = row_number().over(
        Window.partitionBy(*_BUCKET_KEYS).orderBy(*COMMENT_COLUMNS)
    )
    parts_df = (
        comments_df.withColumn("rank", rank)
        .join(
            bucket_counts_df.select(*_BUCKET_KEYS, bucket_offset.alias("n_before")),
            _BUCKET_KEYS,
        )
        .withColumn("part", expr(f"int((n_before + rank - 1) DIV {part_size}) + 1"))
        .groupBy(*_THREAD_KEYS, "part")
        .agg(expr(_ORDERED_COMMENTS_SQL))
    )
    thread_sizes_df = bucket_counts_df.groupBy(*_THREAD_KEYS).agg(
        F.sum("count").alias("n_comments"),
        ceil(F.sum("count") / part_size).cast("int").alias("n_parts"),
    )
    part_numbers = expr("explode(sequence(1, n_parts)) AS part")
    headers_df = (
        _posts(complete_df)
        .join(thread_sizes_df, _THREAD_KEYS)
        .select("*", part_numbers)
    )
    return headers_df.join(parts_df, [*_THREAD_KEYS, "part"]).select(
        *headers_df.columns, "comments"
    )


def export_threads(
    warehouse_df: DataFrame, path: str, part_size: int | None = 100_000
) -> None:
    """Write threads to a new directory, partitioned by feed. `part_size=None` disables pagination."""
    df = (
        build_threads(warehouse_df)
        if part_size is None
        else build_paginated_threads(warehouse_df, part_size)
    )
    df.write.partitionBy("feed").json(path)


def read_threads(spark: SparkSession, path: str) -> DataFrame:
    """Read exported threads. `part` and `n_parts` are null if the export was not paginated."""
    df = spark.read.schema(_EXPORT_SCHEMA).json(path, mode="FAILFAST")
    return df.select("feed", *(name for name in df.columns if name != "feed"))
