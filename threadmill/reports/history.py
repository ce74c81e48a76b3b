"""Change tracking for posts and comments across daily captures.

Rows are first reduced to one per post (or comment) per day. All subsequent windows and arrays are
therefore bounded by the date range, regardless of how many comments a post has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, lead, row_number, struct

from threadmill.operators.skew import salted_lookup


def build_post_versions(batches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each post's title and body, with versions numbered from 1.

    If a day has several texts, the maximum is used. Reverting an edit starts a new version.
    """
    post_window = Window.partitionBy("feed", "url")
    date_window = post_window.orderBy("batch_date")
    return (
        batches.dropna(subset=["url", "title", "content"])
        .groupBy("feed", "url", "batch_date")
        .agg(F.max(struct("title", "content")).alias("text"))
        .withColumns(
            {
                "is_new": ~col("text").eqNullSafe(lag("text").over(date_window)),
                "day_before": lag("batch_date").over(date_window),
                "final_day": F.max("batch_date").over(post_window),
            }
        )
        .filter("is_new")
        .select(
            "feed",
            "url",
            row_number().over(date_window).alias("version_no"),
            "text.*",
            col("batch_date").alias("valid_from"),
            coalesce(lead("day_before").over(date_window), "final_day").alias(
                "last_seen"
            ),
            lead("batch_date").over(date_window).alias("valid_to"),
        )
    )


def detect_comment_changes(batches: DataFrame) -> DataFrame:
    """Detect comments `added` or `removed` between consecutive captures of each post in one feed.

    Comments are matched on author and text here, because their displayed time changes.
    """
    comment_key = ("url", "c_author", "c_content")
    snapshots = batches.select(*comment_key, "batch_date").dropna()
    post_window = Window.partitionBy("url").orderBy("batch_date")
    capture_dates = (
        snapshots.select("url", "batch_date")
        .distinct()
        .withColumn("before", lag("batch_date").over(post_window))
        .withColumn("after", lead("batch_date").over(post_window))
    )
    comment_window = Window.partitionBy(*comment_key).orderBy("batch_date")
    comment_history = (
        snapshots.distinct()
        .withColumn("seen_before", lag("batch_date").over(comment_window))
        .withColumn("seen_after", lead("batch_date").over(comment_window))
    )
    changes_expr = """
        stack(2, 'added', batch_date, before, seen_before IS NULL OR seen_before != before,
                 'removed', after, batch_date, NOT seen_after <=> after)
        AS (change_type, batch_date, previous_date, happened)
    """
    return (
        salted_lookup(comment_history, capture_dates, ["url", "batch_date"])
        .selectExpr(*comment_key, changes_expr)
        .filter("happened")
        .select(
            "url", "batch_date", "c_author", "c_content", "change_type", "previous_date"
        )
    )
