"""Data quality checks on landed batches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    lead,
    length,
    percentile,
    sequence,
    to_date,
    when,
)

from threadmill.functions.times import comment_time, explode_days, run_date
from threadmill.operators.comments import select_complete_comments
from threadmill.operators.incremental import COMMENT_IDENTITY, null_column_names
from threadmill.operators.selection import where_known
from threadmill.schemas import BATCH_COLUMNS
from threadmill.sources.daily import Daily

_BATCH_KEY = ("feed", "batch_date")


def compute_batch_sizes(batches: Daily) -> DataFrame:
    """Count rows, posts and incomplete rows per batch for one feed, including empty batches."""
    days = batches.days()
    df = batches.read(days)
    sizes = df.groupBy("batch_date").agg(
        count("*").alias("n_rows"),
        count_distinct("url").alias("n_posts"),
        count_if(null_column_names() != "").alias("n_incomplete"),
    )
    single_row = df.sparkSession.range(1, numPartitions=1)
    date_spine = single_row.select(explode_days(days).alias("batch_date"))
    return date_spine.join(sizes, "batch_date", "left").fillna(0)


def profile_columns(batches: DataFrame) -> DataFrame:
    """Compute null, empty-string and distinct counts and the maximum length per batch and column.

    Pre-aggregates by value, so a post body is shuffled and measured once rather than per comment.
    """
    return (
        batches.unpivot(list(_BATCH_KEY), list(BATCH_COLUMNS), "column_name", "value")
        .groupBy(*_BATCH_KEY, "column_name", "value")
        .agg(count("*").alias("n"))
        .groupBy(*_BATCH_KEY, "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(IF(value IS NULL, n, 0))").alias("n_null"),
            expr("sum(IF(value = '', n, 0))").alias("n_empty"),
            count("value").alias("n_distinct"),
            F.max(length("value")).alias("max_length"),
        )
    )


def detect_volume_anomalies(
    batches: DataFrame, baseline_days: int = 7, min_ratio: float = 0.5
) -> DataFrame:
    """Label each day from a feed's first batch to its last as `missing`, `low` or `ok`.

    A day is `low` if its row count is below `min_ratio` times its `baseline`, the median batch
    size over the preceding `baseline_days` days.
    """
    date_window = Window.partitionBy("feed").orderBy("batch_date")
    day_before_next = coalesce(
        date_sub(lead("batch_date").over(date_window), 1), "batch_date"
    )
    daily_counts = (
        batches.groupBy(*_BATCH_KEY)
        .agg(count("*").alias("n_rows"))
        .withColumn("until", day_before_next)
        .withColumn("day", explode(sequence("batch_date", "until")))
        .selectExpr(
            "feed", "day AS batch_date", "IF(day = batch_date, n_rows, NULL) AS n_rows"
        )
    )
    baseline = percentile("n_rows", 0.5).over(
        date_window.rowsBetween(-baseline_days, -1)
    )
    status = (
        when(col("n_rows") == 0, "missing")
        .when(col("n_rows") < col("baseline") * min_ratio, "low")
        .otherwise("ok")
    )
    with_baseline = daily_counts.withColumn("baseline", baseline).fillna(0, "n_rows")
    return with_baseline.withColumn("status", status)


def compute_capture_lag(batches: DataFrame) -> DataFrame:
    """Compute the distribution of days between a comment's displayed date and its first capture."""
    first_seen = (
        select_complete_comments(batches, *_BATCH_KEY)
        .groupBy("feed", *COMMENT_IDENTITY)
        .agg(F.min("batch_date").alias("batch_date"))
    )
    lag_days = datediff(run_date(), to_date(comment_time()))
    feed_window = Window.partitionBy("feed")
    total = F.sum("n_comments")
    return (
        where_known(first_seen, "lag_days", lag_days)
        .groupBy("feed", "lag_days")
        .agg(count("*").alias("n_comments"))
        .withColumn(
            "cumulative_share",
            total.over(feed_window.orderBy("lag_days")) / total.over(feed_window),
        )
    )
