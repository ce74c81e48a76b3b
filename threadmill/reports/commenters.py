"""Commenter activity, sessions and retention. Excludes closed accounts, which have no name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    length,
    to_date,
    unix_date,
)

from threadmill.functions.times import comment_time, epoch_minute, week_start
from threadmill.functions.urls import extract_host
from threadmill.operators.comments import deduplicate_comments, get_timestamped_comments
from threadmill.operators.selection import where_known
from threadmill.operators.skew import salted_lookup

_AUTHOR_KEY = ["feed", "c_author"]


def _filter_named_authors(stored: DataFrame) -> DataFrame:
    return stored.filter("c_author != ''")


def _get_author_days(stored: DataFrame) -> DataFrame:
    df = _filter_named_authors(stored).select(*_AUTHOR_KEY, "c_datetime")
    return where_known(df, "comment_date", to_date(comment_time()))


def build_author_profiles(stored: DataFrame) -> DataFrame:
    """Compute comment and post counts, mean comment length, top site and active days per author."""
    comments = deduplicate_comments(_filter_named_authors(stored))
    volume_stats = (
        comments.groupBy(*_AUTHOR_KEY, "url")
        .agg(count("*").alias("n"), F.sum(length("c_content")).alias("length"))
        .groupBy(*_AUTHOR_KEY, extract_host("url").alias("site"))
        .agg(
            F.sum("n").alias("n"),
            F.sum("length").alias("length"),
            count("*").alias("n_posts"),
        )
        .groupBy(*_AUTHOR_KEY)
        .agg(
            F.sum("n").alias("n_comments"),
            F.sum("n_posts").alias("n_posts"),
            expr("sum(length) / sum(n)").alias("mean_length"),
            expr("min_by(site, struct(-n, site))").alias("top_site"),
        )
    )
    activity_stats = (
        comments.withColumn("day", to_date(comment_time()))
        .groupBy(*_AUTHOR_KEY)
        .agg(
            count_distinct("day").alias("n_active_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return volume_stats.join(activity_stats, _AUTHOR_KEY)


def sessionize_comments(stored: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return each author's sessions, numbered from 1 and split at gaps longer than `gap_minutes`.

    Comments are bucketed into slots of `gap_minutes`, so no session break can fall within a slot.
    The window runs over an author's slots rather than their comments, so the date range bounds it.
    """
    minute = epoch_minute("commented_at")
    comments = get_timestamped_comments(_filter_named_authors(stored)).select(
        *_AUTHOR_KEY, "url", "commented_at", floor(minute / gap_minutes).alias("slot")
    )
    slot_window = Window.partitionBy(*_AUTHOR_KEY).orderBy("slot")
    slots = (
        comments.groupBy(*_AUTHOR_KEY, "slot")
        .agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
        .withColumn(
            "is_break", col("first") - lag("last").over(slot_window) > gap_minutes
        )
        .withColumn(
            "session_no", count_if("is_break").over(slot_window).cast("int") + 1
        )
        .select(*_AUTHOR_KEY, "slot", "session_no")
    )
    return (
        salted_lookup(comments, slots, [*_AUTHOR_KEY, "slot"])
        .groupBy(*_AUTHOR_KEY, "session_no")
        .agg(
            F.min("commented_at").alias("started_at"),
            F.max("commented_at").alias("ended_at"),
            count("*").alias("n_comments"),
            count_distinct("url").alias("n_posts"),
        )
    )


def compute_cohort_retention(stored: DataFrame) -> DataFrame:
    """Compute weekly author retention, with cohorts defined by the week of the first comment."""
    cohort_key = ("feed", "cohort_week")
    return (
        _get_author_days(stored)
        .groupBy(*_AUTHOR_KEY)
        .agg(collect_set(week_start("comment_date")).alias("weeks"))
        .selectExpr("feed", "array_min(weeks) AS cohort_week", "explode(weeks) AS week")
        .withColumn(
            "week_offset", expr("CAST(datediff(week, cohort_week) div 7 AS INT)")
        )
        .groupBy(*cohort_key, "week_offset")
        .agg(count("*").alias("n_active"))
        .withColumn(
            "cohort_size", F.max("n_active").over(Window.partitionBy(*cohort_key))
        )
        .withColumn("retention", expr("n_active / cohort_size"))
    )


def build_daily_author_sketches(stored: DataFrame, precision: int = 15) -> DataFrame:
    """Build a daily HyperLogLog `sketch` of authors, with about 0.6% error at default precision."""
    return (
        _get_author_days(stored)
        .groupBy("feed", "comment_date")
        .agg(hll_sketch_agg("c_author", precision).alias("sketch"))
    )


def estimate_rolling_authors(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct author counts using only the daily sketches."""
    date_window = Window.partitionBy("feed").orderBy(unix_date("comment_date"))
    rolling_sketch = hll_union_agg("sketch").over(date_window.rangeBetween(-6, 0))
    return sketches.select(
        "feed",
        "comment_date",
        hll_sketch_estimate("sketch").alias("authors_day"),
        hll_sketch_estimate(rolling_sketch).alias("authors_7d"),
    )
