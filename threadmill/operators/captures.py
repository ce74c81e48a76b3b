"""Deduplicate page fetch attempts and join listed URLs to their captures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, max_by, octet_length, struct

from threadmill.feeds import Feed
from threadmill.functions.text import has_text
from threadmill.functions.times import load_time

PAGE_KEY = ("url", "batch_date")


def with_fetched_flag(captures: DataFrame) -> DataFrame:
    """Add a `fetched` flag, so failed attempts remain identifiable after the HTML is dropped."""
    return captures.withColumn("fetched", expr("html IS NOT NULL"))


def is_late(feed: Feed) -> Column:
    """Return whether a capture was fetched too late for its daily load."""
    return col("fetched_at") >= load_time(feed.lag_days)


def replace_html_with_size(captures: DataFrame) -> DataFrame:
    """Replace any HTML columns with `html_bytes`: the page size, or null if the fetch failed."""
    if "html" not in captures.columns:
        return captures
    return captures.withColumn("html_bytes", octet_length("html")).drop(
        "html", "comments_html"
    )


def get_latest_captures(
    captures: DataFrame, keys: Sequence[str] = PAGE_KEY
) -> DataFrame:
    """Return the latest successful capture for each page and day, with `n_attempts`.

    `captures` must have `capture_id` and `fetched`. If no attempt succeeded, all columns except the
    keys and the count are null. Partial aggregation runs before the shuffle, so a heavily retried
    page does not cause skew.
    """
    value_cols = [name for name in captures.columns if name not in keys]
    latest = max_by(struct(*value_cols), expr("IF(fetched, capture_id, NULL)"))
    return (
        captures.groupBy(*keys)
        .agg(latest.alias("latest"), count("*").alias("n_attempts"))
        .select(*keys, "latest.*", "n_attempts")
    )


def join_latest_captures(urls: DataFrame, captures: DataFrame) -> DataFrame:
    """Left join each distinct listed `url` and `batch_date` to its latest successful capture.

    Null and blank URLs are skipped. `n_listed` counts how often a URL was listed, and `n_attempts`
    its fetch attempts. Both sides are aggregated on the join key, so the join adds no shuffle.
    """
    url_counts = (
        urls.filter(has_text("url"))
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("n_listed"))
    )
    latest_captures = get_latest_captures(captures).hint("merge")
    return url_counts.join(latest_captures, list(PAGE_KEY), "left").fillna(
        {"n_attempts": 0}
    )
