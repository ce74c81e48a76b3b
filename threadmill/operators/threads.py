"""Extract posts and comments from post pages.

A thread is a post with its comments nested in an array. Rows stay nested for as long as
possible, because flattening duplicates the post body for every comment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    when,
)

from threadmill.feeds import FORUM, NEWS, Feed
from threadmill.functions.text import last_segment, remove_newlines
from threadmill.operators.captures import (
    PAGE_KEY,
    join_latest_captures,
    get_latest_captures,
    with_fetched_flag,
)
from threadmill.operators.extract import extract_fields
from threadmill.operators.membership import prefilter_by_key_count
from threadmill.operators.skew import replicate_rows, salted_lookup
from threadmill.runtime import materialize_measured, spread
from threadmill.schemas import (
    BATCH_COLUMNS,
    COMMENT_COLUMNS,
    POST_COLUMNS,
    REJECTED_URLS_SCHEMA,
)

REQUIRED_FIELDS = ("title", "datetime", "content")


def parse_threads(pages: DataFrame, feed: Feed, *, comments: bool = True) -> DataFrame:
    """Parse each capture into one row with the post fields, `has_comment_link` and `comments`.

    Pages are parsed at read time, so later shuffles move extracted fields instead of raw HTML.
    Missing fields are null. With `comments=False`, comments are not parsed.
    """
    return _parse_pages(spread(pages), feed, comments)


def _parse_pages(pages: DataFrame, feed: Feed, comments: bool) -> DataFrame:
    fields = dict(feed.post)
    if feed.comment_link:
        fields["has_comment_link"] = feed.comment_link
    if comments:
        fields["comments"] = feed.comments
    views = sorted({"html", *(field.view for field in fields.values())})
    captures = with_fetched_flag(pages).select(
        "capture_id", *PAGE_KEY, "fetched", *views
    )

    column_exprs = {"content": remove_newlines("content")}
    if feed.time_ends_byline:
        column_exprs["datetime"] = last_segment("datetime")
    if not feed.comment_link:
        column_exprs["has_comment_link"] = lit(True)
    threads = extract_fields(captures, fields).withColumns(column_exprs)
    return (
        clear_unlinked_comments(threads) if comments and feed.comment_link else threads
    )


def clear_unlinked_comments(threads: DataFrame) -> DataFrame:
    """Set `comments` to an empty array for posts with no comment link, keeping the post rows."""
    return threads.withColumn(
        "comments", expr("IF(has_comment_link, comments, array())")
    )


def reject_reason() -> Column:
    """Return a capture's rejection reason, or null if valid. Empty strings count as present."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'no_{name}'" for name in REQUIRED_FIELDS
    )
    return expr(f"CASE WHEN fetched IS NOT TRUE THEN 'fetch_failed' {null_checks} END")


def filter_valid_posts(threads: DataFrame) -> DataFrame:
    """Keep threads with a non-null title, timestamp and body."""
    return threads.dropna(subset=list(REQUIRED_FIELDS))


def flatten_comments(threads: DataFrame) -> DataFrame:
    """Explode to one row per comment, with the post columns and zero-based page position `pos`."""
    post_columns = [name for name in threads.columns if name != "comments"]
    exploded = threads.select(
        *post_columns, posexplode("comments").alias("pos", "comment")
    )
    return exploded.select(*post_columns, "pos", "comment.*")


def filter_valid_comments(comments: DataFrame) -> DataFrame:
    """Keep comments with a non-null author, timestamp and text, which excludes deleted comments."""
    return comments.dropna(subset=list(COMMENT_COLUMNS))


def build_comment_rows(threads: DataFrame) -> DataFrame:
    """Return one row per valid comment on a valid post."""
    return filter_valid_comments(flatten_comments(filter_valid_posts(threads)))


def _extract_posts(pages: DataFrame, feed: Feed) -> DataFrame:
    posts = filter_valid_posts(parse_threads(pages, feed, comments=False))
    return posts.select("capture_id", "batch_date", *POST_COLUMNS, "has_comment_link")


def _page_comments(pages: DataFrame, feed: Feed) -> DataFrame:
    comments = build_comment_rows(parse_threads(pages, feed))
    return comments.select("capture_id", "pos", "url", *COMMENT_COLUMNS)


def extract_forum_posts(pages: DataFrame) -> DataFrame:
    """Extract the post from each valid forum capture."""
    return _extract_posts(pages, FORUM).drop("has_comment_link")


def extract_news_articles(pages: DataFrame) -> DataFrame:
    """Extract the article from each valid news capture, flagging whether comments are enabled."""
    return _extract_posts(pages, NEWS)


def extract_forum_comments(pages: DataFrame) -> DataFrame:
    """Extract comments from each forum capture. Skipped comments leave gaps in `pos`."""
    return _page_comments(pages, FORUM)


def extract_news_comments(pages: DataFrame) -> DataFrame:
    """Extract comments from each news capture, using its expanded comment view if available."""
    return _page_comments(pages, NEWS)


def build_visits(
    urls: DataFrame, pages: DataFrame, feed: Feed, *, comments: bool = True
) -> DataFrame:
    """Return the parsed thread or rejection `reason` for each distinct listed URL and day.

    Captures are selected first to avoid parsing superseded or unlisted ones.
    """
    attempts = with_fetched_flag(pages).select("capture_id", *PAGE_KEY, "fetched")
    latest, metrics = materialize_measured(
        join_latest_captures(urls, attempts), n="count(capture_id)"
    )
    capture_ids = latest.select("capture_id").dropna()
    threads = _parse_pages(
        prefilter_by_key_count(spread(pages), capture_ids, metrics["n"]), feed, comments
    )
    visits = latest.join(
        threads.drop("fetched").hint("merge"), ["capture_id", *PAGE_KEY], "left"
    )
    reason = when(expr("n_attempts = 0"), "not_captured").otherwise(reject_reason())
    return visits.withColumn("reason", reason)


def get_rejected_visits(visits: DataFrame) -> DataFrame:
    """Return listed URLs that produced no valid post, for retry or inspection."""
    return visits.filter("reason IS NOT NULL").select(
        "batch_date", *REJECTED_URLS_SCHEMA.names
    )


def build_batch_rows(visits: DataFrame, *, pair_repeats: bool = False) -> DataFrame:
    """Build the daily batch rows, one per comment. Posts without comments produce no rows.

    With `pair_repeats`, each occurrence of a listed URL counts as a visit, and every visit's post
    is joined to every visit's comments. These visits share the same page, so the many-to-many join
    is equivalent to replicating each thread `n_listed` squared times.
    """
    threads = (
        replicate_rows(visits, expr("n_listed * n_listed")) if pair_repeats else visits
    )
    return build_comment_rows(threads).select("batch_date", *BATCH_COLUMNS)


def join_posts_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Perform a null-safe inner join on all columns of `posts`. Duplicate keys multiply rows.

    Duplicate posts are aggregated to a count first, so no join key is skewed on both sides.
    """
    post_counts = posts.groupBy(*posts.columns).agg(count("*").alias("n_visits"))
    joined = replicate_rows(
        salted_lookup(comments, post_counts, posts.columns), col("n_visits")
    )
    return joined.select(
        *posts.columns, *(c for c in comments.columns if c not in posts.columns)
    )


def find_posts_without_comments(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Return the distinct posts that `join_posts_comments` drops, with their visit counts."""
    combined = posts.withColumn("is_visit", lit(True)).unionByName(
        comments.select(*posts.columns).withColumn("is_visit", lit(False))
    )
    return (
        combined.groupBy(*posts.columns)
        .agg(count("*").alias("n_visits"), bool_and("is_visit").alias("only_visits"))
        .filter("only_visits")
        .drop("only_visits")
    )


def extraction_counts(threads: DataFrame) -> DataFrame:
    """Count attempted pages and the posts and comments in their latest captures, per day."""
    is_complete = " AND ".join(f"item.{name} IS NOT NULL" for name in COMMENT_COLUMNS)
    capture_stats = threads.withColumn("is_post", reject_reason().isNull()).selectExpr(
        "capture_id",
        *PAGE_KEY,
        "fetched",
        "is_post",
        "size(comments) AS n_items",
        f"size(filter(comments, item -> {is_complete})) AS n_whole",
    )
    return (
        get_latest_captures(capture_stats)
        .groupBy("batch_date")
        .agg(
            count("*").alias("n_pages"),
            count_if("is_post").alias("n_posts"),
            expr("sum(IF(is_post, n_whole, 0))").alias("n_comments"),
            expr("sum(IF(is_post, n_items - n_whole, 0))").alias("n_skipped_comments"),
        )
    )
