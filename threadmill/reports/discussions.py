"""Reports on discussion volume and timing by site, board and thread."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    length,
    percentile,
    percentile_approx,
    to_date,
)

from threadmill.feeds import FEEDS
from threadmill.functions.times import comment_time, epoch_minute, post_time
from threadmill.functions.urls import board, extract_links, extract_host
from threadmill.operators.comments import (
    deduplicate_comments,
    author_or_null,
    get_timestamped_comments,
)
from threadmill.operators.selection import top_n_per_group, where_known
from threadmill.operators.skew import lookup

_THREAD_KEY = ["feed", "url"]
_HOURS_PER_WEEK = 7 * 24


def _count_comments_and_authors(comments: DataFrame, *group_cols) -> DataFrame:
    return comments.groupBy(*group_cols).agg(
        count("*").alias("n_comments"),
        count_distinct(author_or_null()).alias("n_authors"),
    )


def rollup_by_site_and_board(stored: DataFrame) -> DataFrame:
    """Roll up exact comment, post and author counts by feed, site and board, with all subtotals.

    Each post belongs to one board, so post and comment counts are additive. Only authors need a
    distinct count at every level, and they are deduplicated per board first.
    """
    dimensions = (
        "feed",
        extract_host("url").alias("site"),
        board("url").alias("board"),
    )
    comments = deduplicate_comments(stored)
    posts = (
        comments.groupBy(*_THREAD_KEY)
        .agg(count("*").alias("n"))
        .select(*dimensions, "n")
    )
    authors = comments.select(*dimensions, author_or_null().alias("author")).distinct()
    # A placeholder row with a null feed ensures a grand total even when the input is empty.
    placeholder = stored.sparkSession.range(1, numPartitions=1).select()
    return (
        posts.unionByName(authors, allowMissingColumns=True)
        .unionByName(placeholder, allowMissingColumns=True)
        .withColumn("person", expr("feed || ':' || author"))
        .rollup("feed", "site", "board")
        .agg(
            expr("3 - bit_count(grouping_id())").alias("level"),
            expr("coalesce(sum(n), 0)").alias("n_comments"),
            count("n").alias("n_posts"),
            count_distinct("person").alias("n_authors"),
        )
        .filter("level = 0 OR feed IS NOT NULL")
        .fillna("*")
        .select("level", "feed", "site", "board", "n_comments", "n_posts", "n_authors")
    )


def summarize_threads(stored: DataFrame) -> DataFrame:
    """Compute the comment count, author count and comment timing of each thread.

    The median is exact. It is computed from per-minute counts, so its input is bounded by the
    thread's lifetime rather than its number of comments.
    """
    comments = deduplicate_comments(stored)
    comment_times = (
        comments.groupBy(*_THREAD_KEY, comment_time().alias("commented_at"))
        .agg(count("*").alias("n"))
        .groupBy(*_THREAD_KEY)
        .agg(
            F.min("commented_at").alias("first_comment_at"),
            F.max("commented_at").alias("last_comment_at"),
            percentile(epoch_minute("commented_at"), 0.5, col("n")).alias(
                "median_minute"
            ),
        )
    )
    post_times = (
        stored.select(*_THREAD_KEY, "datetime")
        .distinct()
        .transform(where_known, "posted_at", post_time())
        .groupBy(*_THREAD_KEY)
        .agg(F.min("posted_at").alias("posted_at"))
    )
    return (
        _count_comments_and_authors(comments, *_THREAD_KEY)
        .join(post_times, _THREAD_KEY, "left")
        .join(comment_times, _THREAD_KEY, "left")
        .withColumn(
            "median_delay_minutes", col("median_minute") - epoch_minute("posted_at")
        )
        .drop("median_minute")
    )


def get_top_threads(stored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's most commented threads, breaking ties by most authors, then lowest URL."""
    comments = get_timestamped_comments(stored).withColumn(
        "comment_date", to_date("commented_at")
    )
    counts = _count_comments_and_authors(comments, "feed", "comment_date", "url")
    order_by = [desc("n_comments"), desc("n_authors"), "url"]
    return top_n_per_group(counts, ["feed", "comment_date"], order_by, top_n)


def count_by_weekday_hour(stored: DataFrame) -> DataFrame:
    """Count comments per feed for each of the 168 hours of the week, with Monday as weekday 1."""
    feed_names = [feed.name for feed in FEEDS]
    hour_of_week = expr("weekday(commented_at) * 24 + hour(commented_at)").alias(
        "hour_no"
    )
    counts = (
        get_timestamped_comments(stored)
        .groupBy(hour_of_week)
        .agg(*(count_if(col("feed") == name).alias(name) for name in feed_names))
    )
    count_maps = counts.agg(
        *(
            expr(f"map_from_entries(collect_list((hour_no, {name}))) AS {name}")
            for name in feed_names
        ),
        *(F.sum(name).alias(f"all_{name}") for name in feed_names),
    )
    return count_maps.withColumn(
        "n", expr(f"explode(sequence(0, {_HOURS_PER_WEEK - 1}))")
    ).selectExpr(
        "CAST(n div 24 + 1 AS INT) AS weekday",
        "pmod(n, 24) AS hour_of_day",
        *(f"coalesce({name}[n], 0) AS n_{name}" for name in feed_names),
        *(
            f"try_divide(coalesce({name}[n], 0), all_{name}) AS {name}_share"
            for name in feed_names
        ),
    )


def estimate_reply_delay_quantiles(
    stored: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 post-to-comment delay in minutes for each site.

    The quantiles come from mergeable sketches, with a rank error of at most `1 / accuracy`.
    Comments dated before their post are excluded.
    """
    comments = deduplicate_comments(stored, within=("feed", "datetime")).withColumns(
        {"posted_at": post_time(), "commented_at": comment_time()}
    )
    return (
        where_known(
            comments, "delay", epoch_minute("commented_at") - epoch_minute("posted_at")
        )
        .filter("delay >= 0")
        .groupBy("feed", extract_host("url").alias("site"))
        .agg(
            count("*").alias("n_delays"),
            percentile_approx("delay", [0.5, 0.9, 0.99], accuracy).alias("q"),
        )
        .selectExpr(
            "feed", "site", "n_delays", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_copy_paste_comments(
    stored: DataFrame, min_length: int = 20, min_posts: int = 3
) -> DataFrame:
    """Find long comment texts duplicated on many posts across feeds, such as ads and campaigns."""
    return (
        deduplicate_comments(stored.filter(length("c_content") >= min_length))
        .groupBy("c_content", "feed")
        .agg(
            count_distinct("url").alias("n_posts"),
            count("*").alias("n_comments"),
            count_distinct(author_or_null()).alias("n_authors"),
        )
        .groupBy("c_content")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_posts", "n_comments", "n_authors")
            ),
            count("*").cast("int").alias("n_feeds"),
        )
        .filter(col("n_posts") >= min_posts)
    )


def extract_body_links(df: DataFrame) -> DataFrame:
    """Return distinct (`url`, `link`) pairs for the links in any version of a post's body."""
    bodies = df.filter("url IS NOT NULL AND contains(content, 'https://')")
    return bodies.select(
        "url", explode(extract_links("content")).alias("link")
    ).distinct()


def compute_thread_sizes(df: DataFrame) -> DataFrame:
    """Count distinct comments per `url` for one feed, including threads with no comments."""
    comments = df.select("url", "c_author", "c_datetime", "c_content").filter(
        "url IS NOT NULL"
    )
    return comments.groupBy("url").agg(
        count_distinct("c_author", "c_datetime", "c_content").alias("n_comments")
    )


def find_cited_articles(forum: DataFrame, news: DataFrame) -> DataFrame:
    """Find stored articles linked from forum posts, with forum and news comment counts."""
    citations = (
        lookup(extract_body_links(forum), compute_thread_sizes(forum), ["url"])
        .groupBy(col("link").alias("news_url"))
        .agg(
            count("*").alias("n_forum_posts"),
            F.sum("n_comments").alias("n_forum_comments"),
        )
    )
    return citations.join(
        compute_thread_sizes(news).toDF("news_url", "n_news_comments"), "news_url"
    )
