"""Term frequency, trending term and keyword mention reports."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    contains,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_keys,
    to_date,
    unix_date,
)

from threadmill.functions.text import normalize_nfc, words
from threadmill.functions.times import post_time, week_start
from threadmill.operators.comments import deduplicate_comments, select_complete_comments
from threadmill.operators.incremental import COMMENT_IDENTITY
from threadmill.operators.selection import top_n_per_group, where_known


def find_trending_title_terms(warehouse_df: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each feed's top title terms per week, ranked by week-over-week gain in post count."""
    titles = warehouse_df.select("feed", "url", "datetime", "title").dropna().distinct()
    term_window = Window.partitionBy("feed", "term").orderBy(unix_date("week_start"))
    previous_week_count = F.sum("n_posts").over(term_window.rangeBetween(-7, -7))
    gains = (
        where_known(titles, "week_start", week_start(to_date(post_time())))
        .select("feed", "week_start", "url", explode(words("title")).alias("term"))
        .groupBy("feed", "week_start", "term")
        .agg(count_distinct("url").alias("n_posts"))
        .withColumn("n_previous", coalesce(previous_week_count, lit(0)))
        .withColumn("gain", expr("n_posts - n_previous"))
        .filter("gain > 0")
    )
    return top_n_per_group(gains, ["feed", "week_start"], [desc("gain"), "term"], top_n)


def count_keyword_mentions(
    warehouse_df: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Count the posts and comments containing each keyword, per feed and post date.

    Matching is case-insensitive and uses NFC normalization, so decomposed Hangul also matches.
    """
    post_texts = (
        warehouse_df.select("feed", "url", "datetime", "title", "content")
        .filter("url IS NOT NULL")
        .distinct()
        .select(
            "feed", "url", "datetime", explode(array("title", "content")).alias("text")
        )
    )
    comment_texts = select_complete_comments(
        warehouse_df, "feed", "datetime"
    ).selectExpr("*", "c_content AS text")
    keyword_map = map_from_arrays(
        lit(list(dict.fromkeys(keywords))),
        lit(
            [
                unicodedata.normalize("NFC", word).lower()
                for word in dict.fromkeys(keywords)
            ]
        ),
    ).cast("map<string, string>")
    matches = map_filter(
        keyword_map, lambda _, normalized: contains("text", normalized)
    )
    mentions = (
        post_texts.unionByName(comment_texts, allowMissingColumns=True)
        .withColumn("text", lower(normalize_nfc("text")))
        .withColumn("keyword", explode(map_keys(matches)))
    )
    group_keys = ("feed", "post_date", "keyword")
    return (
        where_known(mentions, "post_date", to_date(post_time()))
        .select(*group_keys, *COMMENT_IDENTITY)
        .distinct()
        .groupBy(*group_keys)
        .agg(
            expr("count_if(c_content IS NULL)").alias("n_posts"),
            count("c_content").alias("n_comments"),
        )
    )


def find_frequent_terms(
    warehouse_df: DataFrame, min_share: float = 0.0035
) -> DataFrame:
    """Return the terms that account for at least `min_share` of all words in a feed's comments.

    Map-side partial aggregation makes counting as cheap as an approximate sketch, so `n_estimate`
    is exact despite its name. The broadcast totals contain only one row per feed.
    """
    counts = (
        deduplicate_comments(warehouse_df)
        .select("feed", explode(words("c_content")).alias("term"))
        .groupBy("feed", "term")
        .agg(count("*").alias("n_estimate"))
    )
    totals = counts.groupBy("feed").agg(F.sum("n_estimate").alias("n_total"))
    is_frequent = col("n_estimate") >= col("n_total") * min_share
    return counts.join(broadcast(totals), "feed").filter(is_frequent)
