"""Extract the post URLs to crawl from listing pages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, posexplode

from threadmill.feeds import FEATURED_ROW_CLASS, FORUM, NEWS, Feed
from threadmill.functions.text import has_text
from threadmill.functions.times import day_label, explode_days
from threadmill.functions.urls import fill_day_template, prefix_url
from threadmill.operators.captures import (
    PAGE_KEY,
    get_latest_captures,
    with_fetched_flag,
)
from threadmill.operators.extract import extract_fields
from threadmill.operators.membership import prefilter
from threadmill.runtime import estimate_size_bytes, spread, union_all

MAX_BROADCAST_SOURCE_BYTES = 4 << 20


def is_featured() -> Column:
    """Return whether a link is in a featured row. False, not null, if the row has no class."""
    return col("row_class").eqNullSafe(FEATURED_ROW_CLASS)


def drop_featured(links: DataFrame) -> DataFrame:
    """Drop featured rows, which repeat popular posts at the top of every board."""
    return links.filter(~is_featured()) if "row_class" in links.columns else links


def union_urls(*url_dfs: DataFrame) -> DataFrame:
    """Union the URL lists of several boards, keeping duplicates."""
    return union_all(url_dfs)


def _explode_links(parsed_df: DataFrame) -> DataFrame:
    other_cols = [name for name in parsed_df.columns if name != "links"]
    exploded_df = parsed_df.select(
        *other_cols, posexplode("links").alias("pos", "link")
    )
    return exploded_df.select(*other_cols, "pos", "link.*")


def extract_page_links(listings: DataFrame, feed: Feed) -> DataFrame:
    """Extract all post links from each capture, with their zero-based `pos` in the page."""
    pages = spread(listings).selectExpr("capture_id", "url AS listing_url", "html")
    links = _explode_links(extract_fields(pages, {"links": feed.links}))
    return links.select("capture_id", "pos", "listing_url", *feed.links.fields)


def extract_forum_links(listings: DataFrame) -> DataFrame:
    """Extract post links from board listings, with their row class and a `featured` flag."""
    return extract_page_links(listings, FORUM).withColumn("featured", is_featured())


def extract_news_links(listings: DataFrame) -> DataFrame:
    """Extract article links from the latest-news section of listings."""
    return extract_page_links(listings, NEWS)


def parse_source_listings(
    sources: DataFrame, listings: DataFrame, feed: Feed, days: Sequence[date]
) -> DataFrame:
    """Return the successful captures of a feed's sources on `days`, each with a `links` array.

    Source URLs may contain a date placeholder, so they are expanded per day to allow an equi-join.
    Captures of other pages are dropped before parsing, and no HTML is shuffled.
    """
    source_urls = (
        sources.filter(col("feed") == feed.name)
        .select("source_url", "link_prefix", explode_days(days).alias("batch_date"))
        .withColumn("url", fill_day_template("source_url", day_label("batch_date")))
    )
    join_keys = list(PAGE_KEY)
    fields = {"links": feed.links}
    pages = with_fetched_flag(
        spread(listings).select("capture_id", *join_keys, "html")
    ).filter("fetched")
    if estimate_size_bytes(sources) * len(days) <= MAX_BROADCAST_SOURCE_BYTES:
        return extract_fields(
            pages.join(broadcast(source_urls), join_keys).drop("url"), fields
        )
    return (
        extract_fields(prefilter(pages, source_urls, join_keys), fields)
        .join(source_urls, join_keys)
        .drop("url")
    )


def extract_post_urls(parsed_listings: DataFrame) -> DataFrame:
    """Return the `batch_date`, `capture_id` and `url` of each non-featured, non-blank link."""
    links = drop_featured(_explode_links(parsed_listings))
    urls = links.select(
        "batch_date", "capture_id", prefix_url("link_prefix", "href").alias("url")
    )
    return urls.filter(has_text("url"))


def build_url_lists(
    sources: DataFrame, listings: DataFrame, feed: Feed, days: Sequence[date]
) -> DataFrame:
    """Build each day's URL list from the latest listing of every source, keeping duplicates."""
    captures = parse_source_listings(sources, listings, feed, days)
    if feed.links_are_urls:
        captures = captures.withColumn("link_prefix", lit(""))
    return extract_post_urls(
        get_latest_captures(captures, ("source_url", "batch_date"))
    ).drop("capture_id")
