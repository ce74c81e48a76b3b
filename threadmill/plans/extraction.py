"""Plans that extract links, posts and comments from captured pages."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.feeds import FORUM, NEWS, Feed
from threadmill.functions.markup import Attribute, Each, Text
from threadmill.functions.text import remove_newlines
from threadmill.operators import links, threads
from threadmill.operators.extract import extract_fields
from threadmill.plans.common import init_run, run_per_feed
from threadmill.runtime import spread
from threadmill.schemas import POST_COLUMNS
from threadmill.sources.daily import collect_distinct_days, filter_by_days
from threadmill.sources.inputs import Inputs, union_feeds

ARTICLE_SITE_FIELDS = {
    "title": Text(".//article/h1"),
    "content": Text(".//article"),
    "links": Each(".//nav/ul/li/a[@href]", {"href": Attribute(".", "href")}),
}


def forum_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract post links from captured board listings, with their position and featured flag."""
    return links.extract_forum_links(Inputs(spark, data_dir).listings())


def news_listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract article links from the latest-news section of captured listings."""
    return links.extract_news_links(Inputs(spark, data_dir).listings())


def forum_post_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, timestamp and body of each forum post, with or without comments."""
    return threads.extract_forum_posts(Inputs(spark, data_dir).pages(FORUM))


def news_article_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each article's title, timestamp and body, and whether comments are enabled."""
    return threads.extract_news_articles(Inputs(spark, data_dir).pages(NEWS))


def forum_comment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract comments from each captured forum post, numbered in page order."""
    return threads.extract_forum_comments(Inputs(spark, data_dir).pages(FORUM))


def news_comment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract comments from each captured article, numbered in page order."""
    return threads.extract_news_comments(Inputs(spark, data_dir).pages(NEWS))


def third_feed_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, body and menu links from another site type using only field selectors."""
    extracted = extract_fields(
        spread(Inputs(spark, data_dir).other_pages()), ARTICLE_SITE_FIELDS
    )
    return extracted.withColumns(
        {"content": remove_newlines("content"), "links": extracted["links.href"]}
    )


def extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempted pages and valid posts and comments per feed and day."""
    inputs = Inputs(spark, data_dir)
    return union_feeds(
        lambda feed: threads.extraction_counts(
            threads.parse_threads(inputs.pages(feed), feed)
        )
    )


def listed_page_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine listed URLs that produced no post, by feed and day, with a rejection reason."""
    inputs, workspace = init_run(spark, data_dir)

    def quarantine(feed: Feed) -> DataFrame:
        urls = inputs.url_lists(feed)
        days = collect_distinct_days(urls)
        visits = threads.build_visits(
            urls, filter_by_days(inputs.pages(feed), days), feed, comments=False
        )
        store = workspace.rejected_urls(feed)
        store.land(threads.get_rejected_visits(visits), days)
        return store.read()

    return run_per_feed(spark, quarantine)


def _read_parsed_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    posts = inputs.parsed_posts().select("feed", "batch_date", *POST_COLUMNS)
    return posts, inputs.parsed_comments()


def post_comment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a collector's separate post and comment tables into batch rows."""
    return threads.join_posts_comments(*_read_parsed_tables(spark, data_dir))


def posts_without_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts excluded from the batches because they have no matching comments."""
    return threads.find_posts_without_comments(*_read_parsed_tables(spark, data_dir))
