"""Plans that run the collection jobs for every day in the input."""

from pyspark.sql import DataFrame, SparkSession

from threadmill.feeds import FEEDS, FORUM, NEWS, Feed
from threadmill.jobs.collect import (
    collect_forum,
    collect_listed,
    collect_news,
    list_urls,
)
from threadmill.jobs.daily import run_daily
from threadmill.plans.common import init_run, create_working_copy
from threadmill.schemas import BATCH_COLUMNS
from threadmill.sources.daily import collect_distinct_days
from threadmill.sources.inputs import union_feeds


def _run_url_list_job(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    inputs, workspace = init_run(spark, data_dir)
    list_urls(
        feed,
        feed.run_dates(collect_distinct_days(inputs.listings())),
        inputs,
        workspace,
    )
    return workspace.url_lists(feed).read()


def forum_url_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV list of post URLs per day from the board listings, and read the lists back."""
    return _run_url_list_job(spark, data_dir, FORUM)


def news_url_list_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV list of article URLs per day from the dated sections, and read the lists back."""
    return _run_url_list_job(spark, data_dir, NEWS)


def _run_content_job(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    inputs, workspace = init_run(spark, data_dir)
    urls = inputs.url_lists(feed)
    days = collect_distinct_days(urls)
    workspace.url_lists(feed).land(urls, days)
    collect_listed(feed, feed.run_dates(days), inputs, workspace, pair_repeats=True)
    return workspace.batches(feed).read()


def forum_content_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write forum batches from the CSV URL lists, treating each row as one visit."""
    return _run_content_job(spark, data_dir, FORUM)


def news_content_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write news batches from the CSV URL lists, treating each row as one visit."""
    return _run_content_job(spark, data_dir, NEWS)


def forum_collect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write forum batches directly from the listings, visiting each post once per day."""
    inputs, workspace = init_run(spark, data_dir)
    collect_forum(
        FORUM.run_dates(collect_distinct_days(inputs.listings())), inputs, workspace
    )
    return workspace.batches(FORUM).read()


def news_collect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write news batches directly from the listings, visiting each article once per day."""
    inputs, workspace = init_run(spark, data_dir)
    collect_news(
        NEWS.run_dates(collect_distinct_days(inputs.listings())), inputs, workspace
    )
    return workspace.batches(NEWS).read()


def daily_run_pages_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds' captured pages into their warehouses and return the appended rows."""
    inputs, workspace = init_run(spark, data_dir)
    days = collect_distinct_days(inputs.listings())
    run_dates = {feed: feed.run_dates(days) for feed in FEEDS}
    reports = run_daily(
        FEEDS,
        run_dates,
        inputs,
        workspace,
        lambda feed: create_working_copy(inputs, workspace, feed),
    )
    appended = union_feeds(lambda feed: reports[feed.name].appended)
    return appended.select("feed", "batch_date", "dup_hash", *BATCH_COLUMNS)
