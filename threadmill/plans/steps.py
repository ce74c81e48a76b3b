"""Plans that run individual steps of the daily pipeline to inspect intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, size

from threadmill.feeds import FORUM, NEWS, Feed
from threadmill.functions.text import has_text, last_segment, remove_newlines
from threadmill.functions.times import batch_day, day_label, lookup_feed_value, run_date
from threadmill.functions.urls import fill_day_template, prefix_url
from threadmill.operators import incremental, links, threads
from threadmill.operators.captures import join_latest_captures, with_fetched_flag
from threadmill.operators.extract import extract_fields
from threadmill.plans.common import init_run, run_per_feed
from threadmill.runtime import spread
from threadmill.schemas import BATCH_COLUMNS, WAREHOUSE_COLUMNS
from threadmill.sources.daily import DatedTable, collect_distinct_days
from threadmill.sources.flat_files import batch_files
from threadmill.sources.inputs import Inputs, union_feeds
from threadmill.sources.jdbc import Database, JdbcWarehouse
from threadmill.sources.layouts import read_url_list, write_url_list


def capture_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every post page fetch attempt with its HTML size in bytes."""
    return union_feeds(Inputs(spark, data_dir).pages).selectExpr(
        "feed",
        "capture_id",
        "url",
        "batch_date",
        "fetched_at",
        "octet_length(html) AS html_bytes",
        "octet_length(comments_html) AS comments_html_bytes",
    )


def ordinary_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-featured links from the board listings."""
    page_links = links.extract_page_links(Inputs(spark, data_dir).listings(), FORUM)
    return links.drop_featured(page_links)


def prefixed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve forum listing links to full URLs using each source's link prefix."""
    inputs = Inputs(spark, data_dir)
    page_links = links.extract_page_links(inputs.listings(), FORUM)
    return page_links.join(inputs.sources(), expr("listing_url = source_url")).select(
        "capture_id", "pos", "href", prefix_url("link_prefix", "href").alias("url")
    )


def board_url_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily URL lists for the domestic and import boards separately, then union them."""
    inputs = Inputs(spark, data_dir)
    listings = inputs.listings()
    days = collect_distinct_days(listings)

    def build_board_urls(board: str) -> DataFrame:
        sources = inputs.sources().filter(col("board") == board)
        return links.build_url_lists(sources, listings, FORUM, days).withColumn(
            "board", lit(board)
        )

    return links.union_urls(build_board_urls("domestic"), build_board_urls("import"))


def exported_url_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each feed's listed URLs as one CSV for a page fetcher, and read them back."""
    inputs, workspace = init_run(spark, data_dir)

    def export(feed: Feed) -> DataFrame:
        path = workspace.path(f"fetch_queue/{feed.name}")
        write_url_list(
            inputs.url_lists(feed).filter(has_text("url")), path, feed.list_header
        )
        return read_url_list(spark, path, feed.list_header)

    return run_per_feed(spark, export)


def landed_url_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the URL lists as one CSV per feed and day, and read them all back."""
    inputs, workspace = init_run(spark, data_dir)

    def land_url_lists(feed: Feed) -> DataFrame:
        urls = inputs.url_lists(feed)
        store = workspace.url_lists(feed)
        store.land(urls, collect_distinct_days(urls))
        return store.read()

    return run_per_feed(spark, land_url_lists)


def listed_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed URL to the capture that a visit would use, if any."""
    inputs = Inputs(spark, data_dir)

    def join_captures(feed: Feed) -> DataFrame:
        captures = with_fetched_flag(inputs.pages(feed)).drop("html", "comments_html")
        return join_latest_captures(inputs.url_lists(feed), captures).drop("fetched")

    return union_feeds(join_captures)


def byline_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forum capture's byline and the post timestamp extracted from it."""
    pages = spread(Inputs(spark, data_dir).pages(FORUM)).select("capture_id", "html")
    bylines = extract_fields(pages, {"byline": FORUM.post["datetime"]})
    return bylines.withColumn("datetime", last_segment("byline"))


def fused_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each news capture's body before and after newline removal."""
    pages = spread(Inputs(spark, data_dir).pages(NEWS)).select("capture_id", "html")
    bodies = extract_fields(pages, {"shown": NEWS.post["content"]})
    return bodies.withColumn("content", remove_newlines("shown"))


def accepted_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captures from both feeds that contain a valid post."""
    inputs = Inputs(spark, data_dir)
    parsed = union_feeds(
        lambda feed: threads.parse_threads(inputs.pages(feed), feed, comments=False)
    )
    return threads.filter_valid_posts(parsed).select(
        "feed", "capture_id", "batch_date", "url", "title"
    )


def reachable_comment_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comment items per news capture. The count is zero if there is no comment link."""
    parsed = threads.parse_threads(Inputs(spark, data_dir).pages(NEWS), NEWS)
    return parsed.select(
        "capture_id", "has_comment_link", size("comments").alias("n_items")
    )


def comment_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' comment items, including deleted ones, with the seven batch columns."""
    inputs = Inputs(spark, data_dir)
    parsed = union_feeds(lambda feed: threads.parse_threads(inputs.pages(feed), feed))
    comments = threads.flatten_comments(threads.filter_valid_posts(parsed))
    return comments.select("feed", "capture_id", "pos", "batch_date", *BATCH_COLUMNS)


def accepted_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments from both feeds with a non-null author, timestamp and text."""
    return threads.filter_valid_comments(comment_items(spark, data_dir))


def batch_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run date and batch date label for each run that wrote a batch."""
    runs = (
        Inputs(spark, data_dir)
        .batches()
        .select("feed", run_date().alias("run_date"))
        .distinct()
    )
    return runs.withColumn(
        "label", batch_day("run_date", lookup_feed_value(lambda feed: feed.lag_days))
    )


def batch_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat file name and row count of each batch."""
    row_counts = Inputs(spark, data_dir).batches().groupBy("feed", "batch_date").count()
    file_name = fill_day_template(
        lookup_feed_value(lambda feed: feed.batch_file), day_label("batch_date")
    )
    return row_counts.withColumnRenamed("count", "n_rows").withColumn(
        "batch_file", file_name
    )


def landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all batch rows as one Parquet batch per feed and day, and read them back."""
    inputs, workspace = init_run(spark, data_dir)

    def land_batches(feed: Feed) -> DataFrame:
        batches = inputs.batches(feed)
        store = workspace.batches(feed)
        store.land(batches, collect_distinct_days(batches))
        return store.read()

    return run_per_feed(spark, land_batches)


def flat_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export batches to flat files and read them back, taking each date from the file name."""
    inputs, workspace = init_run(spark, data_dir)

    def export(feed: Feed) -> DataFrame:
        batches = DatedTable(inputs.batches(feed))
        files = batch_files(spark, workspace.path("flat"), feed)
        files.export(batches, batches.days())
        return files.read(files.days())

    return run_per_feed(spark, export)


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch rows with no null values."""
    return incremental.drop_incomplete(Inputs(spark, data_dir).batches())


def identity_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch row's fingerprint input text, or null if any of its components is null."""
    df = incremental.with_identity_text(Inputs(spark, data_dir).batches())
    return df.select("feed", "batch_date", "url", "concatenated")


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fingerprint of each complete batch row."""
    df = incremental.with_fingerprint(complete_rows(spark, data_dir))
    return df.select("feed", "batch_date", "url", "c_author", "dup_hash")


def pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that loading all batches would append, without writing them."""
    inputs = Inputs(spark, data_dir)

    def find_pending_rows(feed: Feed) -> DataFrame:
        batch = incremental.with_fingerprint(
            incremental.drop_incomplete(inputs.batches(feed))
        )
        return incremental.find_new_rows(batch, inputs.warehouse(feed))

    df = incremental.with_identity_text(union_feeds(find_pending_rows))
    return df.select("feed", "batch_date", *WAREHOUSE_COLUMNS)


def pending_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading all batches would append to each feed's warehouse."""
    return incremental.count_new_rows(pending_rows(spark, data_dir), "feed")


def database_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the news warehouse to a new table in an embedded database, and read it back."""
    target = JdbcWarehouse(spark, Database.embedded(spark), "news")
    target.create()
    target.append(Inputs(spark, data_dir).warehouse(NEWS))
    return target.read()
