"""Plans for tables derived or rewritten from the batches and warehouses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from threadmill.feeds import Feed
from threadmill.jobs import export, maintenance
from threadmill.jobs.activity import DailyActivity
from threadmill.jobs.posts import CurrentPosts
from threadmill.plans.common import init_run, run_per_feed, create_working_copy
from threadmill.reports import history
from threadmill.runtime import save
from threadmill.sources.daily import DatedTable, collect_distinct_days, filter_by_days


def incomplete_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the batches into loadable and incomplete rows, and return the quarantined rows."""
    inputs, workspace = init_run(spark, data_dir)

    def quarantine_feed(feed: Feed) -> DataFrame:
        batches = DatedTable(inputs.batches(feed))
        maintenance.quarantine_incomplete(feed, batches, batches.days(), workspace)
        return workspace.incomplete_rows(feed).read()

    return run_per_feed(spark, quarantine_feed)


def warehouse_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of each warehouse, dropping exact duplicates, and return the result."""
    inputs, workspace = init_run(spark, data_dir)

    def compact_feed(feed: Feed) -> DataFrame:
        table = create_working_copy(inputs, workspace, feed)
        maintenance.compact(table)
        return table.read()

    return run_per_feed(spark, compact_feed)


def warehouse_typed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both feeds' rows to a single table with parsed timestamps, and return it."""
    inputs, workspace = init_run(spark, data_dir)
    return maintenance.write_typed_times(
        inputs.warehouse(), workspace.path("typed_comments")
    )


def warehouse_split_posts_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the warehouses into posts and comments, and return posts with comment row counts."""
    inputs, workspace = init_run(spark, data_dir)
    posts, comments = maintenance.split_posts_comments(
        inputs.warehouse(), workspace.path("split")
    )
    counts = comments.groupBy("post_key").agg(count("*").alias("n_comment_rows"))
    return posts.join(counts, "post_key", "left")


def nested_thread_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each post as one JSON record with all its comments, and read the export back."""
    inputs, workspace = init_run(spark, data_dir)
    export.export_threads(inputs.warehouse(), workspace.path("threads"), part_size=None)
    return export.read_threads(spark, workspace.path("threads")).drop("part", "n_parts")


def paged_thread_export(
    spark: SparkSession, data_dir: str, part_size: int = 100
) -> DataFrame:
    """Export threads as JSON records, paginated by `part_size`, and read the export back."""
    inputs, workspace = init_run(spark, data_dir)
    export.export_threads(inputs.warehouse(), workspace.path("threads"), part_size)
    return export.read_threads(spark, workspace.path("threads"))


def current_post_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest text into a table: backfill earlier days, then merge the latest."""
    inputs, workspace = init_run(spark, data_dir)
    batches = inputs.batches()
    days = collect_distinct_days(batches)
    posts = CurrentPosts(spark, workspace.path("current_posts"))
    posts.merge(filter_by_days(batches, days[:-1]))
    posts.merge(filter_by_days(batches, days[-1:]))
    return posts.read()


def post_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the edit history of every post, with the validity date range of each version."""
    inputs, workspace = init_run(spark, data_dir)
    return save(
        history.build_post_versions(inputs.batches()),
        workspace.path("post_versions"),
        "feed",
    )


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily activity table from the warehouses, then refresh it with the batches."""
    inputs, workspace = init_run(spark, data_dir)
    activity = DailyActivity(spark, workspace.path("daily_activity"))
    activity.refresh(inputs.warehouse())
    activity.refresh(inputs.batches())
    return activity.read()
