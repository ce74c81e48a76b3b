"""Data quality audits for collection, batches and fingerprints."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadmill.feeds import FORUM, Feed
from threadmill.functions.times import date_range
from threadmill.operators.bloom import BloomFilter
from threadmill.operators.incremental import drop_incomplete, with_fingerprint
from threadmill.operators.links import build_url_lists
from threadmill.operators.threads import parse_threads
from threadmill.plans.common import init_run, run_per_feed
from threadmill.reports import batches, crawl, fingerprints, history
from threadmill.sources.daily import collect_distinct_days
from threadmill.sources.inputs import Inputs, union_feeds


def source_run_plan(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2024, 3, 1),
    last_run: date = date(2024, 3, 7),
) -> DataFrame:
    """Plan a backfill: the required listings and their capture status per source and run date."""
    inputs = Inputs(spark, data_dir)
    return crawl.build_run_plan(
        inputs.sources(), inputs.listings(), date_range(first_run, last_run)
    )


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of pages with a missing field, per site and day."""
    inputs = Inputs(spark, data_dir)
    return crawl.detect_markup_drift(
        union_feeds(
            lambda feed: parse_threads(inputs.pages(feed), feed, comments=False)
        )
    )


def listing_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each forum post's time on the first listing page.

    Comments are only collected while the post is on that page.
    """
    inputs = Inputs(spark, data_dir)
    listings = inputs.listings()
    return crawl.find_listing_streaks(
        build_url_lists(
            inputs.sources(), listings, FORUM, collect_distinct_days(listings)
        )
    )


def batch_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, distinct values and lengths per batch and column."""
    return batches.profile_columns(Inputs(spark, data_dir).batches())


def batch_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily batch sizes to the rolling median, flagging missing and low-volume days."""
    return batches.detect_volume_anomalies(Inputs(spark, data_dir).batches())


def comment_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days between a comment's creation and the first run that collects it."""
    return batches.compute_capture_lag(Inputs(spark, data_dir).batches())


def comment_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments added or removed between consecutive captures of each forum post."""
    return history.detect_comment_changes(Inputs(spark, data_dir).batches(FORUM))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load outcomes of all landed rows as a dry run."""
    inputs = Inputs(spark, data_dir)
    return fingerprints.reconcile_batches(inputs.batches(), inputs.warehouse())


def in_batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fingerprints within a batch, which the load does not deduplicate."""
    return fingerprints.find_in_batch_duplicates(Inputs(spark, data_dir).batches())


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprint collisions caused by concatenating fields without a separator."""
    inputs = Inputs(spark, data_dir)
    return fingerprints.find_collisions(inputs.batches(), inputs.warehouse())


def suppressed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find comments wrongly dropped as duplicates because fingerprints exclude author and URL."""
    inputs = Inputs(spark, data_dir)
    return fingerprints.suppressed_comments(inputs.batches(), inputs.warehouse())


def edit_reinsert_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments reinserted for each edited post because the post text changed."""
    return fingerprints.compute_edit_reinsert_cost(Inputs(spark, data_dir).warehouse())


def warehouse_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows whose stored fingerprint no longer matches their text."""
    return fingerprints.audit_hashes(Inputs(spark, data_dir).warehouse())


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter for each warehouse and probe it with every batch fingerprint."""
    inputs, workspace = init_run(spark, data_dir)

    def build_and_probe(feed: Feed) -> DataFrame:
        stored = inputs.warehouse(feed)
        path = workspace.path(f"seen_filter/feed={feed.name}")
        BloomFilter.of(stored, ["dup_hash"], n_bits=16 * stored.count()).save(path)
        batch_hashes = with_fingerprint(drop_incomplete(inputs.batches(feed))).select(
            "dup_hash"
        )
        return BloomFilter.load(spark, path).probe(
            batch_hashes.distinct(), ["dup_hash"], "maybe_stored"
        )

    return run_per_feed(spark, build_and_probe)
