"""Plans for refetches, late arrivals, batch rollback and data erasure, run on working copies."""

import logging
from collections.abc import Collection, Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from threadmill.feeds import Feed
from threadmill.jobs.collect import collect_listed
from threadmill.jobs.erasure import erase_commenters
from threadmill.jobs.load import backfill
from threadmill.jobs.maintenance import copy_stored
from threadmill.jobs.recovery import (
    queue_refetches,
    reprocess_late_arrivals,
    withdraw_batch,
)
from threadmill.plans.common import init_run, run_per_feed, create_working_copy
from threadmill.runtime import union_all
from threadmill.schemas import BATCH_COLUMNS
from threadmill.sources.daily import DatedTable

logger = logging.getLogger(__name__)

_LOADED_COLUMNS = ("batch_date", "dup_hash", *BATCH_COLUMNS)
_ERASURE_REQUESTS = {"forum": ("졸린바퀴", "둥근경적"), "news": ("lwpsw****",)}


def refetch_queue(
    spark: SparkSession, data_dir: str, today: date = date(2024, 3, 14)
) -> DataFrame:
    """Write each feed's queue of retryable URLs and read it back."""
    inputs, workspace = init_run(spark, data_dir)

    def build_queue(feed: Feed) -> DataFrame:
        queue_refetches(
            feed, today, inputs.url_lists(feed), inputs.pages(feed), workspace
        )
        return workspace.refetch_queues(feed).read([today]).drop("batch_date")

    return run_per_feed(spark, build_queue)


def late_capture_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time captures, reprocess late arrivals, and return the appended rows by `phase`."""
    inputs, workspace = init_run(spark, data_dir)

    def load_and_repair(feed: Feed) -> DataFrame:
        url_lists = DatedTable(inputs.url_lists(feed))
        target = create_working_copy(inputs, workspace, feed)
        job_args = (feed, feed.run_dates(url_lists.days()), inputs, workspace)
        collect_listed(*job_args, url_lists=url_lists, on_time_only=True)
        reports = {"on_time": backfill(workspace.batches(feed), target)}
        reports["repair"] = reprocess_late_arrivals(*job_args, url_lists, target)
        return union_all(
            report.appended.select(lit(phase).alias("phase"), *_LOADED_COLUMNS)
            for phase, report in reports.items()
        )

    return run_per_feed(spark, load_and_repair)


def batch_withdrawal(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 4)
) -> DataFrame:
    """Load all batches, roll back those from one run, and return the removed and added rows."""
    inputs, workspace = init_run(spark, data_dir)

    def load_and_roll_back(feed: Feed) -> DataFrame:
        batches = DatedTable(inputs.batches(feed))
        target = create_working_copy(inputs, workspace, feed)
        backfill(batches, target)
        changes = withdraw_batch(batches, target, feed.batch_date(run_date))
        return changes.select("change_type", *_LOADED_COLUMNS)

    return run_per_feed(spark, load_and_roll_back)


def commenter_erasure(
    spark: SparkSession,
    data_dir: str,
    requests: Mapping[str, Collection[str]] = _ERASURE_REQUESTS,
    landed_until: date = date(2024, 3, 7),
) -> DataFrame:
    """Erase each feed's requested nicknames, load the remaining data, and return the warehouses.

    The warehouses are deep-copied, so this run can safely delete any file with an erased row.
    """
    inputs, workspace = init_run(spark, data_dir)

    def erase_and_load(feed: Feed) -> DataFrame:
        source = DatedTable(inputs.batches(feed))
        batches = workspace.batches(feed)
        target = workspace.warehouse(feed)
        landed_days = source.days(last=landed_until)
        pending_days = source.days(first=landed_until + timedelta(days=1))
        copy_stored(inputs.warehouse(feed), target)
        batches.land(source.read(landed_days), landed_days)
        report = erase_commenters(requests.get(feed.name, ()), batches, target)
        logger.info("%s: %s", feed.name, report)
        batches.land(source.read(pending_days), pending_days)
        backfill(batches, target)
        return target.read()

    return run_per_feed(spark, erase_and_load)
