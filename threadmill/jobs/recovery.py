"""Recovery jobs for daily runs: refetch missing pages, reprocess late ones, roll back batches."""

import logging
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_diff, expr, lit, max_by

from threadmill import schemas
from threadmill.feeds import Feed
from threadmill.functions.authors import is_authored_by
from threadmill.jobs.collect import collect_listed
from threadmill.jobs.load import (
    DEFAULT_OPTIONS,
    LoadOptions,
    LoadReport,
    load_days,
    rows_to_append,
)
from threadmill.operators.captures import (
    PAGE_KEY,
    join_latest_captures,
    is_late,
    with_fetched_flag,
)
from threadmill.operators.incremental import with_fingerprint
from threadmill.operators.membership import adaptive_lookup
from threadmill.operators.threads import build_visits
from threadmill.runtime import materialize, create_empty_df, scratch_scope
from threadmill.sources.daily import Daily, collect_distinct_days, filter_by_days
from threadmill.sources.inputs import Inputs
from threadmill.sources.warehouse import ParquetWarehouse, Warehouse
from threadmill.sources.workspace import Workspace

logger = logging.getLogger(__name__)


def queue_refetches(
    feed: Feed,
    today: date,
    urls_df: DataFrame,
    pages_df: DataFrame,
    workspace: Workspace,
) -> None:
    """Write the refetch queue for `today`: listed URLs with a missed visit and no later success.

    A visit is missed if it produced no post, or if its page arrived too late for that day's load.
    Each URL has its latest `reason` and its age in days since the run that first missed it.
    """
    on_time_df = (
        pages_df.filter(col("html").isNotNull() & ~is_late(feed))
        .select(*PAGE_KEY)
        .distinct()
    )
    # A URL has one visit per day, so window partition size is bounded by the number of days.
    last_success = expr(
        "max(IF(reason IS NULL, batch_date, NULL)) OVER (PARTITION BY url)"
    )
    with scratch_scope(workspace.spark):
        queue_df = (
            build_visits(urls_df, pages_df, feed, comments=False)
            .join(
                on_time_df.withColumn("is_punctual", lit(True)), list(PAGE_KEY), "left"
            )
            .withColumn(
                "reason", expr("coalesce(reason, IF(is_punctual, NULL, 'late'))")
            )
            .withColumn("last_success", last_success)
            .filter("last_success IS NULL OR batch_date > last_success")
            .groupBy("url")
            .agg(
                max_by("reason", "batch_date").alias("reason"),
                F.min("batch_date").alias("first_missed"),
                count("*").alias("n_missed"),
                F.sum("n_attempts").alias("n_attempts"),
            )
            .withColumn("batch_date", lit(today))
            .withColumn(
                "age_days", date_diff("batch_date", "first_missed") - feed.lag_days
            )
        )
        workspace.refetch_queues(feed).land(queue_df, [today])


def reprocess_late_arrivals(
    feed: Feed,
    run_dates: Iterable[date],
    inputs: Inputs,
    workspace: Workspace,
    url_lists: Daily,
    target: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Rebuild and reload each day on which a listed page's latest capture arrived after the load.

    Affected days are identified without parsing any pages. Other batches are left unchanged, as are
    rows already loaded from superseded captures. The job is idempotent.
    """
    days = feed.batch_dates(run_dates)
    attempts_df = with_fetched_flag(filter_by_days(inputs.pages(feed), days)).drop(
        "html", "comments_html"
    )
    affected_days = collect_distinct_days(
        join_latest_captures(url_lists.read(days), attempts_df).filter(is_late(feed))
    )
    logger.info("%d of %d days have late pages.", len(affected_days), len(days))
    collect_listed(
        feed, feed.run_dates(affected_days), inputs, workspace, url_lists=url_lists
    )
    return load_days(workspace.batches(feed), target, affected_days, options)


def withdraw_batch(
    batches: Daily,
    target: ParquetWarehouse,
    day: date,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Roll back the batch for `day` from `target` and return the changed rows.

    In a single step, the batch's rows are quarantined (`removed`) and later rows that had been
    deduplicated against them are inserted (`added`). Subsequent loads skip that day. This is a
    no-op if the day was already withdrawn or never landed.
    """
    empty_df = create_empty_df(
        target.read().sparkSession, schemas.prepend_batch_date(schemas.WAREHOUSE_SCHEMA)
    )
    removed_df = added_df = empty_df
    withdrawn_days = set(target.withdrawn_days())
    if day not in withdrawn_days and batches.days(day, day):
        removed_df = target.loaded_on(day).withColumn("batch_date", lit(day))
        later_df = batches.read(
            sorted(set(batches.days(day + timedelta(days=1))) - withdrawn_days)
        )
        later_df = later_df.filter(~is_authored_by(target.erased_authors()))
        with scratch_scope(later_df.sparkSession):
            hashed_df = with_fingerprint(later_df, options.identity)
            duplicates_df = adaptive_lookup(
                hashed_df, removed_df.select("dup_hash").distinct(), ["dup_hash"]
            )
            added_df = target.withdraw(
                day, rows_to_append(materialize(duplicates_df), empty_df, options)
            )
    return removed_df.withColumn("change_type", lit("removed")).unionByName(
        added_df.withColumn("change_type", lit("added"))
    )
