"""Collection jobs that parse captured pages and land one batch per day."""

from collections.abc import Iterable
from datetime import date
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from threadmill.feeds import FORUM, NEWS, Feed
from threadmill.operators.captures import is_late
from threadmill.operators.links import build_url_lists
from threadmill.operators.threads import (
    build_batch_rows,
    get_rejected_visits,
    build_visits,
)
from threadmill.runtime import run_concurrently, materialize, scratch_scope
from threadmill.sources.daily import Daily, filter_by_days
from threadmill.sources.flat_files import batch_files, open_url_list_store
from threadmill.sources.inputs import Inputs
from threadmill.sources.workspace import Workspace

# Limits both the work lost on failure and the number of files each task writes.
DAYS_PER_STEP = 14


def _extract_listing_urls(feed: Feed, days: list[date], inputs: Inputs) -> DataFrame:
    return build_url_lists(
        inputs.sources(), filter_by_days(inputs.listings(), days), feed, days
    )


def _plan_day_groups(
    feed: Feed, run_dates: Iterable[date], workspace: Workspace, resume: bool
) -> list[list[date]]:
    """Split the batch dates to land into groups that are written and published together."""
    landed_days = set(workspace.batches(feed).days()) if resume else set()
    days = [day for day in feed.batch_dates(run_dates) if day not in landed_days]
    return [
        days[start : start + DAYS_PER_STEP]
        for start in range(0, len(days), DAYS_PER_STEP)
    ]


def _land_batches_and_rejects(
    feed: Feed,
    days: list[date],
    urls_df: DataFrame,
    pages_df: DataFrame,
    workspace: Workspace,
    pair_repeats: bool = False,
) -> None:
    """Stage and publish the rejected URLs and batches for `days`.

    Parsed threads are materialized first so that each page is parsed only once, even if an
    executor is lost. Batches are published last because they mark a day as complete.
    """
    spark = workspace.spark
    batch_store = workspace.batches(feed)
    reject_store = workspace.rejected_urls(feed)
    with scratch_scope(spark):
        visits_df = materialize(
            build_visits(urls_df, filter_by_days(pages_df, days), feed)
        )
        outputs = {
            reject_store: get_rejected_visits(visits_df),
            batch_store: build_batch_rows(visits_df, pair_repeats=pair_repeats),
        }
        staging_dirs = run_concurrently(
            spark, lambda store: store.stage(outputs[store]), outputs
        )
    for store, staging_dir in zip(outputs, staging_dirs, strict=True):
        store.publish(staging_dir, days)


def list_urls(
    feed: Feed, run_dates: Iterable[date], inputs: Inputs, workspace: Workspace
) -> None:
    """Extract post URLs from the listings for each run's batch date and write them as a CSV list."""
    days = feed.batch_dates(run_dates)
    workspace.url_lists(feed).land(_extract_listing_urls(feed, days, inputs), days)


def collect_listed(
    feed: Feed,
    run_dates: Iterable[date],
    inputs: Inputs,
    workspace: Workspace,
    *,
    url_lists: Daily | None = None,
    pair_repeats: bool = False,
    resume: bool = False,
    on_time_only: bool = False,
) -> list[date]:
    """Land each run's batch from its URL list and return the batch dates landed.

    A missing or invalid page never fails a batch; its URL is recorded with the rejection reason.

    Args:
        url_lists: Source of the URL lists. Defaults to the output of `list_urls`.
        pair_repeats: Count each occurrence of a URL as a visit; see `build_batch_rows`.
        resume: Skip days that have already been landed.
        on_time_only: Use only pages fetched before each day's load, reproducing an on-schedule run.
    """
    pages_df = (
        inputs.pages(feed).filter(~is_late(feed))
        if on_time_only
        else inputs.pages(feed)
    )
    day_groups = _plan_day_groups(feed, run_dates, workspace, resume)
    for days in day_groups:
        urls_df = (url_lists or workspace.url_lists(feed)).read(days)
        _land_batches_and_rejects(
            feed, days, urls_df, pages_df, workspace, pair_repeats
        )
    return list(chain(*day_groups))


def collect(
    feed: Feed,
    run_dates: Iterable[date],
    inputs: Inputs,
    workspace: Workspace,
    *,
    resume: bool = False,
) -> list[date]:
    """Land batches like `collect_listed`, but directly from the listings, visiting each URL once."""
    day_groups = _plan_day_groups(feed, run_dates, workspace, resume)
    for days in day_groups:
        urls_df = _extract_listing_urls(feed, days, inputs)
        _land_batches_and_rejects(feed, days, urls_df, inputs.pages(feed), workspace)
    return list(chain(*day_groups))


def collect_list_file(
    feed: Feed, run_date: date, pages_df: DataFrame, url_list_dir: str, batch_dir: str
) -> None:
    """Build a run's dated batch file from its dated CSV URL list, counting each line as one visit.

    A missing list raises an error. A list that yields no rows produces an empty batch, and a rerun
    overwrites only that day's batch.
    """
    spark = pages_df.sparkSession
    day = feed.batch_date(run_date)
    urls_df = open_url_list_store(spark, url_list_dir, feed).read([day])
    with scratch_scope(spark):
        visits_df = materialize(
            build_visits(urls_df, filter_by_days(pages_df, [day]), feed)
        )
        batch_files(spark, batch_dir, feed).land(
            build_batch_rows(visits_df, pair_repeats=True), day
        )


collect_forum = partial(collect, FORUM)
collect_news = partial(collect, NEWS)
