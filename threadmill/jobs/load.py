"""Incremental load jobs that append new batch rows to a warehouse."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Observation

from threadmill.feeds import Feed
from threadmill.functions.authors import is_authored_by
from threadmill.functions.times import date_range
from threadmill.operators.incremental import (
    TEXT_IDENTITY,
    count_new_rows,
    drop_incomplete,
    deduplicate_by_fingerprint,
    find_new_rows,
    with_fingerprint,
    with_identity_text,
)
from threadmill.runtime import scratch_scope
from threadmill.schemas import BATCH_COLUMNS
from threadmill.sources.daily import Daily
from threadmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Each day adds a comparison per row, so larger backfills are counted from their files after the write.
MAX_DAYS_COUNTED_IN_WRITE = 64


@dataclass(frozen=True)
class LoadOptions:
    """Deduplication and target creation settings for a load.

    Attributes:
        identity: Columns used to compute the fingerprint. Must match those used for existing rows.
        once_per_fingerprint: Write one row per new fingerprint instead of all rows that share it.
        create: Create the target if it is missing instead of raising an error.
    """

    identity: Sequence[str] = TEXT_IDENTITY
    once_per_fingerprint: bool = False
    create: bool = False

    def __post_init__(self) -> None:
        if not self.identity or not set(self.identity) <= set(BATCH_COLUMNS):
            raise ValueError(
                f"The identity must be made of {', '.join(BATCH_COLUMNS)}."
            )


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class LoadReport:
    """Result of a load. Counts reflect the rows actually written."""

    appended: DataFrame
    n_new_by_day: Mapping[date, int]
    missing_days: Sequence[date] = ()

    @property
    def n_new(self) -> int:
        return sum(self.n_new_by_day.values())

    def growth(self, initial_count: int) -> DataFrame:
        """Return the rows added per day and the target's running row count, starting from `initial_count`."""
        daily_counts = list(self.n_new_by_day.values())
        columns = {
            "batch_date": pa.array(list(self.n_new_by_day), pa.date32()),
            "n_new": pa.array(daily_counts, pa.int64()),
            "n_target": pa.array(
                [initial_count + total for total in accumulate(daily_counts)],
                pa.int64(),
            ),
        }
        return self.appended.sparkSession.createDataFrame(pa.table(columns))


def rows_to_append(
    batch_df: DataFrame, existing_df: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the batch rows that a load would append to `existing_df`, in the nine-column schema."""
    complete_df = with_fingerprint(drop_incomplete(batch_df), options.identity)
    new_df = find_new_rows(complete_df, existing_df)
    if options.once_per_fingerprint:
        new_df = deduplicate_by_fingerprint(new_df)
    return with_identity_text(new_df, options.identity)


def _append_and_count(
    df: DataFrame, target: Warehouse, days: Sequence[date]
) -> LoadReport:
    """Append `df` and count its rows per day, during the write unless there are too many days."""
    if 0 < len(days) <= MAX_DAYS_COUNTED_IN_WRITE:
        observation = Observation()
        appended_df = target.append(
            count_new_rows(df, "batch_date", into=observation, among=days)
        )
        return LoadReport(
            appended_df, dict(zip(days, observation.get["n_new"], strict=True))
        )
    appended_df = target.append(df)
    counts = dict(count_new_rows(appended_df, "batch_date").collect())
    return LoadReport(appended_df, {day: counts.get(day, 0) for day in days})


def load_days(
    source: Daily,
    target: Warehouse,
    days: Iterable[date],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Load the batches for `days` as if processed sequentially. A missing batch raises an error.

    All rows sharing a new fingerprint are appended atomically, so a failed load is safe to
    retry. Days withdrawn from the target and authors erased from it are excluded.
    """
    days = sorted(set(days))
    batch_df = source.read(days)
    if options.create:
        target.create()
    if withdrawn_days := set(days) & set(target.withdrawn_days()):
        logger.info(
            "Leaving out the withdrawn %s.", ", ".join(map(str, sorted(withdrawn_days)))
        )
        days = sorted(set(days) - withdrawn_days)
        batch_df = source.read(days)
    batch_df = batch_df.filter(~is_authored_by(target.erased_authors()))
    with scratch_scope(batch_df.sparkSession):
        report = _append_and_count(
            rows_to_append(batch_df, target.read(), options), target, days
        )
    for day, n_new in report.n_new_by_day.items():
        logger.info("Added %d rows from the batch of %s.", n_new, day)
    return report


def incremental_load(
    feed: Feed,
    run_date: date,
    source: Daily,
    target: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Load the batch for a feed's run on `run_date`."""
    return load_days(source, target, [feed.batch_date(run_date)], options)


def backfill(
    source: Daily,
    target: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadReport:
    """Load every batch in a date range (all batches by default) and report the dates with no batch."""
    days = source.days(first_day or date.min, last_day or date.max)
    first_day = first_day or min(days, default=last_day)
    last_day = last_day or max(days, default=first_day)
    missing_days = (
        sorted(set(date_range(first_day, last_day)) - set(days)) if first_day else []
    )
    if missing_days:
        logger.info("There is no batch for %s.", ", ".join(map(str, missing_days)))
    return replace(load_days(source, target, days, options), missing_days=missing_days)
