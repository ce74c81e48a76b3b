"""Batch date and timestamp parsing helpers, independent of the system clock and session time zone."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    contains,
    date_add,
    date_format,
    date_sub,
    expr,
    lit,
    next_day,
    regexp_replace,
    replace,
    when,
)

from threadmill.feeds import FEEDS, LOAD_HOUR_UTC, Feed, TimeFormat

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(
            f"The range of days ends on {end}, before it starts on {start}."
        )
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def explode_days(days: Sequence[date]) -> Column:
    """Return an expression that generates one row per distinct date in `days`."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
    return expr(f"explode(CAST(array({literals}) AS ARRAY<DATE>))")


def day_label(day: Column | str) -> Column:
    """Format a date as `yyyyMMdd`, as used in listing URLs and file names."""
    return date_format(day, "yyyyMMdd")


def batch_day(run_date: Column | str, lag_days: Column | int) -> Column:
    """Return the batch date for a run on `run_date`, formatted as `yyyyMMdd`."""
    return day_label(date_sub(run_date, lag_days))


def lookup_feed_value(get_value: Callable[[Feed], Column | str | int]) -> Column:
    """Return `get_value(feed)` for the feed named in each row's `feed` column."""
    feed_col = col("feed")
    return coalesce(*(when(feed_col == feed.name, get_value(feed)) for feed in FEEDS))


def run_date(batch_date: Column | str = "batch_date") -> Column:
    """Return the date of the run that collects a row's batch, based on its `feed` column."""
    return date_add(batch_date, lookup_feed_value(lambda feed: feed.lag_days))


def load_time(lag_days: Column | int) -> Column:
    """Return the load start time for a row's `batch_date`. Pages fetched at or after it are late."""
    midnight = date_add("batch_date", lag_days).cast("timestamp_ntz")
    return midnight + expr(f"INTERVAL {LOAD_HOUR_UTC} HOURS")


def parse_display_time(text: Column | str, time_format: TimeFormat) -> Column:
    """Parse a displayed time as `timestamp_ntz`, or null if it is relative, invalid or in another format."""
    # Any other text matches the second alternative, whose empty groups produce an invalid timestamp.
    iso_text = regexp_replace(
        text, rf"(?s)\A(?:(?!0000){time_format.pattern}\z|.*)", time_format.iso
    )
    if time_format.afternoon is None:
        return iso_text.try_cast("timestamp_ntz")
    am_timestamp = replace(iso_text, lit(" 12:"), lit(" 0:")).try_cast("timestamp_ntz")
    is_pm = contains(text, lit(time_format.afternoon)).cast("int")
    return am_timestamp + expr("INTERVAL 12 HOURS") * is_pm


def post_time() -> Column:
    """Parse each row's `datetime` using the post time format of its `feed`."""
    return lookup_feed_value(
        lambda feed: parse_display_time("datetime", feed.post_time)
    )


def comment_time() -> Column:
    """Parse each row's `c_datetime` using the comment time format of its `feed`."""
    return lookup_feed_value(
        lambda feed: parse_display_time("c_datetime", feed.comment_time)
    )


def epoch_minute(column: str) -> Column:
    """Convert a `timestamp_ntz` column to whole minutes since the Unix epoch, unaffected by DST."""
    return expr(f"(`{column}` - {_EPOCH}) div INTERVAL 1 MINUTE")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return next_day(date_sub(day, 7), "Mon")
