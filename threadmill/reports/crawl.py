"""Operational reports for the crawler."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_sub, expr, row_number

from threadmill.functions.times import batch_day, explode_days, lookup_feed_value
from threadmill.functions.urls import fill_day_template, extract_host
from threadmill.operators.captures import PAGE_KEY, get_latest_captures
from threadmill.operators.threads import REQUIRED_FIELDS


def build_run_plan(
    sources: DataFrame, listings: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Return the batch date, listing URL, batch file and capture status per source and run date."""
    lag_days = lookup_feed_value(lambda feed: feed.lag_days)
    day_label = batch_day("run_date", lag_days)
    plan = sources.select(
        "source_url", explode_days(run_dates).alias("run_date"), "feed"
    ).withColumns(
        {
            "batch_date": date_sub("run_date", lag_days),
            "listing_url": fill_day_template("source_url", day_label),
            "batch_file": fill_day_template(
                lookup_feed_value(lambda feed: feed.batch_file), day_label
            ),
        }
    )
    captured = (
        listings.filter("html IS NOT NULL")
        .selectExpr("url AS listing_url", "batch_date", "true AS captured")
        .distinct()
    )
    joined = plan.join(captured, ["listing_url", "batch_date"], "left")
    return joined.select(*plan.columns, "captured").fillna({"captured": False})


def detect_markup_drift(
    threads: DataFrame, min_pages: int = 3, min_rate: float = 0.5
) -> DataFrame:
    """Count the latest captures missing each required field, per site and day.

    `alert` flags a likely markup change: the number of pages missing any field is at least
    `min_pages`, and their fraction of all pages is at least `min_rate`.
    """
    key = ("feed", *PAGE_KEY)
    null_flags = threads.filter("fetched").selectExpr(
        *key,
        "capture_id",
        "fetched",
        *(f"{name} IS NULL AS no_{name}" for name in REQUIRED_FIELDS),
    )
    has_missing_field = expr(" OR ".join(f"no_{name}" for name in REQUIRED_FIELDS))
    return (
        get_latest_captures(null_flags, key)
        .groupBy("feed", extract_host("url").alias("site"), "batch_date")
        .agg(
            count("*").alias("n_pages"),
            *(count_if(f"no_{name}").alias(f"n_no_{name}") for name in REQUIRED_FIELDS),
            count_if(has_missing_field).alias("n_lacking"),
        )
        .withColumn("miss_rate", expr("n_lacking / n_pages"))
        .withColumn(
            "alert", (col("n_lacking") >= min_pages) & (col("miss_rate") >= min_rate)
        )
        .drop("n_lacking")
    )


def find_listing_streaks(urls: DataFrame) -> DataFrame:
    """Find the streaks of consecutive days on which a URL is listed, numbered from 1 per URL.

    Rows are deduplicated by URL and day, so the date range bounds each window partition.
    """
    url_window = Window.partitionBy("url")
    row_num = row_number().over(url_window.orderBy("batch_date"))
    return (
        urls.select("url", "batch_date")
        .distinct()
        .withColumn("stay", date_sub("batch_date", row_num))
        .groupBy("url", "stay")
        .agg(
            F.min("batch_date").alias("first_day"),
            F.max("batch_date").alias("last_day"),
            count("*").cast("int").alias("n_days"),
        )
        .withColumn("stay_no", row_number().over(url_window.orderBy("first_day")))
        .select("url", "stay_no", "first_day", "last_day", "n_days")
    )
