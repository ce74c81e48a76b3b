"""Streaming jobs for a running crawl: page extraction, health metrics and fetch status."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    posexplode_outer,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from threadmill.feeds import Feed
from threadmill.functions.text import has_text
from threadmill.functions.times import load_time, lookup_feed_value, run_date
from threadmill.operators.captures import replace_html_with_size
from threadmill.operators.threads import parse_threads, reject_reason
from threadmill.runtime import union_all
from threadmill.schemas import BATCH_COLUMNS, COMMENT_COLUMNS, POST_COLUMNS
from threadmill.sources.inputs import with_feed
from threadmill.sources.keyed import KeyedTable
from threadmill.streaming.progress import StreamConfig


class ExtractedPages:
    """Extracted comment rows and rejected captures (no post found), by feed and batch date.

    Both are written to one file sink partitioned by `outcome`, so each page is parsed once and its
    rows or rejection are committed exactly once.
    """

    _SCHEMA = (
        f"capture_id bigint, pos int, {', '.join(f'{name} string' for name in BATCH_COLUMNS)}, "
        "reason string, outcome string, feed string, batch_date date"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root

    def start(
        self, captures_by_feed: Mapping[Feed, DataFrame], config: StreamConfig
    ) -> StreamingQuery:
        """Start extracting each feed's capture stream. Retried captures are not deduplicated."""
        threads_df = union_all(
            with_feed(parse_threads(captures_df, feed), feed)
            for feed, captures_df in captures_by_feed.items()
        )
        is_complete = " AND ".join(
            f"comment.{name} IS NOT NULL" for name in COMMENT_COLUMNS
        )
        output_df = (
            threads_df.withColumn("reason", reject_reason())
            .withColumn("comments", expr("IF(reason IS NULL, comments, NULL)"))
            .select("*", posexplode_outer("comments").alias("pos", "comment"))
            .filter(f"reason IS NOT NULL OR {is_complete}")
            .select(
                "feed",
                "batch_date",
                "capture_id",
                "pos",
                *POST_COLUMNS,
                "comment.*",
                "reason",
            )
            .withColumn("outcome", expr("IF(reason IS NULL, 'row', 'reject')"))
        )
        writer = output_df.writeStream.format("parquet").option("path", self._root)
        return config.start(writer.partitionBy("outcome", "feed", "batch_date"))

    def _read(self, outcome: str) -> DataFrame:
        df = self._spark.read.schema(self._SCHEMA).parquet(self._root)
        return df.filter(col("outcome") == outcome)

    def rows(self) -> DataFrame:
        return self._read("row").select(
            "feed", "capture_id", "pos", "batch_date", *BATCH_COLUMNS
        )

    def rejects(self) -> DataFrame:
        return self._read("reject").select(
            "feed", "capture_id", "batch_date", "url", "reason"
        )


class CaptureHealth:
    """Attempt, failure, delay and volume metrics per feed, windowed by fetch time.

    The streaming state is one row per feed and window, so it is cheap to retain indefinitely. A few
    state store partitions are enough; see `create_stream_session`.
    """

    def __init__(
        self, spark: SparkSession, root: str, window: str = "5 minutes"
    ) -> None:
        self._table = KeyedTable(spark, root, ("feed", "window_start"))
        self._window = window

    def start(self, captures_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start upserting windowed metrics from a capture stream with a `feed` column."""
        metrics = {
            "n_captures": count("*"),
            "n_failed": expr("count_if(html_bytes IS NULL)"),
            "n_delayed": count_if(to_date("fetched_at") > run_date()),
            "html_bytes": expr("sum(coalesce(html_bytes, 0))"),
        }
        metrics_df = (
            replace_html_with_size(captures_df)
            .groupBy("feed", F.window("fetched_at", self._window))
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
            .select("feed", col("window.start").alias("window_start"), *metrics)
        )
        # Merge replayed micro-batches instead of skipping them: they carry the same totals, and
        # Spark commits its state only if the DataFrame is evaluated.
        return config.for_each_delivery(
            metrics_df, lambda batch_df, _: self._table.merge(batch_df)
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _aggregate_fetch_status(events: GroupedData) -> DataFrame:
    deadline = load_time(lookup_feed_value(lambda feed: feed.lag_days))
    first_fetched_at = col("first_fetched_at")
    status = when(first_fetched_at < deadline, "on_time").when(
        first_fetched_at >= deadline, "late"
    )
    return events.agg(
        bool_or("is_listed").alias("is_listed"),
        F.min(first_fetched_at).alias("first_fetched_at"),
    ).withColumn("status", status.otherwise("missing"))


class FetchStatus:
    """Fetch status of each listed URL relative to its daily load: `on_time`, `late` or `missing`.

    Listings and captures are upserted into one row per URL and batch date. Unlike a stream-stream
    join, this lets either side arrive arbitrarily late without unbounded state on the executors.
    """

    _KEY = ("feed", "batch_date", "url")

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(spark, root, self._KEY, _aggregate_fetch_status)

    def start(
        self, urls_df: DataFrame, captures_df: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start upserting statuses from the URL and capture streams. Both need a `feed` column."""
        listed_df = urls_df.filter(has_text("url")).selectExpr(
            *self._KEY, "true AS is_listed"
        )
        successful_df = replace_html_with_size(captures_df).filter(
            "html_bytes IS NOT NULL"
        )
        fetched_df = successful_df.selectExpr(
            *self._KEY, "false AS is_listed", "fetched_at AS first_fetched_at"
        )

        def upsert_statuses(batch_df: DataFrame, batch_key: str) -> None:
            self._table.merge(
                _aggregate_fetch_status(batch_df.groupBy(*self._KEY)), batch_key
            )

        events_df = listed_df.unionByName(fetched_df, allowMissingColumns=True)
        return config.for_each_delivery(events_df, upsert_statuses)

    def read(self) -> DataFrame:
        return self._table.read().filter("is_listed").drop("is_listed")
