"""Persistent registries of discovered post URLs and thread growth.

Entries never expire, so the unbounded state is stored in tables rather than on the executors.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, unhex
from pyspark.sql.streaming import StreamingQuery

from threadmill.functions.identity import digest
from threadmill.operators.links import extract_post_urls, parse_source_listings
from threadmill.operators.membership import prefilter_by_key_count
from threadmill.operators.skew import salted_lookup
from threadmill.runtime import materialize_measured, scratch_scope
from threadmill.sources.daily import collect_distinct_days
from threadmill.sources.inputs import union_feeds
from threadmill.sources.keyed import KeyedTable
from threadmill.streaming.progress import StreamConfig

_FIRST_LAST_SEEN_EXPRS = ("batch_date AS first_seen", "batch_date AS last_seen")


def _aggregate_seen_range(sightings: GroupedData, *more) -> DataFrame:
    return sightings.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *more,
    )


def _aggregate_seen_range_and_count(sightings: GroupedData) -> DataFrame:
    return _aggregate_seen_range(sightings, F.sum("n_sightings").alias("n_sightings"))


class UrlRegistry:
    """All discovered post URLs, with first and last seen dates and a count of listing captures."""

    _KEY = ("feed", "url")

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(
            spark, root, self._KEY, _aggregate_seen_range_and_count
        )

    def start(
        self, sources_df: DataFrame, listings_df: DataFrame, config: StreamConfig
    ) -> StreamingQuery:
        """Start upserting post URLs from a stream of listing captures for the static `sources_df`."""

        def upsert_urls(captures_df: DataFrame, batch_key: str) -> None:
            days = collect_distinct_days(captures_df)
            urls_df = union_feeds(
                lambda feed: extract_post_urls(
                    parse_source_listings(sources_df, captures_df, feed, days)
                )
            )
            sightings = urls_df.distinct().selectExpr(
                *self._KEY, *_FIRST_LAST_SEEN_EXPRS, "1L AS n_sightings"
            )
            self._table.merge(
                _aggregate_seen_range_and_count(sightings.groupBy(*self._KEY)),
                batch_key,
            )

        return config.for_each_delivery(listings_df, upsert_urls)

    def read(self) -> DataFrame:
        return self._table.read()


def filter_comments_by_urls(comments_df: DataFrame, urls_df: DataFrame) -> DataFrame:
    """Return the comments whose URL is in `urls_df`.

    Other comments are filtered out during the scan, and skewed URLs are salted for the semi join.
    """
    urls_df, metrics = materialize_measured(
        urls_df.select("url").distinct(), n="count(*)"
    )
    prefiltered_df = prefilter_by_key_count(comments_df, urls_df, metrics["n"])
    return salted_lookup(
        prefiltered_df, urls_df, ["url"], "left_semi", like=comments_df
    )


class ThreadStates:
    """Comment count and latest growth of each thread in a feed, used to choose threads to recrawl.

    A late batch can backdate a comment's first seen date, and with it the thread's latest growth.
    First and last seen dates are therefore stored per comment, keyed by a digest of its author and
    text, and each micro-batch recomputes only the affected threads.
    """

    _COMMENT = ("url", "comment_key")

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._comments = KeyedTable(
            spark, f"{root}/comments", self._COMMENT, _aggregate_seen_range
        )
        self._threads = KeyedTable(spark, f"{root}/threads", ("url",))

    def start(self, batches_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start upserting thread states from a stream of batch rows, which may be out of order."""
        sightings = (
            batches_df.dropna(subset=["url", "c_author", "c_content"])
            .withColumn("comment_key", unhex(digest("c_author", "c_content")))
            .selectExpr(*self._COMMENT, *_FIRST_LAST_SEEN_EXPRS)
        )
        return config.for_each_delivery(sightings, self._update)

    def _update(self, sightings: DataFrame, batch_key: str) -> None:
        merged_df = self._comments.merge(
            _aggregate_seen_range(sightings.groupBy(*self._COMMENT)), batch_key
        )
        with scratch_scope(merged_df.sparkSession):
            self._recompute(
                self._comments.read(lambda df: filter_comments_by_urls(df, merged_df)),
                batch_key,
            )

    def _recompute(self, comments_df: DataFrame, batch_key: str) -> None:
        daily_growth_df = comments_df.groupBy("url", "first_seen").agg(
            count("*").alias("n"), F.max("last_seen").alias("last_seen")
        )
        states_df = _aggregate_seen_range(
            daily_growth_df.groupBy("url"),
            F.sum("n").alias("n_comments"),
            F.max("first_seen").alias("last_growth"),
            max_by("n", "first_seen").alias("n_last_growth"),
        )
        self._threads.merge(states_df, batch_key)

    def read(self) -> DataFrame:
        return self._threads.read().select(
            "url",
            "n_comments",
            "first_seen",
            "last_seen",
            "last_growth",
            "n_last_growth",
        )
