"""Readers that load a deployment's input tables with explicit schemas."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from threadmill import schemas
from threadmill.feeds import FEEDS, Feed
from threadmill.runtime import union_all

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of page fetch attempts; `html` is null for failed fetches."""
    return spark.read.schema(schemas.CAPTURES_SCHEMA).parquet(path)


def _create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that also picks up files with old timestamps, such as copied files."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving at `path` as a stream."""
    return _create_file_stream_reader(spark).schema(schema).parquet(path)


def stream_file_names(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream the `name` of each file in `folder` matching a glob, without opening the files."""
    reader = (
        _create_file_stream_reader(spark)
        .schema(_BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", pattern)
    )
    return reader.load(f"{folder}/{pattern}", "binaryFile").select(
        substring_index("path", "/", -1).alias("name")
    )


def with_feed(df: DataFrame, feed: Feed) -> DataFrame:
    """Prepend a `feed` column containing the feed name."""
    return df.select(lit(feed.name).alias("feed"), "*")


def union_feeds(read_feed: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the rows of all feeds, adding a `feed` column to identify their source."""
    return union_all(with_feed(read_feed(feed), feed) for feed in FEEDS)


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored in `folder` as `<name>.parquet` files or folders."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))

    def sources(self) -> DataFrame:
        """Read the listing sources to crawl daily."""
        return self._read("crawl_sources", schemas.SOURCES_SCHEMA)

    def listings(self) -> DataFrame:
        """Read the captured listing pages for all feeds."""
        return read_pages(self.spark, self.path("listing_pages"))

    def pages(self, feed: Feed) -> DataFrame:
        """Read the captured post pages for a feed."""
        return read_pages(self.spark, self.path(f"{feed.name}_pages"))

    def other_pages(self) -> DataFrame:
        """Read pages from sites that are not associated with a feed."""
        return self._read("pages", schemas.PLAIN_PAGES_SCHEMA)

    def url_lists(self, feed: Feed | None = None) -> DataFrame:
        """Read the daily URL lists for one feed, or for all feeds with a `feed` column."""
        urls = self._read("url_lists", schemas.URL_LISTS_SCHEMA)
        return urls.filter(col("feed") == feed.name).drop("feed") if feed else urls

    def parsed_posts(self) -> DataFrame:
        """Read the posts parsed by a collector, not yet joined to their comments."""
        return self._read("parsed_posts", schemas.PARSED_POSTS_SCHEMA)

    def parsed_comments(self) -> DataFrame:
        """Read the comments parsed by a collector, not yet joined to their posts."""
        return self._read("parsed_comments", schemas.PARSED_COMMENTS_SCHEMA)

    def batches(self, feed: Feed | None = None) -> DataFrame:
        """Read the daily batches for one feed, or for all feeds with a `feed` column."""
        if feed is None:
            return union_feeds(self.batches)
        return self._read(f"{feed.name}_batches", schemas.DATED_BATCHES_SCHEMA)

    def warehouse(self, feed: Feed | None = None) -> DataFrame:
        """Read the warehouse rows for one feed, or for all feeds with a `feed` column."""
        if feed is None:
            return union_feeds(self.warehouse)
        return self._read(f"{feed.name}_warehouse", schemas.WAREHOUSE_SCHEMA)
