"""Storage locations for job outputs."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from threadmill import schemas
from threadmill.feeds import Feed
from threadmill.sources.daily import DailyPartitionStore, open_batch_store
from threadmill.sources.layouts import Layout, ParquetLayout, UrlListLayout
from threadmill.sources.warehouse import ParquetWarehouse


@dataclass(frozen=True)
class Workspace:
    """A root folder with a fixed layout for each feed's URL lists, batches, rejects and warehouse."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _by_day(self, name: str, feed: Feed, layout: Layout) -> DailyPartitionStore:
        return DailyPartitionStore(
            self.spark, self.path(f"{name}/feed={feed.name}"), layout
        )

    def url_lists(self, feed: Feed) -> DailyPartitionStore:
        return self._by_day("url_lists", feed, UrlListLayout(feed.list_header))

    def batches(self, feed: Feed) -> DailyPartitionStore:
        return open_batch_store(self.spark, self.path("batches"), feed)

    def rejected_urls(self, feed: Feed) -> DailyPartitionStore:
        return self._by_day(
            "rejected_urls", feed, ParquetLayout(schemas.REJECTED_URLS_SCHEMA)
        )

    def refetch_queues(self, feed: Feed) -> DailyPartitionStore:
        """Return the store of URLs to refetch, partitioned by the date they were queued."""
        return self._by_day(
            "refetch_queues", feed, ParquetLayout(schemas.REFETCH_QUEUE_SCHEMA)
        )

    def complete_rows(self, feed: Feed) -> DailyPartitionStore:
        return open_batch_store(self.spark, self.path("complete_rows"), feed)

    def incomplete_rows(self, feed: Feed) -> DailyPartitionStore:
        return self._by_day(
            "incomplete_rows", feed, ParquetLayout(schemas.INCOMPLETE_ROWS_SCHEMA)
        )

    def warehouse(self, feed: Feed) -> ParquetWarehouse:
        return ParquetWarehouse(self.spark, self.path(f"warehouse/feed={feed.name}"))
