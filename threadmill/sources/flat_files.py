"""Days that are kept under dated names, like `20240301_news.parquet`, as other collectors do."""

import re
import uuid
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, to_date

from threadmill import schemas
from threadmill.feeds import Feed
from threadmill.filesystem import HadoopDirectory
from threadmill.runtime import run_concurrently, create_empty_df
from threadmill.sources.daily import Daily, require_days
from threadmill.sources.inputs import stream_file_names
from threadmill.sources.layouts import Layout, ParquetLayout, UrlListLayout

_DONE_MARKER = ".done"


class FlatFileStore:
    """A folder with one entry per day, named by the `name` template with `{day}` as `yyyyMMdd`.

    An entry is a single file or a folder of part files. Streams detect single files directly, so
    these must be created atomically. Folders are detected through a sibling marker file whose name
    starts with the folder name followed by `.done`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, layout: Layout
    ) -> None:
        self._spark = spark
        self._folder = HadoopDirectory(spark, folder)
        self._name = name
        self._layout = layout

    def name(self, day: date) -> str:
        return self._name.replace("{day}", f"{day:%Y%m%d}")

    def path(self, day: date) -> str:
        return f"{self._folder.path}/{self.name(day)}"

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return the available days from `first` to `last`, excluding incomplete writes."""
        listed_days = (
            day for name in self._folder.names() for day in self._days_named(name)
        )
        return [
            day for day in listed_days if first <= day <= last and self._is_whole(day)
        ]

    def read(self, days: Sequence[date]) -> DataFrame:
        require_days(days, filter(self._is_whole, days), self._folder.path)
        if not days:
            return create_empty_df(
                self._spark, schemas.prepend_batch_date(self._layout.schema)
            )
        return self._dated(
            self._layout.read(self._spark.read, [self.path(d) for d in set(days)])
        )

    def announcements(self) -> DataFrame:
        name_glob = self._name.replace("{day}", "[0-9]" * 8)
        return stream_file_names(self._spark, self._folder.path, f"{name_glob}*")

    def announced_days(self, name: str) -> list[date]:
        return self._days_named(name.partition(_DONE_MARKER)[0])

    def land(self, df: DataFrame, day: date) -> None:
        """Write `df` to a staging folder, then rename it to the path for `day` once complete.

        Any existing entry for that day is archived under `_replaced` rather than deleted.
        """
        name = self.name(day)
        attempt_id = uuid.uuid4().hex
        self._layout.write(df, f"{self._folder.path}/_unfinished/{attempt_id}")
        if self._folder.exists(name):
            self._folder.move(name, f"_replaced/{attempt_id}/{name}")
        self._folder.move(f"_unfinished/{attempt_id}", name)
        self._folder.create_file(f"{name}{_DONE_MARKER}-{attempt_id}", b"\n")

    def export(self, source: Daily, days: Sequence[date]) -> None:
        """Copy `days` from `source` into this store concurrently."""
        run_concurrently(
            self._spark, lambda day: self.land(source.read([day]), day), days
        )

    def _days_named(self, name: str) -> list[date]:
        with suppress(ValueError):
            return [
                datetime.strptime(name, self._name.replace("{day}", "%Y%m%d")).date()
            ]
        return []

    def _is_whole(self, day: date) -> bool:
        name = self.name(day)
        return self._folder.size(name) > 0 and not self._folder.exists(
            f"{name}/_temporary"
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        prefix, suffix = map(re.escape, self._name.split("{day}"))
        date_str = regexp_extract(
            "_metadata.file_path", rf".*/{prefix}(\d{{8}}){suffix}", 1
        )
        return df.select(to_date(date_str, "yyyyMMdd").alias("batch_date"), *df.columns)


def batch_files(spark: SparkSession, folder: str, feed: Feed) -> FlatFileStore:
    """Open the store for a feed's Parquet batches in `folder`."""
    return FlatFileStore(
        spark, folder, feed.batch_file, ParquetLayout(schemas.BATCH_SCHEMA)
    )


def open_url_list_store(spark: SparkSession, folder: str, feed: Feed) -> FlatFileStore:
    """Open the store for a feed's CSV URL lists in `folder`."""
    return FlatFileStore(spark, folder, feed.list_file, UrlListLayout(feed.list_header))
