"""Date-partitioned storage for datasets such as batches, URL lists and rejected rows."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, lit

from threadmill import schemas
from threadmill.feeds import Feed
from threadmill.functions.authors import is_authored_by
from threadmill.runtime import create_empty_df
from threadmill.sources.inputs import stream_file_names
from threadmill.sources.layouts import STRICT_READ_OPTIONS, Layout, ParquetLayout
from threadmill.sources.manifest import MANIFEST_FOLDER, Manifest


class MissingDayError(LookupError):
    """Raised when a requested day was never written. Empty partitions do not count as missing."""


class Daily(Protocol):
    """A data source that can be read by batch date."""

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        """Return the available days from `first` to `last` inclusive, in ascending order."""

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the rows for `days`, including `batch_date`. Fail if any day is missing."""


class StreamableDailySource(Daily, Protocol):
    """A daily source that streams commit notifications once partitions are fully written."""

    def announcements(self) -> DataFrame:
        """Return a stream with one notification `name` per commit."""

    def announced_days(self, name: str) -> list[date]:
        """Return the days written by the commit that `name` identifies."""


def filter_by_days(
    df: DataFrame, days: Iterable[date], column: str = "batch_date"
) -> DataFrame:
    """Filter `df` to `days` using a predicate that can be pushed down to the scan."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return df.filter(f"{column} IN ({literals})" if literals else "false")


def collect_distinct_days(df: DataFrame, column: str = "batch_date") -> list[date]:
    """Return the sorted distinct non-null dates. Their low cardinality makes collecting safe."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def require_days(
    requested: Iterable[date], available: Iterable[date], location: str
) -> None:
    """Raise `MissingDayError` if any requested day is unavailable."""
    if missing := sorted(set(requested) - set(available)):
        raise MissingDayError(
            f"{location} has nothing for {', '.join(map(str, missing))}."
        )


class DailyPartitionStore:
    """A store of daily partitions, each written and overwritten atomically.

    Multiple partitions are written in one Spark job and committed together. Rewriting a day
    overwrites only that partition, even if the new data is empty.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout) -> None:
        self._spark = spark
        self._manifest = Manifest(spark, root)
        self._root = self._manifest.root
        self._layout = layout
        self._erasures = Manifest(spark, f"{self._root.path}/_erasures")

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        return sorted(day for day in self.paths() if first <= day <= last)

    def announcements(self) -> DataFrame:
        return stream_file_names(
            self._spark, f"{self._root.path}/{MANIFEST_FOLDER}", "*.json"
        )

    def announced_days(self, name: str) -> list[date]:
        version = int(name.removesuffix(".json"))
        before = self._manifest.at(version - 1) or {}
        after = self._manifest.at(version)
        return [date.fromisoformat(day) for day, _ in after.items() - before.items()]

    def paths(self) -> dict[date, str]:
        """Return the partition path for each committed day."""
        return {
            date.fromisoformat(day): f"{self._root.path}/{folder}"
            for day, folder in (self._manifest.load() or {}).items()
        }

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        paths = self.paths()
        requested_days = sorted(paths if days is None else set(days))
        require_days(requested_days, paths, self._root.path)
        if not requested_days:
            return create_empty_df(
                self._spark, schemas.prepend_batch_date(self._layout.schema)
            )
        reader = self._spark.read.option("basePath", self._root.path)
        df = self._layout.read(reader, sorted({paths[day] for day in requested_days}))
        return df.select("batch_date", *self._layout.schema.names)

    def land(self, df: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the partitions for `days` with `df`, ignoring rows for other days."""
        if days:
            self.publish(self.stage(filter_by_days(df, days)), days)

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a staging folder that is not yet visible to readers, and return its name.

        Rows from erased authors are filtered out.
        """
        folder = self._manifest.new_folder()
        df = df.filter(~is_authored_by(self._erased_authors()))
        self._layout.write(df, f"{self._root.path}/{folder}", ["batch_date"])
        return folder

    def publish(self, folder: str, days: Sequence[date]) -> None:
        """Commit a staged folder as the data for `days`. Empty partitions share one empty file."""
        partitions = {
            day.isoformat(): f"{folder}/batch_date={day.isoformat()}" for day in days
        }
        if empty_days := [
            day for day, path in partitions.items() if not self._root.exists(path)
        ]:
            empty_df = create_empty_df(self._spark, self._layout.schema)
            self._layout.write(
                empty_df, f"{self._root.path}/{partitions[empty_days[0]]}"
            )
            partitions |= dict.fromkeys(empty_days, partitions[empty_days[0]])
        self._manifest.save((self._manifest.load() or {}) | partitions)

    def erase(self, authors: Collection[str]) -> int:
        """Remove `authors` from current and future batches, and return the deleted row count."""
        already_erased = self._erased_authors()
        erased_authors = sorted({*already_erased, *authors})
        if erased_authors != already_erased:
            self._erasures.save({"authors": erased_authors})
        is_erased = is_authored_by(erased_authors)
        partitions = self._manifest.load() or {}
        reader = self._spark.read.schema(self._layout.schema).options(
            **STRICT_READ_OPTIONS
        )
        affected = self._manifest.written_with(partitions.values(), reader, is_erased)
        days = [
            date.fromisoformat(day)
            for day, path in partitions.items()
            if path in affected
        ]
        if not days:
            return 0
        observation = Observation()
        self.land(
            self.read(days).observe(observation, count_if(is_erased).alias("n")), days
        )
        return observation.get["n"]

    def remove_own_unused(self) -> list[str]:
        """Delete orphan folders created by this instance and return the remaining orphan paths."""
        return self._manifest.remove_own_unused()

    def _erased_authors(self) -> list[str]:
        return (self._erasures.load() or {}).get("authors", [])


class DatedTable:
    """A daily source backed by a single DataFrame with a `batch_date` column."""

    def __init__(self, df: DataFrame) -> None:
        self._rows = df
        self._found: set[date] = set()

    def _days_among(self, df: DataFrame) -> list[date]:
        days = collect_distinct_days(df)
        self._found.update(days)
        return days

    def days(self, first: date = date.min, last: date = date.max) -> list[date]:
        in_range = f"batch_date BETWEEN DATE '{first.isoformat()}' AND DATE '{last.isoformat()}'"
        return self._days_among(self._rows.filter(in_range))

    def read(self, days: Sequence[date]) -> DataFrame:
        """Validate and read only `days`, so a date-partitioned table scans no other partitions."""
        if unchecked := set(days) - self._found:
            require_days(
                unchecked,
                self._days_among(filter_by_days(self._rows, unchecked)),
                "The table",
            )
        return filter_by_days(self._rows, days)


def open_batch_store(spark: SparkSession, root: str, feed: Feed) -> DailyPartitionStore:
    """Open a feed's daily batch store under `root` (Parquet with the seven string columns)."""
    return DailyPartitionStore(
        spark, f"{root}/feed={feed.name}", ParquetLayout(schemas.BATCH_SCHEMA)
    )


def write_batch(batch_df: DataFrame, root: str, feed: Feed, day: date) -> None:
    """Write the batch for `day`, overwriting any existing partition for that day."""
    store = open_batch_store(batch_df.sparkSession, root, feed)
    store.land(batch_df.withColumn("batch_date", lit(day)), [day])


def read_batch(spark: SparkSession, root: str, feed: Feed, day: date) -> DataFrame:
    """Read the seven batch columns for `day`. Raise `MissingDayError` if it was never written."""
    return open_batch_store(spark, root, feed).read([day]).drop("batch_date")
