"""Append-only Parquet warehouse table for a feed's comments."""

from collections.abc import Collection, Iterator
from datetime import date
from itertools import chain
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql.functions import count, count_if, regexp_extract

from threadmill import schemas
from threadmill.filesystem import HadoopDirectory
from threadmill.functions.authors import is_authored_by
from threadmill.runtime import create_empty_df, save, union_all
from threadmill.sources.layouts import STRICT_READ_OPTIONS
from threadmill.sources.manifest import Manifest

_EMPTY_MANIFEST = {
    "adopted": [],
    "folders": [],
    "withdrawn": {},
    "erased": [],
    "given_up": [],
}


class MissingTableError(LookupError):
    """Raised when a warehouse table does not exist and the job is not configured to create it."""


class Warehouse(Protocol):
    """Interface for the target table of a load."""

    def create(self) -> None:
        """Create an empty table with the warehouse schema if it does not exist."""

    def read(self) -> DataFrame:
        """Return the stored rows. A missing or unreadable table must raise, not read as empty."""

    def append(self, df: DataFrame) -> DataFrame:
        """Append the warehouse columns of `df` and return at least the written `dup_hash` values.

        Rows that share a fingerprint are written atomically. A `batch_date` column is kept in the
        result, but is not added to the table schema.
        """

    def withdrawn_days(self) -> list[date]:
        """Return the batch dates that were withdrawn and must not be reloaded."""

    def erased_authors(self) -> list[str]:
        """Return the nicknames of erased authors, whose comments must not be loaded."""


def write_warehouse_rows(df: DataFrame, path: str) -> DataFrame:
    """Write the warehouse columns of `df`, partitioned by `batch_date` if present.

    Rows are sorted by URL within each partition so that repeated post bodies compress well.
    """
    partition_cols = ["batch_date"] if "batch_date" in df.columns else []
    sorted_df = df.select(
        *schemas.WAREHOUSE_COLUMNS, *partition_cols
    ).sortWithinPartitions(*partition_cols, "url")
    return save(sorted_df, path, *partition_cols)


class ParquetWarehouse:
    """A warehouse table stored as one Parquet folder per load.

    Writes use optimistic concurrency control: a commit succeeds only if the table is unchanged
    since this instance last read it. If two loads overlap, the second fails instead of writing
    duplicates.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._manifest = Manifest(spark, root)
        self._root = self._manifest.root.path
        self._parts: dict | None = None

    def exists(self) -> bool:
        manifest = self._manifest.load()
        self._parts = manifest and _EMPTY_MANIFEST | manifest
        return self._parts is not None

    def create(self) -> None:
        """Create the table if it does not exist.

        Fails if the folder contains other data, because a new table would load those rows again.
        """
        if self.exists():
            return
        if any(not name.startswith(("_", ".")) for name in self._manifest.root.names()):
            raise FileExistsError(
                f"{self._root} holds data but no warehouse table. "
                "Let a table in another folder adopt it."
            )
        self._publish()

    def adopt(self, path: str) -> "ParquetWarehouse":
        """Create the table by registering existing Parquet files in place."""
        if self.exists():
            raise FileExistsError(
                f"There already is a warehouse table at {self._root}."
            )
        if missing_cols := set(schemas.WAREHOUSE_COLUMNS) - set(
            self._spark.read.parquet(path).columns
        ):
            raise ValueError(
                f"{path} lacks the columns {', '.join(sorted(missing_cols))}."
            )
        self._publish(adopted=[HadoopDirectory(self._spark, path).uri()])
        return self

    def read(self) -> DataFrame:
        self._require()
        adopted_dfs = (self._reader().parquet(path) for path in self._parts["adopted"])
        return union_all([*adopted_dfs, self._scan(self._parts["folders"])])

    def stage(self, df: DataFrame) -> tuple[list[str], DataFrame]:
        """Write `df` to a new, uncommitted folder. The folder is removed if `df` is empty."""
        folder = self._manifest.new_folder()
        observation = Observation()
        written_df = write_warehouse_rows(
            df.observe(observation, count("*").alias("n")), f"{self._root}/{folder}"
        )
        if not observation.get["n"]:
            self._manifest.remove_own(folder)
            return [], create_empty_df(self._spark, written_df.schema)
        return [folder], written_df

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` atomically and return the written rows with all warehouse columns."""
        if self._parts is None:
            self._require()
        staged_folders, written_df = self.stage(df)
        if staged_folders:
            self._publish(folders=self._parts["folders"] + staged_folders)
        return written_df

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`. Readers see the old data until the write is committed."""
        staged_folders, written_df = self.stage(df)
        self._publish(adopted=[], folders=staged_folders)
        return written_df

    def withdrawn_days(self) -> list[date]:
        self._require()
        return sorted(map(date.fromisoformat, self._parts["withdrawn"]))

    def withdrawn_rows(self, day: date) -> DataFrame:
        """Return the rows that `withdraw` quarantined for `day`."""
        self._require()
        return self._scan(self._parts["withdrawn"].get(day.isoformat(), []))

    def loaded_on(self, day: date) -> DataFrame:
        """Return the stored rows that were loaded from the batch for `day`."""
        self._require()
        return self._scan(self._folders_by(day)[0])

    def withdraw(self, day: date, replacement_df: DataFrame) -> DataFrame:
        """Atomically replace the rows for `day` with `replacement_df` and return the written rows.

        Loads are partitioned by batch date, so no existing rows are rewritten.
        """
        day_folders, other_folders = self._folders_by(day)
        staged_folders, written_df = self.stage(replacement_df)
        withdrawn = {day.isoformat(): day_folders} | self._parts["withdrawn"]
        self._publish(folders=other_folders + staged_folders, withdrawn=withdrawn)
        return written_df

    def erased_authors(self) -> list[str]:
        self._require()
        return list(self._parts["erased"])

    def erase(self, authors: Collection[str]) -> int:
        """Atomically mark `authors` as erased and delete their rows. Return the deleted row count.

        Remaining rows keep their batch date, so it can still be withdrawn. Adopted files with
        matching rows are not modified: their remaining rows are copied into the table, and the
        files are unregistered.
        """
        erased = sorted({*self.erased_authors(), *authors})
        if (
            erased == self._parts["erased"]
            and self.read().filter(is_authored_by(erased)).isEmpty()
        ):
            return 0
        is_erased, manifest = is_authored_by(erased), self._parts
        all_folders = list(chain(manifest["folders"], *manifest["withdrawn"].values()))
        affected_folders = self._manifest.written_with(
            all_folders, self._reader(), is_erased
        )
        n_erased = 0

        def rewrite_affected_folders(folders: list[str]) -> list[str]:
            nonlocal n_erased
            staged_folders, n_dropped = self._stage_again(
                sorted(affected_folders.intersection(folders)), ~is_erased
            )
            n_erased += n_dropped
            return [
                folder for folder in folders if folder not in affected_folders
            ] + staged_folders

        copied_folders, unregistered_paths = [], []
        for path in manifest["adopted"]:
            adopted_df = self._reader().parquet(path)
            if n_rows := adopted_df.filter(is_erased).count():
                n_erased += n_rows
                copied_folders += self.stage(adopted_df.filter(~is_erased))[0]
                unregistered_paths.append(path)
        self._publish(
            erased=erased,
            adopted=[
                path for path in manifest["adopted"] if path not in unregistered_paths
            ],
            given_up=manifest["given_up"] + unregistered_paths,
            folders=rewrite_affected_folders(manifest["folders"]) + copied_folders,
            withdrawn={
                day: rewrite_affected_folders(folders)
                for day, folders in manifest["withdrawn"].items()
            },
        )
        return n_erased

    def remove_own_unused(self) -> list[str]:
        """Delete the unused folders written by this instance and return all other unused paths."""
        self._require()
        unregistered_paths = [
            p
            for p in self._parts["given_up"]
            if HadoopDirectory(self._spark, p).exists()
        ]
        return self._manifest.remove_own_unused() + unregistered_paths

    def _stage_again(
        self, folders: list[str], keep_condition: Column
    ) -> tuple[list[str], int]:
        """Stage the rows in `folders` that match `keep_condition`, preserving date partitions.

        Return the staged folders and the number of dropped rows.
        """
        staged_folders, n_dropped = [], 0
        for df in self._as_written(folders):
            observation = Observation()
            observed_df = df.observe(observation, count_if(~keep_condition).alias("n"))
            staged_folders += self.stage(observed_df.filter(keep_condition))[0]
            n_dropped += observation.get["n"]
        return staged_folders, n_dropped

    def _as_written(self, folders: list[str]) -> Iterator[DataFrame]:
        """Yield the partitioned rows in `folders` with `batch_date`, then the unpartitioned rows."""
        if partitioned_folders := [
            folder for folder in folders if self._is_dated(folder)
        ]:
            day = regexp_extract("_metadata.file_path", "/batch_date=([^/]+)/[^/]+$", 1)
            yield self._scan(partitioned_folders).withColumn(
                "batch_date", day.try_cast("date")
            )
        if unpartitioned_folders := sorted(set(folders) - set(partitioned_folders)):
            yield self._scan(unpartitioned_folders)

    def _is_dated(self, folder: str) -> bool:
        """Return whether `folder` is a date partition or contains date partitions."""
        directory = HadoopDirectory(self._spark, f"{self._root}/{folder}")
        return "batch_date=" in folder or bool(directory.subfolders())

    def _folders_by(self, day: date) -> tuple[list[str], list[str]]:
        """Split the table's folders into the partitions for `day` and all others."""
        day_partition = f"batch_date={day.isoformat()}"
        day_folders = []
        other_folders = []
        has_unpartitioned = False
        for folder in self._parts["folders"]:
            partitions = HadoopDirectory(
                self._spark, f"{self._root}/{folder}"
            ).subfolders()
            has_unpartitioned |= not partitions and "batch_date=" not in folder
            for path in (
                [f"{folder}/{name}" for name in partitions]
                if day_partition in partitions
                else [folder]
            ):
                (day_folders if path.endswith(day_partition) else other_folders).append(
                    path
                )
        if has_unpartitioned and not day_folders:
            raise ValueError(
                f"{self._root} was rewritten and cannot tell the rows of {day}."
            )
        return day_folders, other_folders

    def _reader(self) -> DataFrameReader:
        return self._spark.read.schema(schemas.WAREHOUSE_SCHEMA).options(
            **STRICT_READ_OPTIONS
        )

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self._spark, schemas.WAREHOUSE_SCHEMA)
        paths = [f"{self._root}/{folder}" for folder in folders]
        return self._reader().parquet(*paths, recursiveFileLookup=True)

    def _require(self) -> None:
        if not self.exists():
            raise MissingTableError(f"There is no warehouse table at {self._root}.")

    def _publish(self, **changes: object) -> None:
        manifest = (self._parts or _EMPTY_MANIFEST) | changes
        self._manifest.save(manifest)
        self._parts = manifest
