"""Atomic table commits using versioned manifests.

Spark's append and overwrite modes expose partial results if a job fails while committing its
files. To avoid this, each write goes to a new folder, which is then recorded in a small JSON
manifest. Readers resolve files through the manifest, so incomplete writes are never visible and
each query reads a consistent snapshot during concurrent updates.
"""

import json
import uuid
from collections.abc import Callable, Collection
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrameReader, SparkSession
from pyspark.sql.functions import regexp_extract

from threadmill.filesystem import HadoopDirectory

MANIFEST_FOLDER = "_manifests"

_FOLDER_PREFIX = "write="


class ConcurrentWriteError(RuntimeError):
    """Raised when another job modified the table first. Nothing was committed; retry the job."""


class Manifest:
    """Versioned manifests under a table root. The highest version is the current table state."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = HadoopDirectory(spark, root)
        self._spark = spark
        self._version = 0
        self._removers: dict[str, Callable[[], object]] = {}

    def new_folder(self) -> str:
        """Allocate a unique data folder name under the table root."""
        folder = f"{_FOLDER_PREFIX}{uuid.uuid4()}"
        self._removers[folder] = HadoopDirectory(
            self._spark, f"{self.root.path}/{folder}"
        ).claim()
        return folder

    def remove_own(self, folder: str) -> None:
        """Delete `folder` only if this instance allocated it with `new_folder`."""
        if remove := self._removers.pop(folder, None):
            remove()

    def remove_own_unused(self) -> list[str]:
        """Delete orphan folders created by this instance and return the remaining orphan paths."""
        for path in find_orphan_folders(self._spark, self.root.path, depth=0):
            self.remove_own(path.rpartition("/")[2])
        return find_orphan_folders(self._spark, self.root.path, depth=0)

    def written_with(
        self, partitions: Collection[str], reader: DataFrameReader, condition: Column
    ) -> set[str]:
        """Return the `partitions` whose write folder contains a row matching `condition`.

        Matches in superseded partitions of the same folder also count. This runs one Parquet scan
        of the condition's columns and collects one name per matching folder. With a single folder,
        as after a copy or compaction, each task stops at its first match.
        """
        folder_by_partition = {path: path.partition("/")[0] for path in partitions}
        if not folder_by_partition:
            return set()
        paths = sorted(
            {f"{self.root.path}/{folder}" for folder in folder_by_partition.values()}
        )
        matching_df = reader.parquet(*paths, recursiveFileLookup=True).filter(condition)
        if len(paths) == 1:
            return set() if matching_df.isEmpty() else set(partitions)
        folder_col = regexp_extract(
            "_metadata.file_path", f".*/({_FOLDER_PREFIX}[^/]+)/", 1
        )
        matching_folders = {
            name for (name,) in matching_df.select(folder_col).distinct().collect()
        }
        return {
            path for path in partitions if folder_by_partition[path] in matching_folders
        }

    def load(self) -> dict[str, Any] | None:
        """Load the latest manifest, or return None if nothing has been committed."""
        step = 1
        while step:
            if self.root.exists(self._file(self._version + step)):
                self._version += step
                step *= 2
            else:
                step //= 2
        return self.at(self._version)

    def at(self, version: int) -> dict[str, Any] | None:
        """Load the manifest at `version`, or return None for version 0 (before any commit)."""
        return json.loads(self.root.read_text(self._file(version))) if version else None

    def save(self, content: dict[str, Any]) -> None:
        """Commit `content` as the version after the one this instance last loaded or saved."""
        try:
            text = json.dumps(content, indent=1)
            self.root.create_file(self._file(self._version + 1), text.encode())
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.root.path} was changed by another job."
            ) from exc
        self._version += 1

    @staticmethod
    def _file(version: int) -> str:
        return f"{MANIFEST_FOLDER}/{version:010d}.json"


def find_orphan_folders(spark: SparkSession, root: str, depth: int = 2) -> list[str]:
    """Find write folders absent from current manifests, in tables up to `depth` below `root`.

    These come from superseded writes, failed writes or jobs that are still running.
    """
    folder = HadoopDirectory(spark, root)
    names = folder.subfolders()
    write_folders = [name for name in names if name.startswith(_FOLDER_PREFIX)]
    if write_folders or not depth:
        manifest_json = json.dumps(Manifest(spark, root).load())
        return [
            f"{folder.path}/{name}"
            for name in write_folders
            if name not in manifest_json
        ]
    orphans = (
        find_orphan_folders(spark, f"{folder.path}/{name}", depth - 1) for name in names
    )
    return list(chain.from_iterable(orphans))
