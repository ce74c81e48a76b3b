"""A merge-on-read table with one row per key, updated through upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from threadmill.sources.manifest import Manifest
from threadmill.sources.warehouse import MissingTableError

_MERGE_NO = "merge_no"


class KeyedTable:
    """A table that stores changes in Parquet folders and merges them to one row per key on read.

    An upsert writes only its changes, so its cost is independent of table size. Compaction is
    size-tiered: the newest folders are compacted once there are at least `fan_in` of them and the
    oldest is no larger than the rest combined. A large folder is therefore rewritten only after
    an equal amount of new data has accumulated.

    Args:
        keys: The primary key columns.
        combine: Aggregates the rows for each key into one row with the same columns. By default,
            the row from the latest merge is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        combine: Callable[[GroupedData], DataFrame] | None = None,
        fan_in: int = 8,
    ) -> None:
        self._spark = spark
        self._manifest = Manifest(spark, root)
        self._root = self._manifest.root.path
        self._keys = list(keys)
        self._combine = combine
        self._fan_in = fan_in

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current snapshot. If given, `key_filter` selects the keys before merging."""
        state = self._manifest.load()
        if state is None:
            raise MissingTableError(f"Nothing was merged into {self._root} yet.")
        changes = self._scan(state)
        return self._fold(
            key_filter(changes) if key_filter else changes, len(state["folders"])
        )

    def merge(self, changes: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Upsert `changes`, which must have at most one row per key, and return the written rows.

        Streaming jobs pass `batch_id` as an idempotency key. If the latest batch is replayed after
        a restart, it is skipped to avoid double counting.
        """
        state = self._manifest.load() or {"merges": 0, "folders": [], "delivery": None}
        if batch_id is None or batch_id != state["delivery"]:
            merge_no = state["merges"] + 1
            state = {
                "merges": merge_no,
                "folders": [*self._tiered(state), self._write(changes, merge_no)],
                "delivery": batch_id,
                "schema": changes.schema.jsonValue(),
            }
            self._manifest.save(state)
        return self._scan({**state, "folders": state["folders"][-1:]}).drop(_MERGE_NO)

    def _tiered(self, state: dict) -> list[str]:
        """Compact the newest folders in `state` if needed and return the resulting folder list."""
        folders = state["folders"]
        sizes = [self._manifest.root.size(folder) for folder in folders]
        for start in range(len(folders) - self._fan_in + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                recent_changes = self._scan({**state, "folders": folders[start:]})
                compacted_df = self._fold(recent_changes, len(folders) - start)
                return [*folders[:start], self._write(compacted_df, state["merges"])]
        return folders

    def _write(self, df: DataFrame, merge_no: int) -> str:
        folder = self._manifest.new_folder()
        df.withColumn(_MERGE_NO, lit(merge_no)).write.parquet(f"{self._root}/{folder}")
        return folder

    def _scan(self, state: dict) -> DataFrame:
        schema = StructType.fromJson(state["schema"]).add(_MERGE_NO, "integer")
        paths = [f"{self._root}/{folder}" for folder in state["folders"]]
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _fold(self, changes: DataFrame, n_folders: int) -> DataFrame:
        columns = [name for name in changes.columns if name != _MERGE_NO]
        value_columns = [name for name in columns if name not in self._keys]
        if n_folders == 1:
            return changes.select(*columns)
        if not value_columns:
            return changes.select(*columns).distinct()
        grouped = changes.groupBy(*self._keys)
        if self._combine:
            return self._combine(grouped).select(*columns)
        latest_df = grouped.agg(
            max_by(struct(*value_columns), _MERGE_NO).alias("latest")
        )
        return latest_df.select(*self._keys, "latest.*").select(*columns)
