"""Current-state table holding the latest version of each post."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from threadmill.schemas import POST_COLUMNS
from threadmill.sources.keyed import KeyedTable

_KEY = ("feed", "url")


def _get_latest_post_versions(sightings: GroupedData) -> DataFrame:
    """Return each post's latest version, breaking ties by greatest text so merge order does not matter."""
    latest = F.max(struct("last_seen", "title", "content", "datetime")).alias("latest")
    return sightings.agg(latest, F.min("first_seen").alias("first_seen")).select(
        *_KEY,
        "latest.title",
        "latest.datetime",
        "latest.content",
        "first_seen",
        "latest.last_seen"
    )


class CurrentPosts:
    """Table of each post's latest title, time and body, with its first-seen and last-seen dates."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = KeyedTable(spark, root, _KEY, _get_latest_post_versions)

    def merge(self, batches_df: DataFrame) -> None:
        """Upsert posts from batch rows. Batches may be replayed or arrive out of order."""
        post_versions_df = batches_df.dropna(subset=list(POST_COLUMNS)).selectExpr(
            "feed", *POST_COLUMNS, "batch_date AS first_seen", "batch_date AS last_seen"
        )
        self._table.merge(_get_latest_post_versions(post_versions_df.groupBy(*_KEY)))

    def read(self) -> DataFrame:
        return self._table.read()
