"""Daily activity table, updated incrementally to account for late-arriving comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, to_date, unhex

from threadmill.functions.identity import digest
from threadmill.operators.comments import author_or_null, get_timestamped_comments
from threadmill.sources.daily import collect_distinct_days, filter_by_days
from threadmill.sources.keyed import KeyedTable

_DAY_KEYS = ("feed", "comment_date")
_COMMENT = (*_DAY_KEYS, "url", "c_author", "commented_at", "text_key")


class DailyActivity:
    """Comment, post and author counts per feed and comment date.

    Distinct counts are not additive, so a state table tracks each counted comment, without its
    text. A refresh recomputes only the dates affected by its input.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._register = KeyedTable(spark, f"{root}/comments", _COMMENT)
        self._summary = KeyedTable(spark, f"{root}/summary", _DAY_KEYS)

    def refresh(self, df: DataFrame) -> None:
        """Update the counts from warehouse or batch rows. Idempotent, so safe to retry after a failure."""
        comments_df = get_timestamped_comments(df).withColumns(
            {
                "comment_date": to_date("commented_at"),
                "text_key": unhex(digest("c_content")),
            }
        )
        # Sort files by date so that later refreshes can skip the row groups of unaffected dates.
        sorted_df = comments_df.select(*_COMMENT).sortWithinPartitions("comment_date")
        affected_days = collect_distinct_days(
            self._register.merge(sorted_df), "comment_date"
        )
        affected_df = self._register.read(
            lambda state_df: filter_by_days(state_df, affected_days, "comment_date")
        )
        self._summary.merge(
            affected_df.groupBy(*_DAY_KEYS).agg(
                count("*").alias("n_comments"),
                count_distinct("url").alias("n_posts"),
                count_distinct(author_or_null()).alias("n_authors"),
            )
        )

    def read(self) -> DataFrame:
        return self._summary.read()
