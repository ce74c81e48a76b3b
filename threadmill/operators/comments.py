"""Extract distinct comments and posts from denormalized rows, which duplicate both heavily."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from threadmill.functions.text import all_not_null
from threadmill.functions.times import comment_time
from threadmill.operators.incremental import COMMENT_IDENTITY
from threadmill.operators.selection import where_known


def select_complete_comments(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols` and the comment's URL, author, time and text if all four are non-null."""
    return df.filter(all_not_null(*COMMENT_IDENTITY)).select(
        *extra_cols, *COMMENT_IDENTITY
    )


def deduplicate_comments(df: DataFrame, within: Sequence[str] = ("feed",)) -> DataFrame:
    """Return distinct comments, removing duplicates caused by repeated rows and post edits."""
    return select_complete_comments(df, *within).distinct()


def get_timestamped_comments(df: DataFrame) -> DataFrame:
    """Return distinct comments with a parseable `c_datetime`, replacing it with `commented_at`."""
    parsed_df = where_known(
        select_complete_comments(df, "feed"), "commented_at", comment_time()
    )
    return parsed_df.drop("c_datetime").distinct()


def author_or_null() -> Column:
    """Return `c_author`, or null for closed accounts so that distinct counts exclude them."""
    return expr("nullif(c_author, '')")


def get_post_texts(df: DataFrame) -> DataFrame:
    """Return one `title` and `content` per `url`, using the version that sorts first if edited."""
    versions = df.select("url", "title", "content").dropna()
    deduped_df = versions.groupBy("url").agg(
        F.min(struct("title", "content")).alias("text")
    )
    return deduped_df.select("url", "text.*")
