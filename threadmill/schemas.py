"""Column names and declared schemas of the tables that the jobs read and write.

Schemas are always declared and never inferred: a file with no rows carries no usable types, and
inference costs a job of its own.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

POST_COLUMNS = ("title", "url", "datetime", "content")
COMMENT_COLUMNS = ("c_author", "c_datetime", "c_content")
BATCH_COLUMNS = (*POST_COLUMNS, *COMMENT_COLUMNS)
WAREHOUSE_COLUMNS = ("dup_hash", *BATCH_COLUMNS, "concatenated")


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


BATCH_DATE_FIELD = StructField("batch_date", DateType())

SOURCES_SCHEMA = StructType(
    _string_fields("source_url", "feed", "board", "link_prefix")
)
CAPTURES_SCHEMA = StructType(
    [
        StructField("capture_id", LongType()),
        *_string_fields("url"),
        BATCH_DATE_FIELD,
        StructField("fetched_at", TimestampNTZType()),
        *_string_fields("html", "comments_html"),
    ]
)
PLAIN_PAGES_SCHEMA = StructType(
    [StructField("page_id", LongType()), *_string_fields("url", "html")]
)
URL_LISTS_SCHEMA = StructType([*_string_fields("url", "feed"), BATCH_DATE_FIELD])
PARSED_POSTS_SCHEMA = StructType(
    [*_string_fields(*POST_COLUMNS, "feed"), BATCH_DATE_FIELD]
)
PARSED_COMMENTS_SCHEMA = StructType(
    [*_string_fields(*BATCH_COLUMNS, "feed"), BATCH_DATE_FIELD]
)
BATCH_SCHEMA = StructType(_string_fields(*BATCH_COLUMNS))
DATED_BATCHES_SCHEMA = StructType([*BATCH_SCHEMA, BATCH_DATE_FIELD])
WAREHOUSE_SCHEMA = StructType(_string_fields(*WAREHOUSE_COLUMNS))
REJECTED_URLS_SCHEMA = StructType(
    [
        *_string_fields("url", "reason"),
        StructField("n_listed", LongType()),
        StructField("n_attempts", LongType()),
    ]
)
REFETCH_QUEUE_SCHEMA = StructType(
    [
        *_string_fields("url", "reason"),
        StructField("first_missed", DateType()),
        StructField("age_days", IntegerType()),
        StructField("n_missed", LongType()),
        StructField("n_attempts", LongType()),
    ]
)
INCOMPLETE_ROWS_SCHEMA = StructType(_string_fields(*BATCH_COLUMNS, "null_columns"))


def prepend_batch_date(schema: StructType) -> StructType:
    """`schema` behind a leading `batch_date`, as rows that are read by day have it."""
    return StructType([BATCH_DATE_FIELD, *schema])
