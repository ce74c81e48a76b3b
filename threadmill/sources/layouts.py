"""File layouts: Parquet with an explicit schema, and single-column CSV for URL lists."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from threadmill.functions.text import has_text

# Override the session config so that an unreadable partition fails instead of appearing empty.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# Follow RFC 4180 so that commas, quotes, newlines and surrounding whitespace round-trip unchanged.
_CSV_OPTIONS = STRICT_READ_OPTIONS | {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "enforceSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet files with exactly the columns of `schema`."""

    schema: StructType

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        output_df = df.select(*self.schema.names, *partition_by)
        output_df.write.partitionBy(*partition_by).parquet(path)

    def read(self, reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
        return reader.load(paths, "parquet", self.schema, **STRICT_READ_OPTIONS)


@dataclass(frozen=True)
class UrlListLayout:
    """CSV files that store the `url` column as `header`. Reads fail on a header mismatch."""

    header: str
    schema: ClassVar[StructType] = StructType().add("url", "string")

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Write URLs, dropping nulls and blanks, which CSV cannot distinguish from empty lines."""
        urls = df.filter(has_text("url")).select(
            col("url").alias(self.header), *partition_by
        )
        urls.write.partitionBy(*partition_by).options(**_CSV_OPTIONS).csv(path)

    def read(self, reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
        urls = reader.load(
            paths, "csv", StructType().add(self.header, "string"), **_CSV_OPTIONS
        )
        return urls.withColumnRenamed(self.header, "url")


Layout = ParquetLayout | UrlListLayout


def write_url_list(urls: DataFrame, path: str, header: str) -> None:
    """Export the `url` column as a new single-column CSV, for example for a page fetcher."""
    UrlListLayout(header).write(urls, path)


def read_url_list(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read a single-column CSV file or folder into a `url` column, keeping duplicates."""
    return UrlListLayout(header).read(spark.read, path)
