"""Table readers and settings shared by the corpus plans and pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit, row_number

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout split whose labels are used for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def assign_source_weights(docs_df: DataFrame) -> DataFrame:
    """Return `(source, weight)` rows, assigning `SOURCE_WEIGHTS` round-robin by name, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return docs_df.select("source").distinct().withColumn("weight", weight)


def tokenizer_path(directory: str | None = None) -> str:
    """Return the path of the corpus tokenizer in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return f"{directory or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
