"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages but the last preserve the input columns, including any extra ones; the last overwrites
columns whose names collide with its outputs. Null text is evaluated as empty but stays null, a
null source is treated as a separate source, and other nulls pass through. Texts are never
truncated, duplicate rows collapse into one document, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from threadmill.llm import corpus
from threadmill.llm.bpe import encode_texts
from threadmill.llm.mixing import apply_mix, plan_mix
from threadmill.llm.quality_model import fit_quality_model, score_quality
from threadmill.llm.randomness import fit_randomness_model, build_labelled_samples
from threadmill.llm.secret_scan import find_secrets, redacted
from threadmill.llm.simhash import drop_near_duplicates
from threadmill.runtime import keeps_only_result, materialize

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "source")
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Give passthrough columns temporary aliases so that operators cannot overwrite them."""
    names = (
        c if c in _OPERATOR_INPUT_COLUMNS else f"passing_{i}"
        for i, c in enumerate(docs.columns)
    )
    return docs.toDF(*names)


def _restore_column_names(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the corpus labels. Without labels, keep all rows."""
    model = fit_quality_model(docs, corpus.read_training_labels(spark, sf_dir))
    return _restore_column_names(
        score_quality(_alias_passthrough_columns(docs), model).filter("predicted = 1"),
        docs,
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and recompute `n_chars` for the affected documents."""
    scanned_df = find_secrets(
        _alias_passthrough_columns(docs),
        fit_randomness_model(build_labelled_samples(docs)),
    )
    redacted_df = scanned_df.withColumn("text", redacted(col("text"), col("secrets")))
    if "n_chars" in docs.columns:
        n_chars_alias = scanned_df.columns[docs.columns.index("n_chars")]
        updated_n_chars = when(size("secrets") > 0, length("text")).otherwise(
            col(n_chars_alias)
        )
        redacted_df = redacted_df.withColumn(n_chars_alias, updated_n_chars)
    return _restore_column_names(redacted_df, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights. Copies keep the same ID."""
    return _restore_column_names(
        apply_mix(
            plan_mix(
                _alias_passthrough_columns(docs), corpus.assign_source_weights(docs)
            )
        ),
        docs,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, the token count, and a SHA-256 hash of the decoded text.

    Earlier stages have already grown the executor heaps, so this stage limits worker memory use.
    For the same reason, it lowers the Arrow batch size unless the session already sets one.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 4 << 20)
    encoded_df = encode_texts(
        docs, corpus.tokenizer_path(), decode=True, memo_bytes=5 << 20
    )
    summary_columns = {
        "n_tokens": size("ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(summary_columns).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good),
    ("simhash_near_dedup", keep_one_copy),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


@keeps_only_result
def _run_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents.

    Each stage's output is materialized in the shared directory, so losing an executor recomputes
    at most part of one stage. Only the final output is retained there.
    """
    return _run_stages(corpus.read_table(spark, sf_dir, "documents"), sf_dir)
