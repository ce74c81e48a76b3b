"""Test that every operator handles empty input and extra columns with arbitrary names."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import generate_prose
from tests.support import to_multiset, create_df
from threadmill.llm import corpus
from threadmill.llm.bpe import encode_texts
from threadmill.llm.chat import format_chats
from threadmill.llm.embeddings import embedding_components
from threadmill.llm.licenses import scan_licenses
from threadmill.llm.mixing import plan_mix
from threadmill.llm.quality_model import fit_quality_model, score_quality
from threadmill.llm.quality_rules import clean_lines
from threadmill.llm.randomness import fit_randomness_model, build_labelled_samples
from threadmill.llm.secret_scan import find_secrets
from threadmill.llm.simhash import simhash_components
from threadmill.llm.substrings import remove_repeats

SCHEMA = """doc_id long, vec_id long, conv_id long, turn long, label int, role string,
            source string, embedding array<float>, text string"""
ROWS = [
    (n, n, 0, n, 1, "user", "web", [1.0, n], generate_prose(random.Random(n // 2), 60))
    for n in range(3)
]
ROWS += [ROWS[0], (None,) * 9]
CONFLICTING_COLUMNS = """
    a b node bucket count key row lot origin size rank others copies SCORE features quality
    fingerprint n_words kept removed secrets ids matches part block _0 _1 with.dot with`tick
""".split()

COLUMN_ADDING_OPERATORS = {
    "quality": lambda docs: score_quality(
        docs,
        fit_quality_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")),
    ).withColumn("score", F.round("score", 6)),
    "licenses": scan_licenses,
    "substrings": remove_repeats,
    "secrets": lambda docs: find_secrets(
        docs, fit_randomness_model(build_labelled_samples(docs, 2, 50))
    ),
    "rules": clean_lines,
    "mixing": lambda docs: plan_mix(docs, corpus.assign_source_weights(docs)),
    "bpe": lambda docs: encode_texts(docs, corpus.tokenizer_path()),
}
OPERATORS = COLUMN_ADDING_OPERATORS | {
    "embeddings": embedding_components,
    "simhash": simhash_components,
    "chat": format_chats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert OPERATORS[name](create_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, name):
    input_df = create_df(spark, ROWS, SCHEMA).coalesce(1)
    baseline_df = OPERATORS[name](input_df)
    actual = OPERATORS[name](
        input_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    ).collect()
    assert to_multiset(
        [[row[column] for column in baseline_df.columns] for row in actual]
    ) == to_multiset(baseline_df)
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMNS
        if name in COLUMN_ADDING_OPERATORS and column.lower() not in baseline_df.columns
    ]
    assert len(actual[0]) == len(baseline_df.columns) + len(passthrough_columns)
    assert all(
        row[column] == "extra" for row in actual for column in passthrough_columns
    )
