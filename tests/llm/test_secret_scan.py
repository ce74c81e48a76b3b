"""Test secret scanning against a Python regex reference. All credentials are fake."""

import math
import random
import re
import string

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    digest,
    create_documents_df,
    generate_prose,
)
from tests.support import create_df, read_table
from threadmill.llm.randomness import fit_randomness_model, build_labelled_samples
from threadmill.llm.secret_scan import find_secrets, redacted

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
IDENTIFIERS = """
    getElementsByTagName AbstractSingletonProxyFactoryBean internationalization MAX_RETRY_ATTEMPTS
    spark/sql/functions content-security-policy NullPointerException unit_test_results_2024
    4111111111111111 2024-03-01_backup_copy setOnClickListener incomprehensibilities
""".split()


@pytest.fixture(scope="module")
def model(spark):
    return fit_randomness_model(
        build_labelled_samples(
            create_documents_df(spark, [None, generate_prose(random.Random(0), 900)])
        )
    )


def slow_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else group), priority, kind, match.end(group))
        for priority, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def reference_redaction(text, spans):
    redacted_offsets = {
        offset for _, start, end in spans for offset in range(start, end)
    }
    return "".join(
        c if i not in redacted_offsets else "#" * (i - 1 not in redacted_offsets)
        for i, c in enumerate(text)
    )


def test_pattern_detection_and_redaction_match_reference(spark, model):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "APIKEY",
        "ſecret",
        "to\u212aen",
        ":",
        " = ",
        "=",
        '"',
        " ",
    ]
    fragments += [
        "abcde",
        "abcdef",
        "AKIA",
        "0" * 8,
        "1f" * 6,
        "F" * 15,
        "😀",
        "\ufeff",
        "\n",
    ]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "token: token: abcdefg",
        "secret=" + "ab" * 12,
        "é token=a1b2c3 " * 9000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    scanned_df = find_secrets(create_documents_df(spark, texts), model)
    actual = collect_sorted(
        scanned_df.withColumn("masked", redacted(col("text"), col("secrets"), "#"))
    )
    assert [[s for s in r.secrets if s.kind != "random"] for r in actual] == list(
        map(slow_spans, texts)
    )
    assert [r.masked for r in actual] == [
        r.text and reference_redaction(r.text, r.secrets) for r in actual
    ]


def test_distinguishes_unseen_random_keys_from_identifiers(spark, model):
    rng, digits = random.Random(2), string.digits
    alphabets = [
        string.ascii_letters + digits,
        string.ascii_uppercase + "234567",
        "ABCDEF" + digits,
    ]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    actual = collect_sorted(
        find_secrets(
            create_documents_df(spark, [f"é {t}." for t in IDENTIFIERS + keys]), model
        )
    )
    assert [row.text for row in actual[: len(IDENTIFIERS)] if row.secrets] == []
    assert sum(row.secrets == [("random", 2, 34)] for row in actual) >= 0.97 * len(keys)


def test_log_likelihood_ratio_uses_smoothed_transition_frequencies(spark):
    samples = [
        ("abab", True),
        ("aab é", False),
        (None, True),
        ("bb", None),
        ("", False),
    ]
    model = fit_randomness_model(
        create_df(spark, samples, "text string, is_random boolean")
    )
    expected = math.log((2.5 / 42) / (1.5 / 42)) + math.log((1.5 / 41) / (0.5 / 40))
    actual = spark.range(1).select(model.log_likelihood_ratio(lit("aba"))).first()[0]
    assert actual == pytest.approx(expected, abs=0.01)
