"""Test source mixing against a pure-Python reference implementation."""

import math
import random
from collections import Counter

import pytest

from tests.llm.support import collect_sorted, words
from tests.support import to_multiset, create_df, read_table
from threadmill.llm import corpus, mixing
from threadmill.llm.mixing import apply_mix, plan_mix

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def sum_by_source(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return dict(totals)


def test_rates_meet_targets_with_capped_exponential_tilting(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_DOCS_PER_LOT", 100)
    rng = random.Random(0)
    counts = {"hot": 400, "é": 150, "Z": 60, None: 90, "": 5, "😀": 70, "￮": 200}
    texts = [
        ("w " * int(rng.lognormvariate(3, 1)), s)
        for s, n in counts.items()
        for _ in range(n)
    ]
    texts += [("a copy of one text", "hot")] * 500 + [(None, "Z"), ("", "wordless")]
    docs = create_df(
        spark, [(i, *row) for i, row in enumerate(texts)], DOCUMENTS_SCHEMA
    )
    actual = collect_sorted(plan_mix(docs, corpus.assign_source_weights(docs)))

    sizes = sum_by_source(actual, lambda row: len(words(row.text)))
    targets = reference_targets(sizes)
    assert {row.source: row.source_size for row in actual} == sizes
    assert {row.source: row.target for row in actual} == pytest.approx(targets)
    assert sum_by_source(actual, lambda row: row.rate * row.size) == pytest.approx(
        targets, rel=2e-4
    )
    assert sum_by_source(actual, lambda row: row.copies * row.size) == pytest.approx(
        targets, rel=0.005
    )
    assert all(0 <= row.copies <= 3 for row in actual)
    assert sum(abs(row.copies - row.rate) >= 1 for row in actual) < 0.01 * len(actual)
    tilts = {
        r.source: math.log(r.rate) / r.size for r in actual if r.size and r.rate < 3
    }
    for row in (row for row in actual if row.source in tilts):
        assert row.rate == pytest.approx(min(3, math.exp(tilts[row.source] * row.size)))
    repartitioned_rows = collect_sorted(
        plan_mix(docs.repartition(5), corpus.assign_source_weights(docs))
    )
    assert [row.copies for row in repartitioned_rows] == [row.copies for row in actual]


def test_counts_duplicates_separately_and_drops_unweighted_sources(spark):
    rows = (
        [(None, "a b", "x")] * 10
        + [(1, "c d", "y")] * 10
        + [(2, "e " * 20, "z"), (3, "", "z")]
    )
    weights_df = create_df(
        spark,
        [("x", 1.0), ("y", 1.0), ("y", 3.0), ("z", None), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    mixed_df = apply_mix(plan_mix(create_df(spark, rows, DOCUMENTS_SCHEMA), weights_df))
    assert to_multiset(mixed_df.select("source", "copy")) == {
        ("x", 0): 6,
        ("y", 0): 10,
        ("y", 1): 10,
        ("y", 2): 4,
    }


def test_oversized_mix_is_capped_at_max_copies(spark):
    docs = create_df(
        spark,
        [(0, "w " * 300_000, "x"), (1, "w", "x"), (2, "w", None)],
        DOCUMENTS_SCHEMA,
    )
    actual = collect_sorted(
        plan_mix(docs, corpus.assign_source_weights(docs), share=5, max_copies=2)
    )
    assert [(row.target, row.copies) for row in actual] == [
        (600_002, 2),
        (600_002, 2),
        (2, 2),
    ]
