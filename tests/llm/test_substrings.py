"""Test substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_prose,
    words,
)
from tests.support import to_multiset, create_df
from threadmill.llm import sql, substrings
from threadmill.llm.kmers import EdgeLabeler
from threadmill.llm.substrings import remove_repeats


def reference_substring_dedup(texts, window):
    """Yield the word count, removed word count and remaining words for each text."""
    tokenized_texts = [words(text) for text in texts]
    ngrams_by_text = [
        [tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)]
        for tokens in tokenized_texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    for tokens, ngrams in zip(tokenized_texts, ngrams_by_text):
        starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_indices = {start + i for start in starts for i in range(window)}
        yield len(tokens), len(removed_indices), [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]


def generate_overlapping_texts(n_texts):
    """Generate texts that mix new words, spans copied from earlier texts, and repeated bigrams."""
    rng = random.Random(4)
    texts = [generate_prose(rng, 300).split()]
    while len(texts) < n_texts:
        tokens = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randrange(100)
            tokens += generate_prose(rng, rng.choice([0, 1, 60])).split()
            tokens += source[start : start + rng.choice([20, 34, 35, 36, 90])]
            tokens += rng.choices(["ho", "hum"], k=2) * rng.choice(
                [0, 0, 0, 17, 18, 30]
            )
        texts.append(tokens)
    return [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (35, {}),
        (35, {"max_runs": 40}),
        (5, {"label_bytes": 1}),
        (1, {"label_bytes": 4}),
    ],
)
def test_removed_words_match_reference(spark, window, options):
    texts = [*EDGE_CASE_TEXTS, *generate_overlapping_texts(400), "z " * 35, "y " * 36]
    actual = collect_sorted(
        remove_repeats(create_documents_df(spark, texts), window, **options)
    )
    assert [(r.n_words, r.n_removed, words(r.text)) for r in actual] == list(
        reference_substring_dedup(texts, window)
    )


def test_label_collisions_do_not_affect_results(spark):
    # With one-byte labels, the distinct last words of some of these pairs collide.
    texts = [
        f"a{i // 2} b{i // 2} c{i // 2} d{i // 2} e{i // 2} f{i // 2} {i}"
        for i in range(6000)
    ]
    actual = collect_sorted(
        remove_repeats(create_documents_df(spark, texts), 5, label_bytes=1)
    )
    assert [row.text for row in actual] == [str(i) for i in range(6000)]


def test_shared_passage_splits_into_paths_only_at_branches(spark):
    passage = [f"w{i}" for i in range(5000)]
    texts = [
        " ".join(tokens)
        for tokens in (["a", *passage], [*passage, "b"], passage[1000:1100])
    ]
    keyed_df = create_documents_df(spark, texts).selectExpr(
        "doc_id AS text_id", "0 AS checksum", "text"
    )
    paths_df = substrings._find_nonbranching_paths(
        substrings._find_repeated_segments(keyed_df, EdgeLabeler(35), 1000)
    )
    actual_df = paths_df.filter("text_id = 1").select("start", "n_edges")
    assert sorted(actual_df.collect()) == [(0, 1000), (1000, 66), (1066, 3900)]


def test_handles_null_and_duplicate_ids_and_preserves_whitespace(spark):
    long_text = " ".join(f"w{i}" for i in range(250_000))
    rows = [
        (1, " a\nb p q r\tc  d "),
        (1, "p q r"),
        (None, "s t u"),
        (None, "e f g"),
        (2, "h i j"),
    ]
    rows += [(2, "h i j"), (3, f"{long_text} s t u"), (4, None)]
    actual_df = remove_repeats(create_df(spark, rows, DOCUMENTS_SCHEMA), 3).select(
        "doc_id", "text", "removed"
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (1, " a\nb c  d ", [(2, 5)]),
            *[(doc_id, "", [(0, 3)]) for doc_id in (1, None, 2, 2)],
            (None, "e f g", []),
            (3, f"{long_text} ", [(250_000, 250_003)]),
            (4, "", []),
        ]
    )
