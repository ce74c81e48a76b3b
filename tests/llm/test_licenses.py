"""Test license scanning against a brute-force comparison of all passages and templates."""

import random
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_documents_df,
    generate_prose,
)
from tests.support import read_table
from threadmill.llm.license_templates import TEMPLATES
from threadmill.llm.licenses import normalised_words, scan_licenses, find_sentences

FILLER = generate_prose(random.Random(0), 80)
NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def reference_matches(text, templates, threshold):
    sentences = find_sentences(text)
    candidates = []
    selected = []
    for i, first in enumerate(sentences):
        for last in sentences[i:]:
            passage_bigrams = Counter(
                pairwise(normalised_words(text[first.start() : last.end()]))
            )
            for name, (template_text,) in templates.items():
                template_bigrams = Counter(pairwise(normalised_words(template_text)))
                overlap = (passage_bigrams & template_bigrams).total()
                total = passage_bigrams.total() + template_bigrams.total()
                if 2 * overlap / total >= threshold:
                    candidates.append(
                        (
                            total - 3 * overlap,
                            first.start(),
                            last.end(),
                            name,
                            2 * overlap / total,
                        )
                    )
    for _, start, end, name, dice in sorted(candidates):
        if all(end <= other[1] or other[2] <= start for other in selected):
            selected.append((name, start, end, dice))
    return sorted(selected, key=lambda match: match[1])


@pytest.mark.parametrize("threshold", [0.5, 0.75])
def test_length_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(1)
    templates = {
        f"L{n:02}": [" ".join(rng.choices("abcd", k=n))] for n in (2, 4, 7, 12, 20)
    }
    texts = [" ".join(rng.choices([*"abcd", "a.", "b\n", "x"], k=n)) for n in range(70)]
    actual = collect_sorted(
        scan_licenses(create_documents_df(spark, texts), templates, threshold)
    )
    assert [row.matches for row in actual] == [
        reference_matches(t, templates, threshold) for t in texts
    ]


def test_detects_every_template_variant_rewrapped_as_comment(spark):
    names = [name for name, variants in TEMPLATES.items() for _ in variants]
    wrapped_variants = (
        textwrap.fill(variant.upper(), 41)
        for variants in TEMPLATES.values()
        for variant in variants
    )
    texts = [
        f"{FILLER}\n{textwrap.indent(variant, ' * ')}\n{FILLER}"
        for variant in wrapped_variants
    ]
    actual = collect_sorted(scan_licenses(create_documents_df(spark, texts)))
    assert [[match.license for match in row.matches] for row in actual] == [
        [name] for name in names
    ]


def test_handles_edge_case_edited_and_long_texts(spark):
    edited_text = TEMPLATES["MIT"][0].replace(
        "THE AUTHORS OR COPYRIGHT HOLDERS", "EXAMPLE LTD"
    )
    filler = generate_prose(random.Random(2), 150_000)
    long_text = f"😀 All rights reserved. {filler} Released under the MIT licence"
    *unmatched_rows, edited_row, long_row = collect_sorted(
        scan_licenses(
            create_documents_df(
                spark, [*EDGE_CASE_TEXTS, "MIT is a school.", edited_text, long_text]
            )
        )
    )
    assert {(row.license, row.dice, len(row.matches)) for row in unmatched_rows} == {
        (None, None, 0)
    }
    assert edited_row.license == "MIT" and 0.9 < edited_row.dice < 1
    assert long_row.license == "MIT"
    matched_texts = [long_text[match.start : match.end] for match in long_row.matches]
    assert matched_texts == ["All rights reserved.", "Released under the MIT licence"]
