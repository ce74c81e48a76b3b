"""Test line-level cleaning and the document rejection threshold."""

import random

from tests.llm.support import (
    collect_sorted,
    create_documents_df,
    generate_prose,
    write_table,
)
from tests.support import read_table
from threadmill.llm import sql
from threadmill.llm.quality_rules import clean_lines

BODY = generate_prose(random.Random(0), 120)
# Synthetic web boilerplate lines, each paired with the rule it violates.
FAULTY_LINES = [
    ("Home | News | Contact us.", "navigation"),
    ("Shop › Cars › Tyres", "navigation"),
    ("This site USES COOKIES.", "boilerplate"),
    ("click here for more", "punctuation"),
    ("BUY!! NOW!! CHEAP!!", "punctuation"),
    ("win$$$ big### today.", "punctuation"),
]


def test_removes_invalid_lines_and_preserves_valid_lines(spark):
    valid_lines = [
        "",
        ' "Is it so?" \r',
        "Wow!",
        "It ends. And trails off",
        "好。",
        "a > b holds.",
    ]
    valid_lines.append(
        " ".join(f"w{i}" for i in range(30)) + " mentions a privacy policy."
    )
    text = "\n".join([*(line for line, _ in FAULTY_LINES), BODY, *valid_lines])
    (row,) = clean_lines(create_documents_df(spark, [text])).collect()
    assert row.removed_lines == FAULTY_LINES
    assert row.clean_text == "\n".join([BODY, *valid_lines])
    assert row.kept


def test_rejects_document_only_when_removed_chars_exceed_limit(spark):
    body = " ".join(f"w{i:03}." for i in range(60))
    actual = collect_sorted(
        clean_lines(
            create_documents_df(spark, [f"{body}\n{'x' * n}" for n in (200, 201)])
        )
    )
    assert [(r.lost_chars, r.base_failed, r.kept) for r in actual] == [
        (200, False, True),
        (201, False, False),
    ]
