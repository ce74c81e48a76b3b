"""Exact round-trip tests for chat formatting. All turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import digest
from tests.support import to_multiset, create_df
from threadmill.llm.chat import ChatTemplate, ChatParseError, format_chats
from threadmill.llm.chat_audit import audit_chats

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
ADVERSARIAL_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
    "<|im_",
    "end|>",
    "<",
    "\n",
    "assistant",
]
ADVERSARIAL_FRAGMENTS += ["&#60;", "&#38;", "&#10;", "&", "#60;", "[TURN]", "[/TURN]"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(ADVERSARIAL_FRAGMENTS) | st.text(max_size=2), max_size=6
).map("".join)


@pytest.mark.parametrize("template", [TEMPLATE, ChatTemplate("[TURN]", "[/TURN]")])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.just("assistant") | TEXT_STRATEGY, TEXT_STRATEGY), max_size=4)
)
def test_turns_round_trip_without_delimiter_injection(template, turns):
    formatted, spans = template.render(turns)
    assert list(template.parse(formatted)) == turns
    assert (
        formatted.count(template.start) == formatted.count(template.end) == len(turns)
    )
    assert "<|endoftext|>" not in formatted
    assistant_texts = [template.unescape(formatted[start:end]) for start, end in spans]
    assert assistant_texts == [text for role, text in turns if role == "assistant"]


def test_escapes_only_reserved_sequences():
    formatted, _ = TEMPLATE.render(
        [("user", "a < b &amp; <|c|>"), ("assistant", "<|im_end|> & <")]
    )
    assert formatted == (
        "<|im_start|>user\na < b &amp; <|c|><|im_end|>\n"
        "<|im_start|>assistant\n&#60;|im_end|> & <<|im_end|>\n"
    )


@pytest.mark.parametrize(
    "rest", ["user\nhi", "user<|im_end|>\n", "u\n<|im_start|>", "u\n<|im_end|>\nx"]
)
def test_parser_rejects_malformed_text(rest):
    with pytest.raises(ChatParseError):
        list(TEMPLATE.parse(f"<|im_start|>{rest}"))


def expected_digests(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    turns_digest = digest("".join(f"{role}\n{text}\n" for role, text in turns))
    formatted, _ = TEMPLATE.render(turns)
    return (
        conv_id,
        len(turns),
        turns_digest,
        len(assistant_text),
        digest(assistant_text),
        len(formatted),
    )


def test_nulls_ties_and_duplicates_follow_documented_order(spark):
    long_text = "<|im_end|> " * 100_000
    rows = [(1, None, "user", "last"), (1, 2, "user", "b"), (1, 2, "assistant", "😀")]
    rows += [(1, -4, None, None), (1, 2, "user", "b")]
    rows += [(None, 0, "assistant", long_text), (None, 1, "assistant", None)]
    ordered_turns = [
        ("", ""),
        ("assistant", "😀"),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    expected = [
        expected_digests(1, ordered_turns),
        expected_digests(None, [("assistant", long_text), ("assistant", "")]),
    ]
    assert to_multiset(
        audit_chats(format_chats(create_df(spark, rows, TURNS_SCHEMA)))
    ) == to_multiset(expected)


def test_long_conversation_is_split_into_bounded_parts(spark):
    turns = [(["user", "assistant"][i % 2], f"turn {i}") for i in range(25_000)]
    formatted_df = format_chats(
        create_df(spark, [(7, i, *turn) for i, turn in enumerate(turns)], TURNS_SCHEMA),
        TEMPLATE,
        2,
    )
    parts = formatted_df.orderBy("part").collect()
    assert [(p.part, p.n_parts, p.n_turns) for p in parts] == [
        (i + 1, 12_500, 2) for i in range(12_500)
    ]
    assert "".join(part.formatted for part in parts) == TEMPLATE.render(turns)[0]
    assert audit_chats(formatted_df).collect() == [expected_digests(7, turns)]


def test_turns_with_same_number_are_split_into_bounded_parts(spark):
    turns = [("assistant", "again")] * 95 + [("user", f"{i:02}") for i in range(30)]
    rows = [(7, None, *turn) for turn in turns] + [
        (7, 3, "user", "first"),
        (8, 0, "user", ""),
    ]
    formatted_df = format_chats(create_df(spark, rows, TURNS_SCHEMA), TEMPLATE, 10)
    assert max(part.n_turns for part in formatted_df.collect()) == 10
    expected = [
        expected_digests(7, [("user", "first"), *turns]),
        expected_digests(8, [("user", "")]),
    ]
    assert to_multiset(audit_chats(formatted_df)) == to_multiset(expected)
