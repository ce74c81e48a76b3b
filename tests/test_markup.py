"""Tests for text extraction and recovery from malformed HTML. The malformed pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import render_forum_listing, render_forum_page, render_news_listing
from threadmill.feeds import FORUM, NEWS
from threadmill.functions.markup import WHITE_SPACE, Attribute, Each, Exists, Page, Text


def read(field, html):
    page = Page(html)
    return field.read(page, page.root)


def extract_texts(path, html):
    return [item["text"] for item in read(Each(path, {"text": Text(".")}), html)]


@pytest.mark.parametrize(
    ("markup", "shown"),
    [
        ("<p>one</p><p>two &amp; three</p>", "one\ntwo & three"),
        ("a<br>b<BR/>c</br>d", "a\nb\nc\nd"),
        ("a \t\r\n b<b> c</b> <i> d</i>", "a b c d"),
        ("a&nbsp;&nbsp; b", "a   b"),
        ("\u3000a\u3000b\u200b\u3000<p>&nbsp;</p>", "a\u3000b\u200b"),
        ("&amp;lt; &#x27;&#44032; &copy &unknown; &am", "&lt; '가 © &unknown; &am"),
        ("a<!-- <p>no</p> -->b<!-->c<?pi?>d", "abcd"),
        ("a<script>x('</main>')</script><STYLE>p>b{}</style >b", "ab"),
        (
            "a<span hidden>no</span><div style='color:red; DISPLAY : none'><p>no</div>b",
            "ab",
        ),
        ("a<span style='x-display:none'>b</span>", "ab"),
        ("1 < 2 <3 > 0", "1 < 2 <3 > 0"),
        ("a<img alt='x > y' src=z>b", "ab"),
        ("<div><span>a</div>b</font></span>c", "a\nbc"),
        ("a</p>b", "a\nb"),
        ("a</body></html><body>b", "ab"),
        ("<table><td>a<td>b<tr><td>c</table>d", "a\nb\nc\nd"),
        ("<img src=x>", ""),
        ('a<svg style="display:none"/>b', "ab"),
        (
            "a<svg><title>icon</title><desc>no</desc><path hidden /><text>b</text></svg>c",
            "abc",
        ),
        ("a<span hidden/>no</span><desc>b</desc>", "ab"),
    ],
)
def test_extracts_visible_text(markup, shown):
    assert read(Text(".//main"), f"<body><main>{markup}</main><p>outside") == shown


@pytest.mark.parametrize(
    "rest", ["<b", "<a href='x>y", "</ma", "<!-- c", "<script>x", "<p>"]
)
def test_extracts_text_from_truncated_page(rest):
    assert read(Text(".//main"), f"<main>kept{rest}") == "kept"


def test_text_is_null_for_missing_element_and_empty_for_empty_or_hidden_element():
    assert read(Text(".//p"), "<div></div>") is None
    assert read(Text(".//p"), "<p></p>") == ""
    assert read(Text(".//p"), "<div hidden><p>no</p></div><p>second</p>") == ""
    assert read(Exists(".//p"), "<p hidden>") is True


def test_class_predicate_matches_entire_attribute():
    page = '<div class="bodyCont wide">no</div><DIV CLASS=bodyCont>yes</DIV>'
    assert read(FORUM.post["content"], page) == "yes"


def test_omitted_end_tags_close_siblings_but_not_outer_lists():
    page = "<ul id=a><li>1<ul><li>x<li>y</ul><li><div><p>2<li>3</ul><dl><dt>t<dd>d<dd>e</dl>"
    assert extract_texts(".//ul[@id='a']/li", page) == ["1\nx\ny", "2", "3"]
    assert extract_texts(".//dl/dd", page) == ["d", "e"]
    assert extract_texts(".//div/a", "<div><a>1<a>2</div>") == ["1", "2"]
    assert extract_texts(".//div/h2", "<div><h1>1<h2>2</h3><p>3<h2>4</div>") == [
        "2",
        "4",
    ]


def test_unmatched_end_tag_does_not_close_elements_outside_table_cell_or_list():
    assert extract_texts(".//ol/li", "<ol><li>a<ul></li></ul>b</ol>") == ["a\nb"]
    assert (
        read(Text(".//div"), "<div><table><tr><td>a</div>b</table>c</div>d") == "ab\nc"
    )


def test_nested_matches_are_unique_and_in_document_order():
    page = "<div><div><b>1</b></div><b>2</b></div>"
    assert (
        extract_texts(".//div/b", page)
        == extract_texts(".//div//b", page)
        == ["1", "2"]
    )
    assert read(Text(".//div/b"), page) == "1"


def test_attributes_are_decoded_once_and_preserve_query_parameters():
    href = Attribute(".//a", "href")
    assert (
        read(href, '<a HREF=" /p?a&amp;lt;&copy=1&notes " href=x>')
        == " /p?a&lt;&copy=1&notes "
    )
    assert read(href, "<a href=/p/1>") == "/p/1"
    assert read(href, "<a href>") == ""
    assert read(href, "<a>") is None


def test_forum_title_attribute_defaults_to_empty():
    assert read(FORUM.post["title"], '<div class="writerProfile"><dl><dt>text') == ""
    assert read(FORUM.post["title"], render_forum_page(title=None)) is None


def test_forum_links_include_row_class_with_or_without_tbody():
    listing = render_forum_listing(("/0", "best"), "", ("/2", ""))
    malformed_listing = listing.replace("<tbody>", "").replace("</td></tr>", "")
    expected = [("/0", "best"), ("", None), ("/2", "")]
    for page in (listing, malformed_listing):
        assert [tuple(link.values()) for link in read(FORUM.links, page)] == expected


def test_news_links_match_only_direct_children_within_section():
    page = render_news_listing("/1").replace(
        "</a>", "</a><a>none</a><div><a href='/deep'></a></div>"
    )
    page += '<div class="sa_text"><a href="/outside"></a></div>'
    assert read(NEWS.links, page) == [{"href": "/1"}]


def test_unmatched_end_tags_inside_block_parse_in_linear_time():
    start_time = time.process_time()
    assert read(Text(".//div"), f"<b><div>{'<i>' * 30_000}{'</b>' * 30_000}x") == "x"
    assert time.process_time() - start_time < 5


def test_parses_deep_nesting_and_oversized_character_references():
    assert read(Text(".//p"), "<p>" + "<b>x</i>" * 100_000) == "x" * 100_000
    assert read(Text(".//p"), f"<p>&#{'9' * 5000};").startswith("\ufffd")


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&\"'= \0#;", "<!--", "-->", "&#x", "<script>", "<title>", "가"]
        )
        | st.builds(
            "<{}{}>".format,
            st.sampled_from(["", "/"]),
            st.sampled_from(
                "a b p li dd h1 td tr tbody table head body br template".split()
            ),
        )
    ).map("".join)
)
def test_arbitrary_markup_never_raises(markup):
    assert isinstance(read(Text("."), markup), str)


@settings(deadline=None)
@given(st.text(st.characters(exclude_characters=WHITE_SPACE + "\0", codec="utf-8")))
def test_escaped_text_round_trips(text):
    page = render_forum_page(title=text, content=text, comments=[(text, text, text)])
    assert read(FORUM.post["title"], page) == read(FORUM.post["content"], page) == text
    assert set(read(FORUM.comments, page)[0].values()) == {text}
