"""A simple reference page parser built on `html.parser` that shares no code with the library.

It handles only the kinds of malformed HTML found in the test tables.
"""

import re
from functools import cache
from html.parser import HTMLParser

REQUIRED_FIELDS = ("title", "datetime", "content")

_VOID_TAGS = {"br", "img", "meta"}
_BLOCK_TAGS = {"article", "dd", "div", "dl", "dt", "h1", "h2", "li", "p", "table", "ul"}
# A start tag closes an open element in the first set, unless one in the second lies in between.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def _ends_path(self, selectors, root):
        """Return whether this node and its ancestors below `root` match the selector path."""
        if not selectors:
            return True
        if self is root:
            return False
        if selectors[-1] is Ellipsis:
            return self._ends_path(selectors[:-1], root) or self.parent._ends_path(
                selectors, root
            )
        tag, prefix, value = re.fullmatch(r"(\w+)([.#]?)(.*)", selectors[-1]).groups()
        matches = (
            not prefix
            or self.attributes.get("class" if prefix == "." else "id") == value
        )
        return (
            self.tag == tag and matches and self.parent._ends_path(selectors[:-1], root)
        )

    def all(self, *selectors):
        """Find descendants by selectors like `div.class` or `table#id`; `...` skips any depth."""
        return [node for node in self.descendants() if node._ends_path(selectors, self)]

    def _shown(self):
        style = (self.attributes.get("style") or "").replace(" ", "")
        is_hidden = "hidden" in self.attributes or "display:none" in style
        if is_hidden or self.tag in ("script", "style"):
            return ""
        inner_text = "".join(
            (
                child._shown()
                if isinstance(child, Node)
                else re.sub(r"[\t\n\f\r]", " ", child)
            )
            for child in self.children
        )
        return (
            f"\n{inner_text}\n"
            if self.tag in _BLOCK_TAGS or self.tag == "br"
            else inner_text
        )

    def text(self, *selectors):
        for node in self.all(*selectors):
            lines = re.sub(" +", " ", node._shown()).replace("\xa0", " ").split("\n")
            return "\n".join(line.strip() for line in lines if line.strip())
        return None


class _TreeParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("root", {}, None)

    def _end(self, tags, boundary_tags=()):
        node = self.current
        while node.parent and node.tag not in tags and node.tag not in boundary_tags:
            node = node.parent
        if node.tag in tags:
            self.current = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end(*_IMPLICIT_CLOSE_RULES[tag])
        if tag in _BLOCK_TAGS:
            self._end({"p"})
        self.current.children.append(Node(tag, dict(attrs), self.current))
        if tag not in _VOID_TAGS:
            self.current = self.current.children[-1]

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end({tag})

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html):
    parser = _TreeParser()
    parser.feed(html or "")
    parser.close()
    return parser.root


def strip_newlines(text):
    return text and text.replace("\n", "")


@cache
def links(feed, html):
    """Return the (href, row class) of each post link."""
    if feed == "forum":
        anchors = parse(html).all(
            "table#boardlist", "tbody", "tr", "td.pl14", "a.bsubject"
        )
    else:
        section = ("div.section_latest", "div", "div", "div", "ul", "li")
        anchors = parse(html).all(*section, ..., "div.sa_text", "a")
    return [
        (
            a.attributes["href"],
            a.parent.parent.attributes.get("class") if feed == "forum" else None,
        )
        for a in anchors
        if "href" in a.attributes
    ]


def _parse_forum_thread(page):
    heading = page.all("div.writerProfile", "dl", "dt")
    byline = page.text("div.writerProfile", ..., "span.countGroup")
    return {
        "title": heading[0].attributes.get("title", "") if heading else None,
        "byline": byline,
        "datetime": byline and byline.rpartition("|")[2].strip(),
        "body": page.text("div.bodyCont"),
        "is_open": True,
        "items": [
            (item.text("span.name"), item.text("span.date"), item.text("dl", "dd"))
            for item in page.all("div.commenticontype", "div", "ul.basiclist", "li")
        ],
    }


def _parse_news_thread(page, comment_view):
    is_open = bool(
        page.all("div.media_end_head_info_variety_cmtcount _COMMENT_HIDE", "a")
    )
    return {
        "title": page.text("div.media_end_head_title", "h2", "span"),
        "datetime": page.text("div.media_end_head_info_datestamp_bunch", "span"),
        "body": page.text("div.newsct_article _article_body"),
        "is_open": is_open,
        "items": [
            tuple(
                item.text(f"span.u_cbox_{field}")
                for field in ("nick", "date", "contents")
            )
            for item in comment_view.all("div.u_cbox_comment_box u_cbox_type_profile")
            if is_open
        ],
    }


@cache
def thread(feed, html, comments_html):
    """Return a post page's fields, with `missing` naming the first absent required field."""
    page = parse(html)
    if feed == "forum":
        fields = _parse_forum_thread(page)
    else:
        fields = _parse_news_thread(
            page, page if comments_html is None else parse(comments_html)
        )
    fields["content"] = strip_newlines(fields["body"])
    fields["missing"] = next((f for f in REQUIRED_FIELDS if fields[f] is None), None)
    return fields
