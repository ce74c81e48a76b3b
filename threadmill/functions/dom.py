"""Parse a captured HTML page into an `ElementTree`, with browser-style recovery from malformed markup.

Handles missing and unmatched end tags, implied table elements, upper-case names, unquoted attributes,
markup inside scripts, inline SVG, and truncated pages. Misplaced elements are not reparented, and
misnested formatting elements are not reopened.

Tags are tokenized with a regex rather than `html.parser`, whose error recovery differs between Python
releases. Fingerprints are computed from page text, so it must stay stable across upgrades.
"""

import re
from collections.abc import Set
from html import unescape
from html.entities import html5
from typing import NamedTuple
from xml.etree.ElementTree import Element, TreeBuilder


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
_VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_UNRENDERED_TAGS = ("script", "style", "iframe", "noscript")
_PLAIN_TEXT_TAGS = ("title", "textarea")
_FOREIGN_TAGS = _tag_set("svg math")
_FOREIGN_UNRENDERED_TAGS = _tag_set("title desc metadata")
_DOCUMENT_TAGS = _tag_set("html head body")
_HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
_TABLE_SECTION_TAGS = _tag_set("thead tbody tfoot")
_TABLE_CELL_TAGS = _tag_set("td th")
_TABLE_PART_TAGS = (
    _TABLE_SECTION_TAGS | _TABLE_CELL_TAGS | _tag_set("tr caption colgroup")
)
_BLOCK_TAGS = _HEADING_TAGS | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul"
)
LINE_BREAKING_TAGS = _BLOCK_TAGS | _TABLE_PART_TAGS | {"br"}
_SCOPE_TAGS = _TABLE_CELL_TAGS | _tag_set("table caption")
_ITEM_SCOPE_TAGS = LINE_BREAKING_TAGS - _tag_set("address div p")
_SIBLING_ITEM_TAGS = {
    "li": _tag_set("li"),
    "dt": _tag_set("dt dd"),
    "dd": _tag_set("dt dd"),
}

_REGEX_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE
_TAG_BODY_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?)?+[^>=]*+)*+"""
_RAW_TEXT_ELEMENT_PATTERN = "|".join(
    rf"{name}(?=[\s/>]).*?(?:</{name}(?=[\s/>])[^>]*>?|\Z)"
    for name in _UNRENDERED_TAGS + _PLAIN_TEXT_TAGS
)
_MARKUP_PATTERN = re.compile(
    rf"<(/[^>]*+>?|{_RAW_TEXT_ELEMENT_PATTERN}|[a-z]{_TAG_BODY_PATTERN}>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?)",
    _REGEX_FLAGS,
)
_TAG_PATTERN = re.compile(
    rf"(/?)([a-z][^\s/>]*+)({_TAG_BODY_PATTERN})>(.*?)(?:</\2[^>]*>?)?\Z", _REGEX_FLAGS
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _REGEX_FLAGS
)
_ENTITY_PATTERN = re.compile(r"&(#x?[0-9a-f]{1,32};?|[a-z0-9]+[;=]?)", _REGEX_FLAGS)
_DISPLAY_NONE_PATTERN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", _REGEX_FLAGS)


def _decode_text(text: str) -> str:
    return _ENTITY_PATTERN.sub(lambda entity: unescape(entity[0]), text)


def _decode_attribute(value: str) -> str:
    """Decode HTML entities, leaving query parameters such as `&copy=1` intact."""

    def decode_entity(entity: re.Match) -> str:
        return (
            unescape(entity[0])
            if entity[1][0] == "#" or entity[1] in html5
            else entity[0]
        )

    return _ENTITY_PATTERN.sub(
        decode_entity, value.replace("\r\n", "\n").replace("\r", "\n")
    )


class Tag(NamedTuple):
    """A start tag, or an end tag if `attributes` is None.

    `ends` names the open elements the tag may implicitly close, or is None if the recovery rules
    always apply. `text` is the full content of an element that has no children. `if_foreign`
    overrides `attributes` and `text` inside SVG or MathML, and is set only when they differ.
    """

    name: str = ""
    attributes: dict[str, str] | None = None
    ends: Set[str] | None = None
    text: str | None = None
    if_foreign: tuple[dict[str, str], str | None] | None = None


def _parse_tag(raw_tag: str) -> Tag:
    match = _TAG_PATTERN.match(raw_tag)
    if match is None or (name := match[2].lower()) in _UNRENDERED_TAGS:
        return Tag()
    if match[1] and name != "br":
        return Tag() if name in ("body", "html") else Tag(name)
    attributes: dict[str, str] = {}
    for key, *values in _ATTRIBUTE_PATTERN.findall(match[3]):
        attributes.setdefault(key.lower(), _decode_attribute("".join(values)))
    if name == "template" or _DISPLAY_NONE_PATTERN.search(attributes.get("style", "")):
        attributes.setdefault("hidden", "")
    if name in _BLOCK_TAGS:
        ends = _SIBLING_ITEM_TAGS.get(
            name, _HEADING_TAGS if name in _HEADING_TAGS else set()
        ) | {"p"}
    else:
        ends = None if name in _TABLE_PART_TAGS | _DOCUMENT_TAGS else {name} & {"a"}
    text = (
        _decode_text(match[4])
        if name in _VOID_TAGS or name in _PLAIN_TEXT_TAGS
        else None
    )
    foreign_override = (
        attributes | {"hidden": ""} if name in _FOREIGN_UNRENDERED_TAGS else attributes,
        "" if match[3].endswith("/") else text,
    )
    needs_override = foreign_override != (attributes, text)
    return Tag(
        name, attributes, ends, text, foreign_override if needs_override else None
    )


class TagCache(dict):
    """Per-task cache of short parsed tags, which repeat heavily across a site's pages.

    Tags containing a title or link rarely repeat, so the cache is cleared at roughly 1-2 MB.
    """

    def __missing__(self, raw_tag: str) -> Tag:
        tag = _parse_tag(raw_tag)
        if len(self) >= 2_000:
            self.clear()
        if len(raw_tag) <= 200:
            self[raw_tag] = tag
        return tag


class _OpenElementStack:
    """The parser's stack of open elements, with the error recovery rules that close them."""

    def __init__(self) -> None:
        self.builder = TreeBuilder()
        self.names: list[str] = []
        # Map each open tag name to its innermost depth to avoid a stack scan per tag on deep pages.
        self.is_open: dict[str, int] = {}
        self._outer_depths: list[int | None] = []
        self.push("#document", {})

    def push(self, name: str, attributes: dict[str, str]) -> None:
        self.builder.start(name, attributes)
        self._outer_depths.append(self.is_open.get(name))
        self.is_open[name] = len(self.names)
        self.names.append(name)

    def pop(self) -> Element:
        name = self.names.pop()
        outer_depth = self._outer_depths.pop()
        if outer_depth is None:
            del self.is_open[name]
        else:
            self.is_open[name] = outer_depth
        return self.builder.end(name)

    def _innermost(self, names: Set[str]) -> int:
        return max(map(self.is_open.get, self.is_open.keys() & names), default=0)

    def _close(self, target_tags: Set[str], scope_tags: Set[str]) -> bool:
        """Close the innermost of `target_tags`, unless one of `scope_tags` is open inside it."""
        depth = self._innermost(target_tags)
        if not depth or (
            depth < len(self.names) - 1 and self._innermost(scope_tags) > depth
        ):
            return False
        while len(self.names) > depth:
            self.pop()
        return True

    def before_start(self, name: str) -> bool:
        """Close and open the elements a start tag implies. Return False if the tag should be ignored."""
        if name in _DOCUMENT_TAGS:
            self._close({"head"}, _SCOPE_TAGS)
            return name not in self.is_open and "body" not in self.is_open
        if name in _TABLE_PART_TAGS:
            return self._reach_table_parent(name)
        if name == "a":
            self._close({"a"}, LINE_BREAKING_TAGS)
            return True
        self._close(_SIBLING_ITEM_TAGS.get(name, set()), _ITEM_SCOPE_TAGS)
        self._close({"p"}, _SCOPE_TAGS)
        if name in _HEADING_TAGS and self.names[-1] in _HEADING_TAGS:
            self.pop()
        return True

    def _reach_table_parent(self, name: str) -> bool:
        if "table" not in self.is_open:
            return False
        needs_row = name in _TABLE_CELL_TAGS
        needs_section = name in _TABLE_CELL_TAGS or name == "tr"
        parents = {
            "table",
            *(_TABLE_SECTION_TAGS if needs_section else ()),
            *(["tr"] if needs_row else ()),
        }
        while self.names[-1] not in parents:
            self.pop()
        if needs_section and self.names[-1] == "table":
            self.push("tbody", {})
        if needs_row and self.names[-1] != "tr":
            self.push("tr", {})
        return True

    def end_out_of_turn(self, name: str) -> None:
        """Handle an end tag that does not match the innermost open element."""
        if name == "table" or name in _TABLE_PART_TAGS:
            self._close({name}, {"table"})
        elif name == "li":
            self._close({name}, _SCOPE_TAGS | {"ol", "ul"})
        elif name not in _BLOCK_TAGS:
            self._close({name}, set() if name == "template" else LINE_BREAKING_TAGS)
        elif (
            not self._close(
                _HEADING_TAGS if name in _HEADING_TAGS else {name}, _SCOPE_TAGS
            )
            and name == "p"
        ):
            self.push("p", {})
            self.pop()


def parse(html: str, tag_cache: TagCache) -> Element:
    """Parse HTML into an element tree, dropping scripts and styles. Malformed input never raises.

    Elements styled with `display: none` get a `hidden` attribute.
    """
    stack = _OpenElementStack()
    names = stack.names
    open_names = stack.is_open.keys()
    add_text = stack.builder.data
    tokens = iter(_MARKUP_PATTERN.split(html.replace("\0", "")))
    add_text(_decode_text(next(tokens)))
    for raw_tag, following_text in zip(tokens, tokens, strict=True):
        name, attributes, ends, text, foreign_override = tag_cache[raw_tag]
        if foreign_override and (
            name in _FOREIGN_TAGS or not open_names.isdisjoint(_FOREIGN_TAGS)
        ):
            attributes, text = foreign_override
        if attributes is None:
            if name == names[-1]:
                stack.pop()
            elif name:
                stack.end_out_of_turn(name)
        elif (ends is not None and open_names.isdisjoint(ends)) or stack.before_start(
            name
        ):
            stack.push(name, attributes)
            if text is not None:
                stack.pop().text = text
        if following_text:
            add_text(
                _decode_text(following_text)
                if "&" in following_text
                else following_text
            )
    while names:
        stack.pop()
    return stack.builder.close()
