"""Field definitions that extract values from a page using `ElementTree` paths.

A class predicate such as `[@class='a']` compares the whole attribute. A field is null if its path
matches nothing; an element with no visible text yields an empty string.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from xml.etree.ElementTree import Element

from threadmill.functions.dom import LINE_BREAKING_TAGS, TagCache, parse

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_HTML_SPACE_PATTERN = re.compile(r"[ \t\n\f\r]+")
_LINE_BREAK_MARKER = "\0"


def _iter_visible_text(element: Element) -> Iterator[str]:
    """Yield visible text in document order, with a line break marker at each block boundary."""
    stack: list[Element | str] = [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            yield node
        elif node.get("hidden") is None:
            separator = _LINE_BREAK_MARKER if node.tag in LINE_BREAKING_TAGS else ""
            yield separator + (node.text or "")
            stack.append(separator)
            for child in reversed(node):
                stack += (child.tail or "", child)


def _normalize_line(line: str) -> str:
    if "  " in line or not line.isprintable():
        line = _HTML_SPACE_PATTERN.sub(" ", line).replace("\xa0", " ")
    return line.strip(WHITE_SPACE)


class Page:
    """A parsed HTML page."""

    def __init__(self, html: str, tag_cache: TagCache | None = None) -> None:
        self.root = parse(html, TagCache() if tag_cache is None else tag_cache)
        self._positions = {
            element: position for position, element in enumerate(self.root.iter())
        }
        self._hidden: set[Element] = set()
        for element in self._positions:
            if element.get("hidden") is not None and element not in self._hidden:
                self._hidden.update(element.iter())

    def matches(self, within: Element, path: str) -> list[Element]:
        """Return the distinct elements matching `path`, in document order."""
        elements = [within] if path == "." else within.findall(path)
        return (
            sorted(set(elements), key=self._positions.get)
            if len(elements) > 1
            else elements
        )

    def visible_text(self, element: Element) -> str:
        """Return an element's visible text as trimmed, non-empty lines joined by newlines."""
        if element in self._hidden:
            return ""
        if len(element) == 0:
            return _normalize_line(element.text or "")
        lines = "".join(_iter_visible_text(element)).split(_LINE_BREAK_MARKER)
        return "\n".join(filter(None, map(_normalize_line, lines)))

    @cached_property
    def parents(self) -> dict[Element, Element]:
        return {child: parent for parent in self.root.iter() for child in parent}


@dataclass(frozen=True)
class Field:
    """A value extracted at `path` from the column named by `view`, falling back to `html` if it is null."""

    path: str
    view: str = field(default="html", kw_only=True)

    @property
    def sql_type(self) -> str:
        return "string"

    def read(self, page: Page, within: Element) -> object:
        raise NotImplementedError


@dataclass(frozen=True)
class Text(Field):
    """Extracts the visible text of the first match."""

    def read(self, page: Page, within: Element) -> str | None:
        matches = page.matches(within, self.path)
        return page.visible_text(matches[0]) if matches else None


@dataclass(frozen=True)
class Attribute(Field):
    """Extracts an attribute from the first match, or from its ancestor `levels_up` levels above.

    Returns `default` if the element exists but lacks the attribute.
    """

    name: str
    default: str | None = None
    levels_up: int = 0

    def read(self, page: Page, within: Element) -> str | None:
        matches = page.matches(within, self.path)
        if not matches:
            return None
        element = matches[0]
        for _ in range(self.levels_up):
            element = page.parents.get(element, page.root)
        return element.get(self.name, self.default)


@dataclass(frozen=True)
class Exists(Field):
    """Checks whether any element matches the path."""

    @property
    def sql_type(self) -> str:
        return "boolean"

    def read(self, page: Page, within: Element) -> bool:
        return within.find(self.path) is not None


@dataclass(frozen=True)
class Each(Field):
    """Extracts one record per match, resolving the paths in `fields` relative to that match."""

    fields: Mapping[str, Field]

    @property
    def sql_type(self) -> str:
        fields_ddl = ", ".join(
            f"`{name}`: {subfield.sql_type}" for name, subfield in self.fields.items()
        )
        return f"array<struct<{fields_ddl}>>"

    def read(self, page: Page, within: Element) -> list[dict[str, object]]:
        return [
            {
                name: subfield.read(page, element)
                for name, subfield in self.fields.items()
            }
            for element in page.matches(within, self.path)
        ]
