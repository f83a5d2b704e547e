"""Parse an HTML page into an element tree using the standard library's tokenizer.

Implements only the browser tree-construction rules that determine where an element's text ends.
"""

import re
from collections import defaultdict
from collections.abc import Collection
from html import unescape
from html.entities import html5
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, TreeBuilder

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noembed noframes".split()
)
_HIDDEN_TAGS = frozenset("script style template".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SCOPE_TAGS = frozenset("table caption td th template".split())
_BLOCK_TAGS = (
    _SCOPE_TAGS
    | _HEADING_TAGS
    | frozenset(
        "address article aside blockquote center dd details div dl dt fieldset figure footer form "
        "header li main nav ol p pre section tbody tfoot thead tr ul".split()
    )
)
_TABLE_PART_TAGS = frozenset("caption tbody tfoot thead tr td th".split())

# Start tags that implicitly close an open element: tag -> (tags to close, scope boundaries).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, _BLOCK_TAGS),
    "li": ({"li"}, _BLOCK_TAGS - {"address", "div", "p"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Scope boundaries for each end tag. Unlisted tags are bounded by any block element.
_END_TAG_SCOPES = (
    dict.fromkeys(_BLOCK_TAGS, _SCOPE_TAGS)
    | dict.fromkeys(_TABLE_PART_TAGS | {"table"}, {"table", "template"})
    | {
        "li": _SCOPE_TAGS | {"ul", "ol"},
        "form": _BLOCK_TAGS - {"p", "li", "dd", "dt"},
        "template": (),
    }
)

# Elements that introduce line breaks in the visible text.
_LINE_BREAKS = _HEADING_TAGS | frozenset(
    "br p div ul ol li table tr blockquote".split()
)

_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_ENTITY = re.compile(r"&(#?[A-Za-z0-9]+[;=]?)")


class _HTMLTreeParser(HTMLParser):
    """HTML parser that builds an element tree and infers omitted end tags."""

    CDATA_CONTENT_ELEMENTS = RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self) -> None:
        super().__init__()
        self._builder = TreeBuilder()
        self._open: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)

    def read(self, html: str) -> Element:
        self._builder.start("page", {})
        # Escape ampersands so the tokenizer doesn't decode entities, which would corrupt URLs.
        self.feed(html.replace("&", "&amp;"))
        # Any remaining input is truncated. As in a browser, a truncated tag produces no text.
        if self.cdata_elem or self.rawdata == "<":
            self.handle_data(self.rawdata)
        self._close_from(0)
        return self._builder.end("page")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _TABLE_PART_TAGS and not self._depths["table"]:
            return
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS and self._depths["p"]:
            self._close({"p"}, _SCOPE_TAGS)
        attributes = {
            name: _ENTITY.sub(_decode_attribute_entity, value or "")
            for name, value in reversed(attrs)
        }
        self._builder.start(tag, attributes)
        if tag in _VOID_TAGS:
            self._builder.end(tag)
            return
        if tag in _RAW_TEXT_TAGS and not self._in_drawing():
            self.set_cdata_mode(tag)
        self._depths[tag].append(len(self._open))
        self._open.append(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if self._in_drawing() and self._open[-1] == tag:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self._open and self._open[-1] == tag:
            self._close_from(len(self._open) - 1)
        elif tag in ("p", "br") and not self._depths[tag]:
            self.handle_starttag("br", [])
        else:
            self._close(
                _HEADING_TAGS if tag in _HEADING_TAGS else {tag},
                _END_TAG_SCOPES.get(tag, _BLOCK_TAGS),
            )

    def handle_data(self, data: str) -> None:
        raw_text = data.replace("&amp;", "&") if self.cdata_elem else data
        self._builder.data(unescape(raw_text).replace("\n", " "))

    def parse_comment(self, i: int, report: bool = True) -> int:
        return _COMMENT.match(self.rawdata, i).end()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i)

    def _in_drawing(self) -> bool:
        return bool(self._depths["svg"] or self._depths["math"])

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            (depths[-1] for depths in map(self._depths.get, tags) if depths), default=-1
        )

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        if (depth := self._innermost(tags)) >= 0 and depth >= self._innermost(
            boundary_tags
        ):
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self._open.pop()
            self._depths[tag].pop()
            element = self._builder.end(tag)
            if tag in _HIDDEN_TAGS:
                element.clear()


def parse(html: str) -> Element:
    """Parse HTML into an element tree, stripping comments, scripts, styles and templates."""
    return _HTMLTreeParser().read(html)


def get_inline_text(element: Element) -> str:
    """Return the element's text on a single line with whitespace collapsed."""
    return " ".join("".join(element.itertext()).split())


def get_visible_text(element: Element) -> str:
    """Return the rendered text: one line per block, whitespace collapsed, no blank lines."""
    parts, stack = [], [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
            continue
        separator = "\n" if node.tag in _LINE_BREAKS else ""
        parts += separator, node.text or ""
        stack.append(separator)
        for child in reversed(node):
            stack += child.tail or "", child
    lines = (" ".join(line.split()) for line in "".join(parts).split("\n"))
    return "\n".join(filter(None, lines))


def resolve_link(anchor: Element, page_url: str) -> str | None:
    """Resolve the anchor's href against ``page_url``. An unresolvable href is returned as is."""
    href = anchor.get("href")
    if href is None:
        return None
    try:
        return urljoin(page_url, href.strip(" \t\n\f\r"))
    except ValueError:
        return href


def _decode_attribute_entity(entity: re.Match[str]) -> str:
    """Decode an attribute entity. Names must match in full, so ``?a=1&copy=2`` is preserved."""
    is_entity = entity[1].startswith("#") or entity[1] in html5
    return unescape(entity[0]) if is_entity else entity[0]
