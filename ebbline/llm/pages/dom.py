"""Parse possibly malformed HTML into a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

ROOT, TEXT = "#root", "#text"

# Block elements end the current text node. All other tags are inline, except hyphenated ones (custom elements).
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset({"button", "input", "select", "textarea"})
# Elements whose content is never prose. An unclosed script or style consumes the rest of the page.
_OPAQUE_TAGS = "audio button canvas iframe noscript object script select style svg template textarea title video"
_OPAQUE_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in _OPAQUE_TAGS.split()
}
# Each start tag implicitly closes an open element in the first set, unless one in the second set is nested in between.
_ITEM = ({"li"}, {"ul", "ol", "menu"})
_TERM = ({"dd", "dt"}, {"dl"})
_CELL = ({"td", "th"}, {"tr", "table"})
_ROW = ({"tr"}, {"table"})
_IMPLIED_END_TAGS = {
    "li": _ITEM,
    "dd": _TERM,
    "dt": _TERM,
    "td": _CELL,
    "th": _CELL,
    "tr": _ROW,
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#0*+\d{8,}+;?")
_LEADING_ZEROS_PATTERN = re.compile(r"&#0+(?=\d)")


@dataclass
class Page:
    """DOM nodes in document order. The subtree of node ``i`` spans the index range ``[i, ends[i])``.

    Attributes:
        names: The element's class, id, role and similar attribute values.
        texts: The decoded, whitespace-normalised content of a text node. Empty for an element.
        link_chars: The number of characters of that text inside links.
        inline_tags: The number of inline elements that start in a text node.
        controls: The number of form controls directly inside an element.
    """

    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    inline_tags: list[int] = field(default_factory=list)
    controls: list[int] = field(default_factory=list)

    def __len__(self) -> int:
        return len(self.tags)

    def add(
        self,
        parent: int,
        tag: str,
        names: str = "",
        text: str = "",
        link_chars: int = 0,
        inline_tags: int = 0,
    ) -> int:
        """Append a node and return its index. The root is its own parent."""
        self.tags.append(tag)
        self.names.append(names)
        self.parents.append(parent)
        self.ends.append(len(self.tags))
        self.texts.append(text)
        self.link_chars.append(link_chars)
        self.inline_tags.append(inline_tags)
        self.controls.append(0)
        return len(self.tags) - 1


def parse(html: str) -> Page:
    """Parse a full page, skipping comments, scripts, styles and hidden content. Missing end tags are inferred."""
    builder = _PageBuilder()
    position = 0
    unclosed_tags = set()
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, attributes = markup.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
            continue
        builder.start(tag, attributes)
        if (
            tag in _OPAQUE_END_PATTERNS
            and tag not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if end_match := _OPAQUE_END_PATTERNS[tag].search(html, position):
                position = end_match.end()
            elif tag in ("script", "style"):
                position = len(html)
            else:
                unclosed_tags.add(tag)
    builder.text(html[position:])
    return builder.finish()


class _PageBuilder:
    def __init__(self) -> None:
        self._page = Page()
        self._open = [self._page.add(0, ROOT)]
        self._open_by_tag: dict[str, list[int]] = defaultdict(list, {ROOT: [0]})
        self._parts: list[str] = []
        self._link_chars = self._inline = 0
        self._in_link = False
        # State of the current hidden element: its tag, its block depth, and the count of open inline elements with that tag.
        self._hidden_tag = None
        self._hidden_depth = 0
        self._hidden_inline = 0

    def text(self, raw: str) -> None:
        if self._hidden_tag is None:
            # Sanitise numeric character references first: Python rejects decimal integers with thousands of digits.
            decoded = (
                unescape(
                    _LEADING_ZEROS_PATTERN.sub(
                        "&#", _OVERSIZED_CHARREF_PATTERN.sub("\ufffd", raw)
                    )
                )
                if "&" in raw
                else raw
            )
            self._parts.append(decoded)
            self._link_chars += len(decoded) if self._in_link else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_TAGS:
            self._page.controls[self._open[-1]] += 1
        if tag in BLOCK_TAGS or "-" in tag:
            self._end_implied(tag)
            self._open.append(
                self._page.add(
                    self._open[-1],
                    tag,
                    _extract_semantic_names(attributes) if attributes else "",
                )
            )
            self._open_by_tag[tag].append(self._open[-1])
        elif tag == "hr":
            self._end_implied(tag)
        elif tag == "br":
            self.text(" ")
        else:
            self._inline += 1
            self._hidden_inline += tag == self._hidden_tag
            self._in_link |= tag == "a" and "href" in attributes.lower()
        if attributes and self._hidden_tag is None and _is_hidden(tag, attributes):
            self._hidden_tag, self._hidden_depth, self._hidden_inline = (
                tag,
                len(self._open),
                1,
            )

    def end(self, tag: str) -> None:
        if self._open_by_tag.get(tag):
            self._flush()
            while self._pop() != tag:
                continue
        elif tag == "p" or tag in HEADING_TAGS:
            self._end_implied(tag)
        elif tag == "br":
            self.text(" ")
        elif tag == self._hidden_tag:
            self._hidden_inline -= 1
            self._hidden_tag = tag if self._hidden_inline else None
        if tag == "a":
            self._in_link = False

    def finish(self) -> Page:
        self._flush()
        while self._open:
            self._pop()
        return self._page

    def _end_implied(self, tag: str) -> None:
        self._flush()
        tags = self._page.tags
        innermost_tag = tags[self._open[-1]]
        if (
            innermost_tag == "p"
            or innermost_tag in HEADING_TAGS
            and (tag in HEADING_TAGS or tag == "p")
        ):
            self._pop()
        closable_tags, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open_by_tag[name] for name in closable_tags):
            nearest_tag = tags[
                max(
                    node
                    for name in (*closable_tags, *scope_tags)
                    for node in self._open_by_tag[name][-1:]
                )
            ]
            if nearest_tag in closable_tags:
                self.end(nearest_tag)

    def _pop(self) -> str:
        node = self._open.pop()
        tag = self._page.tags[node]
        self._page.ends[node] = len(self._page)
        self._open_by_tag[tag].pop()
        if len(self._open) < self._hidden_depth:
            self._hidden_tag, self._hidden_depth = None, 0
        if tag in ("li", "td", "nav"):
            self._in_link = False
        return tag

    def _flush(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self._page.add(
                self._open[-1],
                TEXT,
                "",
                text,
                min(self._link_chars, len(text)),
                self._inline,
            )
        self._parts, self._link_chars, self._inline = [], 0, 0


def _parse_attributes(raw: str) -> dict[str, str]:
    return {
        name.lower(): "".join(values)
        for name, *values in _ATTRIBUTE_PATTERN.findall(raw)
    }


def _extract_semantic_names(raw: str) -> str:
    attributes = _parse_attributes(raw)
    return " ".join(
        attributes[name]
        for name in ("class", "id", "role", "itemprop", "aria-label")
        if name in attributes
    )


def _is_hidden(tag: str, raw: str) -> bool:
    if (
        "hidden" not in raw
        and "none" not in raw
        or tag in _VOID_TAGS
        or tag in _OPAQUE_END_PATTERNS
        or tag in ("html", "body")
    ):
        return False
    attributes = _parse_attributes(raw)
    return (
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
