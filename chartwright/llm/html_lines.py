"""Split an HTML page into text lines using the standard library's event-based parser.

A *line* is the text between two block boundaries or line breaks. Each line records its tag count
and containing block. No DOM tree is built, and malformed markup is tolerated.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags used for text structure rather than page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary table tbody td tfoot "
    "th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div fieldset footer form header main menu nav "
    "section".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea "
    "title video".split()
)
# Maps a start tag to the open blocks it implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Eight digits already exceed the Unicode range, and int() raises on thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Block:
    """A block element spanning the page's lines from ``first`` to ``end`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: "Block | None"
    first: int
    end: int = 0


@dataclass
class Line:
    """A line of visible text.

    ``inline`` holds the attributes of the block's child element that wraps the entire line, if any.
    """

    text: str
    link_chars: int
    n_tags: int
    block: Block
    inline: dict[str, str] | None


class _Element(NamedTuple):
    """An open element. ``inline`` is the ``Line.inline`` value for its lines, or None for a block."""

    tag: str
    hides: bool = False
    inline: dict[str, str] | None = None


def read_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and its blocks in pre-order, starting with the page root."""
    reader = _LineReader()
    reader.feed(_LONG_CHAR_REFERENCE.sub(r"&#\1", html))
    reader.close()
    return reader.lines, reader.blocks


class _LineReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._block = Block("body", {}, None, 0)
        self.lines, self.blocks = [], [self._block]
        self._open = [_Element("body")]
        self._n_open = Counter()
        self._n_hiding = 0
        self._parts = []
        self._link_chars = 0
        self._n_tags = 0
        self._inline = None
        # Index of the line where the currently open link started.
        self._link_line: int | None = None

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_line()
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        if tag == "a":
            self._abandon_link()
            self._link_line = len(self.lines) if _is_link(attributes) else None
        parent_inline_attrs = self._open[-1].inline
        inline_attrs = (
            attributes if parent_inline_attrs is None else parent_inline_attrs
        )
        if tag in _BLOCK_TAGS:
            inline_attrs = None
            while self._block.tag == "p" or self._block.tag in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_through(self._block.tag)
            self._block = Block(tag, attributes, self._block, len(self.lines))
            self.blocks.append(self._block)
        hides_content = tag in _SKIPPED_TAGS or _is_hidden(attributes)
        self._open.append(_Element(tag, hides_content, inline_attrs))
        self._n_open[tag] += 1
        self._n_hiding += hides_content

    def handle_endtag(self, tag):
        self._n_tags += 1
        if tag == "a":
            self._link_line = None
        if self._n_open[tag]:
            self._close_through(tag)
        elif tag in ("br", "p"):
            self._end_line()

    def handle_data(self, data):
        if self._n_hiding or (data.isspace() and not self._parts):
            return
        inline_attrs = self._open[-1].inline
        if inline_attrs is not self._inline and not data.isspace():
            self._inline = None if self._parts else inline_attrs
        self._parts.append(data)
        if self._link_line is not None:
            self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i, report=1):
        # Browsers parse "<![" as a comment; the inherited method raises on unknown keywords.
        return self.parse_bogus_comment(i, report)

    def close(self):
        # Discard a truncated trailing tag or comment, which would otherwise be emitted as text.
        if re.match(r"<[A-Za-z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._abandon_link()
        self._end_line()
        while self._block:
            self._block.end, self._block = len(self.lines), self._block.parent

    def _close_through(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, hides_content, _ = self._open.pop()
            self._n_open[closed_tag] -= 1
            self._n_hiding -= hides_content
            if closed_tag == "a":
                self._abandon_link()
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
                self._block.end, self._block = len(self.lines), self._block.parent

    def _abandon_link(self) -> None:
        """End an unclosed link, counting only its first line as link text."""
        start_line, self._link_line = self._link_line, None
        if start_line is not None and start_line < len(self.lines):
            self._link_chars = 0
            for line in self.lines[start_line + 1 :]:
                line.link_chars = 0

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            self.lines.append(
                Line(text, self._link_chars, self._n_tags, self._block, self._inline)
            )
            self._n_tags = 0
        self._parts, self._link_chars = [], 0


def _is_link(attributes: dict[str, str]) -> bool:
    """Return whether an ``a`` element is a hyperlink rather than just a named anchor."""
    return "href" in attributes or attributes.keys().isdisjoint(("id", "name"))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
