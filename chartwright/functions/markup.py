"""Extract chart rows from an HTML page. Called once per input row by ``operators.pages``.

No DOM tree is built. A single pass over the tags tracks the open elements and their child counts,
following browser rules for closing elements and ignoring stray tags.
"""

import re
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import pairwise

# Page layout: the CSS class of a chart row, and the paths from a row to its position, title and
# credit. A step (tag, k) selects the k-th child element, which must have that tag.
ROW_CLASS = "o-chart-results-list-row-container"
FIELD_PATHS = (
    (("ul", 1), ("li", 1), ("span", 1)),
    (("ul", 1), ("li", 4), ("ul", 1), ("li", 1), ("h3", 1)),
    (("ul", 1), ("li", 4), ("ul", 1), ("li", 1), ("span", 2)),
)
_MAX_FIELD_DEPTH = max(map(len, FIELD_PATHS))

# Element categories from the HTML standard.
_RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title xmp".split()
_LEAF_TAGS = {
    *_RAW_TEXT_TAGS,
    *"area base br col embed hr img input link meta source track wbr".split(),
}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCK_TAGS = _HEADING_TAGS | set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section summary table ul".split()
)
_FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
_HEAD_CONTENT_TAGS = set(
    "base link meta noframes noscript script style template title".split()
)
_TABLE_PART_TAGS = set("caption col colgroup tbody td tfoot th thead tr".split())
# Scope boundaries: the search for an element to close stops at these open elements.
_SCOPE_TAGS = {"object", "table", "template"}
_STRUCTURAL_TAGS = _SCOPE_TAGS | _BLOCK_TAGS | _TABLE_PART_TAGS | {"button"}
_LIST_SCOPE_TAGS = _SCOPE_TAGS | {"ol", "ul"}
_ITEM_SCOPE_TAGS = _STRUCTURAL_TAGS - {"address", "div", "p"}

# Unicode whitespace, excluding the four separator control characters that str.isspace accepts.
_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+"""
_RAW_ELEMENTS = "|".join(
    rf"{tag}(?=[\s/>]).*?(?:</{tag}(?=[\s/>])[^>]*>|\Z)" for tag in _RAW_TEXT_TAGS
)
_RAW_START = "".join(
    f"[{''.join(sorted({tag[n] for tag in _RAW_TEXT_TAGS}))}]" for n in range(3)
)
_MARKUP = re.compile(
    rf"""<(?: /[^>]*+>?                                 # an end tag
            | (?i:(?={_RAW_START})(?:{_RAW_ELEMENTS}))  # a script or the like, with its content
            | [a-zA-Z]{_ATTRIBUTES}>?                   # a start tag
            | !--(?:-?>|.*?(?:--!?>|\Z))                # a comment
            | [!?][^>]*>?                               # a declaration
        )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
# Consecutive tags with no text between them form one run, but every div starts a new run.
_TAG_SEQUENCE = re.compile(
    rf"({_MARKUP.pattern}(?:(?=<[^dD]){_MARKUP.pattern})*+)", _MARKUP.flags
)
_TAG = re.compile(rf"<(/?[a-zA-Z][^\s/>]*)({_ATTRIBUTES})>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_ROW, _NO_TAG = "div row", "!"
# Parser cache limits: cap the number of runs and row sequences, and don't cache long scripts.
_MAX_CACHE_ENTRIES = 1024
_MAX_CACHED_SEQUENCE_LENGTH = 1000


class ChartRowParser:
    """Chart row parser that caches repeated tag sequences across pages.

    A field's text nodes are stripped and joined with ``separator``.
    """

    def __init__(self, separator: str = ""):
        self._separator = separator
        self._tags = lru_cache(_MAX_CACHE_ENTRIES)(_tags)
        self._walked: dict[tuple, tuple[int, list]] = {}

    def find(self, html: str, max_slot: int) -> list[tuple]:
        """Return (slot, position, title, credit) tuples sorted by slot; missing fields are None.

        A row's slot is its 1-based index among its parent's child elements. Each field uses the
        first match for that slot.
        """
        if ROW_CLASS not in html:
            return []
        if len(self._walked) > _MAX_CACHE_ENTRIES:
            self._walked.clear()
        html = _LONG_CHAR_REFERENCE.sub(r"&#\1", html)
        tokens = _TAG_SEQUENCE.split(html.replace("\r\n", "\n").replace("\r", "\n"))
        runs = [
            self._tags(run) if len(run) < _MAX_CACHED_SEQUENCE_LENGTH else _tags(run)
            for run in tokens[1::2]
        ]
        page = _TokenizedPage(runs, texts=tokens[2::2])
        fields_by_slot: dict[int, list[str | None]] = {}
        for slot, field, start, end in reversed(page.fields(self._walked)):
            if slot <= max_slot:
                nodes = [
                    unescape(text).strip(_WHITESPACE) for text in page.texts[start:end]
                ]
                value = self._separator.join(filter(None, nodes))
                fields_by_slot.setdefault(slot, [None, None, None])[field] = value
        return [(slot, *fields) for slot, fields in sorted(fields_by_slot.items())]


@dataclass(eq=False)
class _Element:
    name: str
    slot: int = 0
    in_template: bool = False
    path: tuple | None = None
    match: list[int] | None = None
    n_children: int = 0


class _TokenizedPage:
    """An HTML page tokenized into runs of tags and the text following each run."""

    def __init__(self, runs: list[str], texts: list[str]):
        self.runs = runs
        self.texts = texts
        self._matches: list[list[int]] = []
        self._open = [_Element("")]

    def fields(self, cache: dict[tuple, tuple[int, list]]) -> list[list[int]]:
        """Return all matches in document order, as [slot, field, text start, text end].

        The tag sequence from one row to the next is served from ``cache`` if it was already parsed
        with the same stack of open elements and left that stack unchanged.
        """
        row_starts = [
            index for index, run in enumerate(self.runs) if run.startswith(_ROW)
        ]
        context = ""
        for start, end in pairwise([0, *row_starts, len(self.runs)]):
            parent = self._open[-1]
            n_children, n_matches = parent.n_children, len(self._matches)
            cache_key = (context, *self.runs[start:end])
            if parent.path is None and (cached := cache.get(cache_key)):
                parent.n_children += cached[0]
                self._matches += [
                    [n_children + 1, f, start + a, start + b] for f, a, b in cached[1]
                ]
                continue
            cacheable = all([self._step(index) for index in range(start, end)])
            prev_context = context
            context = ">".join(element.name for element in self._open)
            if (
                cacheable
                and context == prev_context
                and self._open[-1] is parent
                and parent.path is None
            ):
                fields = [
                    (f, a - start, b - start)
                    for _, f, a, b in self._matches[n_matches:]
                ]
                cache[cache_key] = parent.n_children - n_children, fields
        return self._matches

    def _step(self, index: int) -> bool:
        """Process one run. Return False if text was merged across stray tags or discarded."""
        applied = [
            (
                self._end(tag[1:], index)
                if tag.startswith("/")
                else self._start(tag, index)
            )
            for tag in self.runs[index].split(">")
        ]
        if self._open[-1].in_template:
            self.texts[index] = ""
            return False
        if index and not any(applied):
            self.texts[index - 1 : index + 1] = (
                "",
                self.texts[index - 1] + self.texts[index],
            )
        return any(applied)

    def _end(self, name: str, index: int) -> bool:
        if name == "body":
            return False
        boundaries = (
            _LIST_SCOPE_TAGS
            if name == "li"
            else _SCOPE_TAGS if name in _STRUCTURAL_TAGS else _STRUCTURAL_TAGS
        )
        if self._close(
            _HEADING_TAGS if name in _HEADING_TAGS else {name}, boundaries, index
        ):
            return True
        if name == "template":
            return self._close({name}, set(), index)
        if name in _FORMATTING_TAGS:
            return self._end_across_blocks(name)
        # An unmatched </p> or </br> creates an empty element.
        self._open[-1].n_children += name in ("p", "br")
        return name in ("p", "br")

    def _end_across_blocks(self, name: str) -> bool:
        """Close a misnested formatting element. Blocks inside it move to its parent and stay open.

        Browsers wrap each block's existing content in a clone of the element, leaving one child.
        """
        for depth in reversed(range(len(self._open))):
            if self._open[depth].name in _SCOPE_TAGS:
                break
            if self._open[depth].name == name:
                self._open[depth:] = [
                    e for e in self._open[depth:] if e.name in _STRUCTURAL_TAGS
                ]
                for parent, block in pairwise(self._open[depth - 1 :]):
                    parent.n_children, block.n_children = parent.n_children + 1, 1
                return True
        return False

    def _is_stray(self, name: str) -> bool:
        """Return whether to ignore a start tag. The root represents ``html`` and ``head``."""
        if name in _TABLE_PART_TAGS:
            return all(element.name != "table" for element in self._open)
        return name in ("html", "head") or (
            name == "body" and self._open[0].n_children > 0
        )

    def _start(self, tag: str, index: int) -> bool:
        if tag == _NO_TAG:
            return True
        name, _, marker = tag.partition(" ")
        if self._is_stray(name):
            return False
        if name == "li":
            self._close({"li"}, _ITEM_SCOPE_TAGS, index)
        if name in _BLOCK_TAGS:
            self._close({"p"}, _STRUCTURAL_TAGS, index)
        if name in _HEADING_TAGS and self._open[-1].name in _HEADING_TAGS:
            self._close(_HEADING_TAGS, _SCOPE_TAGS, index)
        parent = self._open[-1]
        in_head = name in _HEAD_CONTENT_TAGS and not self._open[0].n_children
        parent.n_children += not in_head
        element = _Element(name, parent.slot, parent.in_template or name == "template")
        if tag == _ROW and not element.in_template:
            element.slot, element.path = parent.n_children, ()
        elif parent.path is not None and len(parent.path) < _MAX_FIELD_DEPTH:
            element.path = (*parent.path, (name, parent.n_children))
        if element.path in FIELD_PATHS:
            element.match = [
                element.slot,
                FIELD_PATHS.index(element.path),
                index,
                len(self.runs),
            ]
            self._matches.append(element.match)
        # Self-closing syntax only applies to SVG elements.
        is_self_closing = marker == "/" and "svg" in [
            name,
            *(outer.name for outer in self._open),
        ]
        if name not in _LEAF_TAGS and not is_self_closing:
            self._open.append(element)
        return True

    def _close(self, names: set[str], boundaries: set[str], index: int) -> bool:
        """Pop elements through the innermost of ``names``, unless a boundary is reached first."""
        for depth in reversed(range(len(self._open))):
            if self._open[depth].name in names:
                while len(self._open) > depth:
                    if match := self._open.pop().match:
                        match[3] = index
                return True
            if self._open[depth].name in boundaries:
                break
        return False


def _tags(run: str) -> str:
    return ">".join(map(_normalize_tag, _MARKUP.findall(run)))


def _normalize_tag(markup: str) -> str:
    """Normalize markup to a token such as ``li``, ``/li``, ``path /``, ``_ROW`` or ``_NO_TAG``."""
    tag = _TAG.match(markup)
    if not tag:
        return _NO_TAG
    name = tag[1].lower()
    if name == "div" and ROW_CLASS in markup:
        attributes = _ATTRIBUTE.findall(tag[2])
        classes = next(
            ("".join(value) for key, *value in attributes if key.lower() == "class"), ""
        )
        if ROW_CLASS in re.split(r"[ \t\n\f]", classes):
            return _ROW
    return f"{name} /" if tag[2].endswith("/") and not name.startswith("/") else name
