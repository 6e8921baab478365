"""Naive reference parser for chart pages: build the full DOM tree, then search it for each slot."""

from dataclasses import dataclass, field
from html.parser import HTMLParser

_VOID_TAGS = {"img", "br", "hr", "meta", "link", "input"}
_DETAILS_PATH = [("ul", 1), ("li", 4), ("ul", 1), ("li", 1)]
_FIELD_PATHS = [
    [("ul", 1), ("li", 1), ("span", 1)],
    [*_DETAILS_PATH, ("h3", 1)],
    [*_DETAILS_PATH, ("span", 2)],
]


@dataclass
class _Element:
    tag: str
    classes: list[str]
    content: list = field(default_factory=list)

    def children(self) -> list["_Element"]:
        return [node for node in self.content if isinstance(node, _Element)]

    def text(self) -> str:
        return "".join(
            n.strip() if isinstance(n, str) else n.text() for n in self.content
        )

    def rows(self):
        """Yield (1-based sibling index, element) for each descendant chart row in document order."""
        for index, child in enumerate(self.children(), 1):
            if (
                child.tag == "div"
                and "o-chart-results-list-row-container" in child.classes
            ):
                yield index, child
            yield from child.rows()

    def follow(self, path: list[tuple[str, int]]) -> "_Element | None":
        if not path:
            return self
        tag, index = path[0]
        candidates = self.children()[index - 1 : index]
        return (
            candidates[0].follow(path[1:])
            if candidates and candidates[0].tag == tag
            else None
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [_Element("", [])]

    def handle_starttag(self, tag, attrs):
        if tag in ("div", "ul", "li", "p", "h3", "hr"):
            self.handle_endtag("p")
        if tag == "li":
            self.handle_endtag("li")
        element = _Element(tag, (dict(attrs).get("class") or "").split())
        self.open[-1].content.append(element)
        if tag not in _VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        for depth in reversed(range(len(self.open))):
            if self.open[depth].tag == tag:
                del self.open[depth:]
                return
            if tag == "li" and self.open[depth].tag == "ul":
                return

    def handle_data(self, data):
        self.open[-1].content.append(data)


def parse_slots(html: str, last_slot: int) -> list[tuple]:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    rows = list(builder.open[0].rows())
    parsed_slots = []
    for slot in range(1, last_slot + 1):
        matches = [
            [row.follow(path) for n, row in rows if n == slot] for path in _FIELD_PATHS
        ]
        texts = [
            next((match.text() for match in field_matches if match), None)
            for field_matches in matches
        ]
        if texts != [None] * 3:
            parsed_slots.append((slot, *texts))
    return parsed_slots
