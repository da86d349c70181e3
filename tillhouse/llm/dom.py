"""Lenient DOM parser built on the standard library's HTML tokenizer."""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header main nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | frozenset(
        """address blockquote caption dd dl dt figcaption figure hgroup hr legend li menu ol p pre summary
    table tbody tfoot th thead tr ul""".split()
    )
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#\d{100,};?")
_UNFINISHED_MARKUP = re.compile(r"<[A-Za-z/!?]")


@dataclass(eq=False, slots=True)
class Node:
    """An element, or a text node if ``tag`` is empty. Its subtree is the ``[index:end]`` slice of the page's nodes."""

    tag: str
    parent: "Node | None" = field(repr=False)
    index: int
    end: int
    attributes: dict[str, str | None]
    text: str = ""
    emptied: bool = False

    def holds(self, other: "Node") -> bool:
        """Return whether ``other`` is this node or one of its descendants."""
        return self.index <= other.index < self.end

    def ancestors(self) -> Iterator["Node"]:
        """Yield this node's ancestors, from its parent up to the root."""
        node = self
        while node := node.parent:
            yield node


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Character references are decoded."""
    builder = _TreeBuilder()
    builder.feed(_OVERLONG_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    # Flush the tokenizer's buffer as text, unless the page was truncated inside a tag or comment.
    if not _UNFINISHED_MARKUP.match(builder.rawdata):
        builder.close()
    for unclosed in builder.path:
        unclosed.end = len(builder.nodes)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    """Parser that infers missing end tags and ignores unmatched ones. Head text occurs only in non-rendered elements."""

    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", None, 0, 1, {})]
        self.path = self.nodes.copy()
        self.open: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end("p")
            if self.path[-1].tag in HEADING_TAGS:
                self._end(self.path[-1].tag)
        if tag in _IMPLIED_END_TAGS and any(
            map(self.open.get, _IMPLIED_END_TAGS[tag][0])
        ):
            close_index, scope_index = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_index > scope_index:
                self._end(self.nodes[close_index].tag)
        node = self._add(tag, dict(attributes))
        if tag not in VOID_TAGS:
            self.path.append(node)
            self.open[tag].append(node.index)

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self.open.get(tag):
            self._add(tag, {})
        self._end(tag)

    def handle_data(self, text: str) -> None:
        self._add("", {}, text)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _add(self, tag: str, attributes: dict, text: str = "") -> Node:
        node = Node(
            tag, self.path[-1], len(self.nodes), len(self.nodes) + 1, attributes, text
        )
        self.nodes.append(node)
        return node

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the index of the innermost open element matching ``tags``, or the body's index if none match."""
        return max(
            (indices[-1] for indices in map(self.open.get, tags) if indices), default=0
        )

    def _end(self, tag: str) -> None:
        while self.open.get(tag):
            node = self.path.pop()
            node.end = len(self.nodes)
            self.open[node.tag].pop()
            if node.tag == tag:
                break
