"""Parse arbitrarily malformed HTML into a tree of block elements."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html import unescape

TEXT_TAG = "#text"

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements that hold prose, as opposed to layout containers.
PROSE_TAGS = HEADING_TAGS | {
    TEXT_TAG,
    *"blockquote caption dd dl dt figcaption figure li ol p pre ul".split(),
}
_BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside center details dialog div fieldset footer form header hgroup main menu "
    "nav section summary table tbody td tfoot th thead tr".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_PROSE_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)

# End tag patterns for raw text elements, whose content isn't parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<!(?=--).*?(?:--!?>|\Z)|<[!?/][^>]*+>?",
    re.DOTALL,
)
_SELECTOR_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I | re.ASCII
)
_SELECTOR_PREFIXES = {"class": ".", "id": "#", "role": "@"}
_STRIP_DIGITS_TABLE = dict.fromkeys(map(ord, "0123456789"))
_ATTRIBUTE_VALUE_PATTERN = re.compile(r"""=\s*(?:"[^"]*"|'[^']*'|\S*)""")
_HIDDEN_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|aria-hidden\W+true"
)

# Python rejects integer strings with thousands of digits. Truncating to eight significant digits
# is safe because such a value is already outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")


@dataclass(slots=True, eq=False)
class Node:
    """A text run, or a block element with its selectors (.class, #id, @role) in ``names``."""

    tag: str
    names: frozenset[str] = frozenset()
    children: list[Node] = field(default_factory=list)
    text: str = ""
    linked_chars: int = 0

    @property
    def kind(self) -> tuple[str, frozenset[str]]:
        """Grouping key for repeated elements: tag and selectors, without digits or anchor ids."""
        id_is_anchor = self.tag in PROSE_TAGS or self.tag == "section"
        selectors = (
            name for name in self.names if not (id_is_anchor and name.startswith("#"))
        )
        return self.tag, self.names and frozenset(
            name.translate(_STRIP_DIGITS_TABLE) for name in selectors
        )

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack += reversed(node.children)


class SubtreeTotals(dict):
    """Memoized sums of a metric over each node's subtree. Each node is evaluated at most once."""

    def __init__(self, measure: Callable[[Node], int]):
        self._measure = measure

    def __missing__(self, root: Node) -> int:
        uncached = [root]
        for node in uncached:
            uncached += [child for child in node.children if child not in self]
        for node in reversed(uncached):
            self[node] = self._measure(node) + sum(map(self.get, node.children))
        return self[root]


class ContentStats:
    """Subtree content statistics, computed in linear time regardless of nesting depth."""

    def __init__(self) -> None:
        self.runs = SubtreeTotals(lambda node: node.tag == TEXT_TAG)
        self.chars = SubtreeTotals(lambda node: len(node.text))
        self._tagged: dict[frozenset[str], SubtreeTotals] = {}

    def has(self, root: Node, tags: Iterable[str]) -> bool:
        """Return whether ``root`` or any of its descendants has one of the tags."""
        if (tags := frozenset(tags)) not in self._tagged:
            self._tagged[tags] = SubtreeTotals(lambda node: node.tag in tags)
        return root.tag in tags or self._tagged[tags][root] > 0


def parse_page(html: str) -> Node:
    """Parse HTML into a tree of the blocks that contain visible text.

    Character references are decoded and whitespace is collapsed. As in a browser, missing or
    unmatched end tags are tolerated. Nesting depth is unlimited.
    """
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP_PATTERN.search(html, position):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if tag in _BREAK_TAGS:
            builder.end_run()
        elif closing:
            builder.end(tag)
        elif tag not in _BLOCK_TAGS and tag != "a" and _is_self_closing(attributes):
            continue
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag and tag not in _VOID_TAGS:
            builder.start(tag, attributes)
    builder.add_text(html[position:])
    return builder.finish()


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that isn't part of an unquoted value, such as a URL."""
    return attributes.endswith("/") and _ATTRIBUTE_VALUE_PATTERN.sub(
        " ", attributes
    ).endswith("/")


def _parse_selectors(attributes: str) -> frozenset[str]:
    return frozenset(
        _SELECTOR_PREFIXES[attribute.lower()] + token
        for attribute, value in _SELECTOR_ATTRIBUTE_PATTERN.findall(attributes)
        for token in value.strip("\"'").split()
    )


def _is_hidden(attributes: str) -> bool:
    lowered = attributes.lower()
    if "hidden" not in lowered and "none" not in lowered:
        return False
    attribute_names = _ATTRIBUTE_VALUE_PATTERN.sub(" ", lowered).split()
    return "hidden" in attribute_names or bool(_HIDDEN_PATTERN.search(lowered))


@dataclass(slots=True)
class _OpenElement:
    """An open element and the block node that its content is appended to."""

    tag: str
    block: Node
    in_link: bool = False
    muted: bool = False


class _TreeBuilder:
    def __init__(self) -> None:
        self._open = [_OpenElement("", Node("body"))]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._run: list[str] = []
        self._linked_chars = 0

    def add_text(self, text: str) -> None:
        if text and not self._open[-1].muted:
            self._run.append(unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            self._linked_chars += len(self._run[-1].strip()) * self._open[-1].in_link

    def end_run(self) -> None:
        if self._open[-1].muted:
            return
        if text := " ".join("".join(self._run).split()):
            linked_chars = min(self._linked_chars, len(text))
            self._open[-1].block.children.append(
                Node(TEXT_TAG, text=text, linked_chars=linked_chars)
            )
        self._run, self._linked_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_nearest({"p"}, _BLOCK_TAGS)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
            self.end_run()
        parent = self._open[-1]
        skip_text = parent.muted or tag in _NON_PROSE_TAGS or _is_hidden(attributes)
        is_link = tag == "a" and "href" in attributes.lower()
        if tag in _BLOCK_TAGS and not parent.muted:
            self._push(
                _OpenElement(
                    tag,
                    Node(tag, _parse_selectors(attributes)),
                    parent.in_link,
                    skip_text,
                )
            )
        elif skip_text or is_link:
            self._push(
                _OpenElement(tag, parent.block, parent.in_link or is_link, skip_text)
            )

    def end(self, tag: str) -> None:
        self._close_nearest({tag}, ())
        if tag in _BLOCK_TAGS:
            self.end_run()

    def finish(self) -> Node:
        self._close_to(1)
        self.end_run()
        return self._open[0].block

    def _push(self, element: _OpenElement) -> None:
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of the tags, or 0 if none."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth

    def _close_nearest(self, tags: set[str], scope_tags: set[str] | tuple) -> None:
        if (depth := self._innermost(tags)) and depth >= self._innermost(scope_tags):
            self._close_to(depth)

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            block = self._open[-1].block
            parent = self._open[-2].block
            if block is not parent:
                self.end_run()
                if block.children:
                    parent.children.append(block)
            self._depths[self._open.pop().tag].pop()
