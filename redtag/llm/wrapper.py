"""Wrapper induction: identify the template nodes and content slot in a site's aligned pages."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import dropwhile
from math import sqrt
from typing import NamedTuple

from redtag.llm.dom import (
    HEADING_TAGS,
    PROSE_TAGS,
    TEXT_TAG,
    ContentStats,
    Node,
    SubtreeTotals,
)
from redtag.llm.furniture import MAIN_TAGS, iter_non_boilerplate_runs
from redtag.llm.hashing import text_hash
from redtag.llm.tree_matching import extract_shape, build_skeleton

_HEADING_AND_PARAGRAPH_TAGS = HEADING_TAGS | {"p"}

# Child elements of tables, lists and figures, which are only meaningful together.
_CELL_TAGS = frozenset("caption dd dt figcaption li tbody td tfoot th thead tr".split())

DOMINANT_FRACTION = 0.9
MIN_CONFIDENT_PAGES = 4

# Weight of a varying character relative to a template one. Integers keep sums order-independent.
_VARYING_WEIGHT = 20


class Outline(NamedTuple):
    """Page features for wrapper induction. Each list has one entry per node, in document order.

    ``texts`` holds hashes of the text runs. ``unlinked`` counts the non-link characters in runs not
    marked up as boilerplate. Duplicate pages share an ``article`` hash. Only the highest
    ``version`` is counted, otherwise the duplicated article would be mistaken for template text.
    """

    shape: str
    places: list[int]
    texts: list[int | None]
    chars: list[int]
    unlinked: list[int | None]
    article: int
    version: int


class ContentSelection(NamedTuple):
    """Positions of the text runs in a page's content slot, before and after template removal.

    If ``lead`` sums to less than 0 over a layout, under 20% of the slot's text varies. The pages
    are then near-duplicates of one article rather than distinct articles sharing a template, so
    all ``candidates`` are kept.
    """

    candidates: list[int]
    content: list[int]
    lead: int


def outline(page: Node) -> Outline:
    """Build a page's outline, replacing its text with hashes and character counts."""
    nodes = list(page.walk())
    char_counts = [len(node.text) for node in nodes]
    unlinked_by_run = {
        run: len(run.text) - run.linked_chars for run in iter_non_boilerplate_runs(page)
    }
    text_hashes = [
        text_hash(node.text) if node.tag == TEXT_TAG else None for node in nodes
    ]
    fields = (
        *extract_shape(page),
        text_hashes,
        char_counts,
        [unlinked_by_run.get(node) for node in nodes],
    )
    article_hash = text_hash(
        "\n".join(run.text for run, unlinked in unlinked_by_run.items() if unlinked)
    )
    return Outline(*fields, article_hash, text_hash(repr(fields)))


def get_text_at(page: Node, positions: Sequence[int]) -> str:
    """Return the text runs at the given node positions, joined by newlines."""
    nodes = list(page.walk())
    return "\n".join(nodes[position].text for position in positions)


class WeightedPage:
    """A page outline whose nodes are weighted by how much varying, non-link text they contain.

    ``template`` pairs the position of each run repeated across pages with its statistics: ``pages``
    is the page count, and ``everywhere`` is true if it occurs on nearly all pages with its slot.
    """

    def __init__(
        self,
        shape: str,
        shape_indices: Sequence[int],
        unlinked: Sequence[int | None],
        template: Iterable[tuple[int, dict]] | None,
    ):
        self._nodes = nodes = build_skeleton(shape, shape_indices)
        self._unmarked = {
            node: count for node, count in zip(nodes, unlinked) if count is not None
        }
        self._template = {nodes[position]: stats for position, stats in template or ()}
        self._contents = ContentStats()
        varying_runs = {run for run in self._unmarked if not self._pages_with(run)}
        self._varying_runs = SubtreeTotals(lambda node: node in varying_runs)
        self._usual_weight: dict[Node, float] = {}
        self._weight: dict[Node, int] = {}
        for node in reversed(nodes):
            if node in self._unmarked:
                char_weight = 1 if self._pages_with(node) else _VARYING_WEIGHT
                self._weight[node] = char_weight * self._unmarked[node]
            else:
                self._weight[node] = sum(map(self._weight.get, node.children))

    def weights(self) -> list[int]:
        """Return the weight of each node, in document order."""
        return [self._weight[node] for node in self._nodes]

    def choose(
        self, mean_slot_weights: Sequence[float], char_counts: Sequence[int]
    ) -> ContentSelection:
        """Select the page's main content, given each node's mean slot weight and text length.

        In a region explicitly marked up as main content, text must repeat on more pages before it
        is treated as template.
        """
        self._usual_weight = dict(zip(self._nodes, mean_slot_weights))
        region = self._find_region(self._nodes[0])
        positions = {node: i for i, node in enumerate(self._nodes)}
        lengths = dict(zip(self._nodes, char_counts))
        min_pages = MIN_CONFIDENT_PAGES if region.tag in MAIN_TAGS else 2

        def is_repeated(run: Node) -> bool:
            return self._pages_with(run) >= min_pages

        runs = self._unmarked_in(region)
        template = self._template_in(region, is_repeated)
        prose_runs = {
            run
            for node in region.walk()
            if node.tag in _HEADING_AND_PARAGRAPH_TAGS
            for run in node.children
        }
        links = {
            run
            for run in set(runs) - prose_runs
            if 3 * self._unmarked[run] < lengths[run]
        }
        title, content = self._title_outside(region), [
            run for run in runs if run not in template
        ]
        candidates = title + self._trim(region, runs, links, set())
        content = title + self._trim(
            region, content, links, set(filter(is_repeated, runs))
        )
        variation_score = sum(
            (-1 if self._pages_with(run) else 4) * lengths[run] for run in candidates
        )
        return ContentSelection(
            *(
                sorted(map(positions.get, selected))
                for selected in (candidates, content)
            ),
            variation_score,
        )

    def _unmarked_in(self, node: Node) -> list[Node]:
        return [run for run in node.walk() if run in self._unmarked]

    def _template_in(
        self, region: Node, is_repeated: Callable[[Node], bool]
    ) -> set[Node]:
        """Return the region's template runs, considering only blocks whose text is all repeated.

        A block that is identical on nearly all pages is template. A block that rotates with others
        is content if it is prose, a table or a list, and an ad if it is a plain container. Cells
        are classified with their siblings, and headings with the content they introduce.
        """
        varying_counts = SubtreeTotals(
            lambda run: run in self._unmarked and not is_repeated(run)
        )
        rotating_counts = SubtreeTotals(
            lambda run: is_repeated(run) and not self._template[run]["everywhere"]
        )
        template, stack = set(), [region]
        while stack:
            in_content = False
            for block in reversed(stack.pop().children):
                if varying_counts[block]:
                    stack.append(block)
                    in_content = not self._contents.has(block, {"h1"})
                elif runs := self._unmarked_in(block):
                    has_content_tag = block.tag in PROSE_TAGS or self._contents.has(
                        block, _CELL_TAGS | {"section"}
                    )
                    in_content = (
                        block.tag in _CELL_TAGS
                        or (block.tag in HEADING_TAGS and in_content)
                        or (has_content_tag and rotating_counts[block] > 0)
                    )
                    template.update(() if in_content else runs)
        return template

    def _trim(
        self, region: Node, runs: list[Node], links: set[Node], repeated: set[Node]
    ) -> list[Node]:
        """Trim boilerplate from the ends of the runs when the region does not delimit the article.

        Leading bare links are dropped as navigation, unless the region is an article element. If
        the region spans the whole page, links and repeated text are dropped from both ends.
        """
        if region.tag == "article":
            return runs
        if self._contents.runs[region] < self._contents.runs[self._nodes[0]]:
            return list(dropwhile(links.__contains__, runs))
        is_boilerplate = (links | repeated).__contains__
        return list(
            dropwhile(is_boilerplate, list(dropwhile(is_boilerplate, runs[::-1]))[::-1])
        )

    def _pages_with(self, run: Node) -> int:
        """Return the number of pages that repeat the run in its slot, or 0 if it varies."""
        return self._template[run]["pages"] if run in self._template else 0

    def _score(self, node: Node) -> float:
        """Return the geometric mean of a node's weight and its slot's mean weight across pages."""
        return sqrt(self._weight[node] * self._usual_weight[node])

    def _find_region(self, node: Node) -> Node:
        """Descend while a single container clearly holds the article; on a tie, return the parent."""
        stats = self._contents
        title_counts = SubtreeTotals(self._is_title)
        prose_chars = SubtreeTotals(
            lambda run: 0 if self._pages_with(run) else self._unmarked.get(run, 0)
        )
        while node.tag != "article":
            children = sorted(
                filter(self._weight.get, node.children), key=self._score, reverse=True
            )
            total_score = sum(map(self._score, children))
            containers = [child for child in children if child.tag not in PROSE_TAGS]
            with_main_tag = [
                child for child in containers if stats.has(child, MAIN_TAGS)
            ]
            preferred = [
                child for child in with_main_tag if stats.has(child, {"h1", "main"})
            ]
            high_scoring = [
                child for child in containers if 5 * self._score(child) >= total_score
            ]
            with_title = [
                child
                for child in high_scoring
                if title_counts[child] and stats.runs[child] > 1
            ]
            has_direct_prose = any(
                prose_chars[child] for child in children if child.tag in (TEXT_TAG, "p")
            )
            candidates = preferred or [
                child for child in with_main_tag if child in high_scoring
            ]
            if (
                not candidates
                and not has_direct_prose
                and not self._are_sections(containers, prose_chars)
            ):
                dominant = [
                    child
                    for child in high_scoring
                    if 3 * self._score(child) > 2 * total_score
                ]
                candidates = [
                    child for child in with_title if stats.has(child, {"p"})
                ] or dominant
            if len(candidates) != 1:
                break
            node = candidates[0]
        return node

    def _are_sections(
        self, containers: Sequence[Node], prose_chars: SubtreeTotals
    ) -> bool:
        """Return whether the top-scoring container is in a series, such as chapters or table rows."""
        if not containers or not (
            containers[0].names or containers[0].tag in ("section", "tr")
        ):
            return False
        return any(
            prose_chars[sibling]
            for sibling in containers[1:]
            if sibling.kind == containers[0].kind
        )

    def _is_title(self, node: Node) -> bool:
        return node.tag == "h1" and self._varying_runs[node] > 0

    def _title_outside(self, region: Node) -> list[Node]:
        """Return the page's title run, if any, unless the region has its own h1."""
        title = next(filter(self._is_title, self._nodes), None)
        if not title or self._contents.has(region, {"h1"}):
            return []
        return [
            next(run for run in self._unmarked_in(title) if self._varying_runs[run])
        ]
