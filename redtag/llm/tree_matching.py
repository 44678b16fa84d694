"""Align a site's pages using simple tree matching (Yang, 1991; Zhai and Liu, 2005)."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import (
    Collection,
    Generator,
    Hashable,
    Iterable,
    Iterator,
    Sequence,
)
from itertools import groupby
from typing import Any

import numpy as np

from redtag.llm.dom import Node
from redtag.llm.hashing import text_hash

MIN_SIMILARITY = 0.5

# Limits memory use without affecting results: evicted matches are recomputed.
_MATCH_CACHE_SIZE = 1 << 18

# A coroutine that yields pairs of shape ids and receives their matched node counts.
_Matching = Generator[tuple[int, int], int, Any]
_Runs = tuple[int, ...]


def extract_shape(page: Node) -> tuple[str, list[int]]:
    """Return a page's shape and each node's index into that shape, in document order.

    A shape is a JSON list of (parent, tag, names) entries. Consecutive siblings with the same
    structure, such as paragraphs or menu items, are collapsed into one.
    """
    nodes = list(page.walk())
    shape_ids, node_shapes, sizes = {}, {}, []
    for node in reversed(nodes):
        runs = (
            tuple(run for run, _ in groupby(node.children, node_shapes.get))
            if node.children
            else ()
        )
        node_shapes[node] = shape_ids.setdefault((node.kind, runs), len(sizes))
        if node_shapes[node] == len(sizes):
            sizes.append(1 + sum(sizes[run] for run in runs))
    indices = {page: 0}
    entries = [(None, page.tag, sorted(page.names))] * sizes[node_shapes[page]]
    for node in nodes:
        index = indices[node] + 1
        for run, children in groupby(node.children, node_shapes.get):
            for child in children:
                indices[child] = index
            entries[index] = (indices[node], child.tag, sorted(child.names))
            index += sizes[run]
    return json.dumps(entries), [indices[node] for node in nodes]


def build_skeleton(shape: str, shape_indices: Sequence[int]) -> list[Node]:
    """Rebuild a page's nodes from `extract_shape` output, in document order and without text."""
    entries = [
        (parent, tag, frozenset(names)) for parent, tag, names in json.loads(shape)
    ]
    nodes, latest_by_index = [], {}
    for index in shape_indices:
        parent, tag, names = entries[index]
        node = latest_by_index[index] = Node(tag, names)
        nodes.append(node)
        if index:
            latest_by_index[parent].children.append(node)
    return nodes


def generalise(shape: str, names: Collection[str]) -> tuple[str, list[int]]:
    """Return the shape restricted to ``names`` and a hash of each entry's path from the root."""
    names, entries, path_hashes = set(names), [], []
    for parent, tag, entry_names in json.loads(shape):
        entries.append((parent, tag, [name for name in entry_names if name in names]))
        path_hashes.append(
            text_hash(f"{parent is not None and path_hashes[parent]} {entries[-1][1:]}")
        )
    return json.dumps(entries), path_hashes


def choose_models(shapes: Iterable[str]) -> list[str]:
    """Greedily select model shapes, largest first, skipping any similar to an earlier model."""
    layouts = Layouts()
    for shape in sorted(
        set(shapes), key=lambda shape: (-len(json.loads(shape)), shape)
    ):
        if not layouts.covers(shape):
            layouts.add(shape)
    return list(layouts.models)


class Layouts:
    """A site's layouts, each represented by a model shape that similar shapes are aligned to."""

    def __init__(self, models: Iterable[str] = ()):
        self.models: dict[str, int] = {}
        self._models_with: defaultdict[int, set[str]] = defaultdict(set)
        self._path_numbers: dict[Hashable, int] = {}
        self._shape_numbers: dict[Hashable, int] = {}
        self._labels: list[Hashable] = []
        self._children: list[_Runs] = []
        self._sizes: list[int] = []
        self._matches: dict[tuple[int, int], int] = {}
        self._pairings: dict[tuple[int, int], dict[int, int]] = {}
        for model in models:
            self.add(model)

    def add(self, model: str) -> None:
        """Register a shape as the model for a new layout."""
        self.models[model], paths = self._intern(model)
        for path in paths:
            self._models_with[path].add(model)

    def covers(self, shape: str) -> bool:
        """Return whether the shape is similar to any registered model."""
        return any(self._similar_models(*self._intern(shape)))

    def slots(self, shape: str) -> list[int] | None:
        """Align a shape to the most similar model and return the slot of each entry.

        A slot is a hash of the model and the path from its root, so it is stable across processes.
        The first slot identifies the layout. Ties go to the model whose shape sorts last. Returns
        None if no model is similar enough.
        """
        root, paths = self._intern(shape)
        _, best_model = max(self._similar_models(root, paths), default=(0, None))
        if best_model is None:
            return None
        slots = []
        stack = [(root, self.models[best_model], text_hash(best_model))]
        while stack:
            shape_id, model_id, slot = stack.pop()
            slots.append(slot)
            pairs = {} if model_id is None else self._pairs(shape_id, model_id)
            for i, child in reversed(list(enumerate(self._children[shape_id]))):
                model_child = self._children[model_id][pairs[i]] if i in pairs else None
                path_segment = pairs.get(i, self._labels[child])
                stack.append((child, model_child, text_hash(f"{slot} {path_segment}")))
        return slots

    def _intern(self, shape: str) -> tuple[int, list[int]]:
        """Intern a shape and return its id and the id of each entry's label path from the root."""
        entries = [(parent, (tag, *names)) for parent, tag, names in json.loads(shape)]
        paths = []
        for parent, label in entries:
            path = (None if parent is None else paths[parent], label)
            paths.append(self._path_numbers.setdefault(path, len(self._path_numbers)))
        children_by_parent = defaultdict(list)
        for index, (parent, label) in reversed(list(enumerate(entries))):
            runs = tuple(reversed(children_by_parent.pop(index, ())))
            shape_id = self._shape_numbers.setdefault((label, runs), len(self._labels))
            if shape_id == len(self._labels):
                self._labels.append(label)
                self._children.append(runs)
                self._sizes.append(1 + sum(self._sizes[run] for run in runs))
            children_by_parent[parent].append(shape_id)
        return shape_id, paths

    def _similar_models(
        self, root: int, paths: list[int]
    ) -> Iterator[tuple[float, str]]:
        """Yield (similarity, model) for every model that meets MIN_SIMILARITY.

        Uses prefix filtering: a similar model must share at least one of the rarest half of paths.
        """
        paths = sorted(paths, key=lambda path: len(self._models_with[path]))
        rare_paths = set(paths[: int((1 - MIN_SIMILARITY) * len(paths)) + 1])
        for model in set().union(*(self._models_with[path] for path in rare_paths)):
            if (
                similarity := self._similarity(root, self.models[model])
            ) >= MIN_SIMILARITY:
                yield similarity, model

    def _similarity(self, a: int, b: int) -> float:
        return self._solve(self._match(a, b)) / min(
            self._sizes[a], 2 * self._sizes[b] + 1
        )

    def _solve(self, coroutine: _Matching) -> Any:
        """Run a matching coroutine to completion, resolving nested matches on an explicit stack."""
        stack, result = [coroutine], None
        while stack:
            try:
                stack.append(self._match(*stack[-1].send(result)))
                result = None
            except StopIteration as stop:
                stack.pop()
                result = stop.value
        return result

    def _match(self, a: int, b: int) -> _Matching:
        """Count the nodes in a maximum top-down, ordered matching of two same-label shapes."""
        if (count := self._matches.get((a, b))) is None:
            _, left, right = _trim_common_affixes(self._children[a], self._children[b])
            count = self._sizes[a] - sum(self._sizes[run] for run in left)
            if left and right:
                count += int((yield from self._match_prefixes(left, right))[-1])
            if len(self._matches) >= _MATCH_CACHE_SIZE:
                self._matches.clear()
            self._matches[a, b] = count
        return count

    def _match_prefixes(self, left: _Runs, right: _Runs) -> _Matching:
        """Count matched nodes between ``left`` and each prefix of ``right``, in linear space."""
        distinct_shapes: dict[int, int] = {}
        inverse_indices = np.array(
            [
                distinct_shapes.setdefault(right_id, len(distinct_shapes))
                for right_id in right
            ]
        )
        shapes_by_label = defaultdict(list)
        for right_id in distinct_shapes:
            shapes_by_label[self._labels[right_id]].append(right_id)
        scores = np.zeros(len(right) + 1, np.int64)
        for left_id in left:
            if candidates := shapes_by_label.get(self._labels[left_id]):
                gains = np.zeros(len(distinct_shapes), np.int64)
                for right_id in candidates:
                    gains[distinct_shapes[right_id]] = self._matches.get(
                        (left_id, right_id)
                    ) or (yield left_id, right_id)
                scores[1:] = np.maximum.accumulate(
                    np.maximum(scores[1:], scores[:-1] + gains[inverse_indices])
                )
        return scores

    def _pairs(self, a: int, b: int) -> dict[int, int]:
        """Map the index of each matched child of ``a`` to the index of its match in ``b``."""
        if (a, b) not in self._pairings:
            left_children = self._children[a]
            right_children = self._children[b]
            start, left, right = _trim_common_affixes(left_children, right_children)
            pairs = self._pairings[a, b] = {i: i for i in range(start)}
            pairs.update(self._pair_up(left, right, start, start))
            shift = len(right) - len(left)
            pairs.update(
                (i, i + shift) for i in range(start + len(left), len(left_children))
            )
        return self._pairings[a, b]

    def _pair_up(
        self, left: _Runs, right: _Runs, i: int, j: int
    ) -> Iterator[tuple[int, int]]:
        """Yield optimally aligned index pairs, offset by ``i`` and ``j`` (Hirschberg, 1975)."""
        if len(left) == 1 and right:
            scores = self._solve(self._match_prefixes(left, right))
            if scores[-1]:
                yield i, j + int(scores.argmax()) - 1
        elif left and right:
            mid = len(left) // 2
            forward_scores = self._solve(self._match_prefixes(left[:mid], right))
            backward_scores = self._solve(
                self._match_prefixes(left[mid:][::-1], right[::-1])
            )
            split = int((forward_scores + backward_scores[::-1]).argmax())
            yield from self._pair_up(left[:mid], right[:split], i, j)
            yield from self._pair_up(left[mid:], right[split:], i + mid, j + split)


def _trim_common_affixes(left: _Runs, right: _Runs) -> tuple[int, _Runs, _Runs]:
    """Return the common prefix length and both sequences without their common prefix and suffix.

    Trimming is safe because there is always an optimal matching that aligns the common ends.
    """
    min_len = min(len(left), len(right))
    prefix_len = next((i for i in range(min_len) if left[i] != right[i]), min_len)
    suffix_len = next(
        (i for i in range(min_len - prefix_len) if left[~i] != right[~i]),
        min_len - prefix_len,
    )
    return (
        prefix_len,
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
