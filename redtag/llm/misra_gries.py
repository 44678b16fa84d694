"""Mergeable Misra-Gries summaries of 32-bit keys (Agarwal et al., "Mergeable Summaries", 2012)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


class Summary(NamedTuple):
    """Approximate key counts that undercount by at most ``error``. Untracked keys count as 0."""

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    def survivors(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count may reach ``threshold``.

        There are no false negatives as long as ``threshold`` exceeds ``error``.
        """
        return self.keys[self.counts >= threshold - self.error]


def required_capacity(total_count: int, threshold: int) -> int:
    """Return a capacity that retains every key seen ``threshold`` times in ``total_count`` items.

    Each unit of error decrements more than ``capacity`` counters, so the error stays below
    total_count / capacity, and thus below the threshold.
    """
    return total_count // threshold + 1


def merge(summaries: Iterable[Summary], capacity: int) -> Summary:
    """Merge summaries into at most ``capacity`` counters, buffering about twice that many."""
    pending = [Summary(np.empty(0, np.uint32), np.empty(0, np.int64))]
    pending_size = 0
    for summary in summaries:
        pending.append(summary)
        pending_size += len(summary.keys)
        if pending_size > capacity:
            pending = [_merge_and_prune(pending, capacity)]
            pending_size = 0
    return _merge_and_prune(pending, capacity)


def _merge_and_prune(summaries: list[Summary], capacity: int) -> Summary:
    all_keys, all_counts, errors = zip(*summaries)
    keys, inverse = np.unique(np.concatenate(all_keys), return_inverse=True)
    counts = np.bincount(inverse, np.concatenate(all_counts)).astype(np.int64)
    cutoff = (
        int(np.partition(counts, -capacity - 1)[-capacity - 1])
        if len(keys) > capacity
        else 0
    )
    above_cutoff = counts > cutoff
    return Summary(
        keys[above_cutoff], counts[above_cutoff] - cutoff, sum(errors) + cutoff
    )
