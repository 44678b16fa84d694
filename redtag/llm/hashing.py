"""Rabin-Karp hashes over sequences of words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

# Odd multipliers with well-distributed bits: the fractional parts of the golden ratio and sqrt(3).
HASH_BASE = 0x9E3779B97F4A7C15
SECONDARY_HASH_BASE = 0xBB67AE8584CAA73B


def text_hash(text: str) -> int:
    """Return a signed 64-bit hash that is stable across processes."""
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass")) - (1 << 63)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(
    symbols: np.ndarray, width: int, base: int = HASH_BASE
) -> np.ndarray:
    """Return the polynomial hash of each sliding window of ``width`` symbols, as int64.

    The polynomial is evaluated at ``base`` modulo 2**64. Each hash is computed from the difference
    of two prefix sums, so its cost doesn't depend on the width.
    """
    count = len(symbols)
    if count < width:
        return np.empty(0, np.int64)
    prefix_sums = np.zeros(count + 1, np.uint64)
    inverse_powers = np.full(count, pow(base, -1, 1 << 64), np.uint64).cumprod()
    np.cumsum(symbols * inverse_powers, out=prefix_sums[1:])
    powers = np.full(count, base, np.uint64).cumprod()
    return ((prefix_sums[width:] - prefix_sums[:-width]) * powers[width - 1 :]).view(
        np.int64
    )
