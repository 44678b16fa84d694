"""Homomorphic fingerprints of texts as multisets of paragraphs.

Every paragraph hashes to a wide vector, and a fingerprint is the sum of those vectors modulo 2**32
(Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). Fingerprints are thus
independent of paragraph order, and a paragraph can be inserted or deleted without reading the rest.

The check lanes of a paragraph's vector come first. They hold a digest of the whole paragraph and
determine equality. The remaining lanes form a count sketch: each 16-byte shingle adds a hashed sign
to a hashed lane. The inner product of two sketches estimates their text overlap, even within edited
paragraphs. No text that fits in a row has enough shingles to overflow a sketch lane.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame

from redtag.llm.columns import to_utf8
from redtag.llm.hashing import HASH_BASE, SECONDARY_HASH_BASE
from redtag.llm.successors import with_next_text
from redtag.llm.tasks import limit_arrow_batch_size, apply_scalar_udf

_LANE_DTYPE = np.dtype("<i4")
_SHINGLE_BYTES = 16
_PARAGRAPHS_AT_ONCE, _RUNS_AT_ONCE = 4096, 1 << 14


@dataclass(frozen=True)
class MultisetHash:
    """Column functions for fixed-width fingerprints. A null fingerprint represents empty text.

    The default ``check_lanes`` prevents accidental collisions; use 1024 for adversarial input.
    The error of the similarity estimate is about ``1 / sqrt(sketch_lanes)``.
    """

    check_lanes: int = 32
    sketch_lanes: int = 192

    def of(self, text: Column | str = "text") -> Column:
        """Return the binary fingerprint of a text's paragraphs (its non-empty lines).

        Every occurrence of a duplicate paragraph counts. Null or empty text hashes to all zeros.
        """
        return apply_scalar_udf(
            lambda data: self._vector(data).tobytes(), "binary", to_utf8(text)
        )

    def updated(self, fingerprint: Column, inserted: Column, deleted: Column) -> Column:
        """Return the fingerprint with ``inserted`` paragraphs added and ``deleted`` removed."""

        def update(stored: bytes | None, added: bytes, removed: bytes) -> bytes:
            return (
                self._lanes(stored) + self._vector(added) - self._vector(removed)
            ).tobytes()

        return apply_scalar_udf(
            update, "binary", fingerprint, to_utf8(inserted), to_utf8(deleted)
        )

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the fraction of shared text, from 0 to 1. Only equal fingerprints score 1."""
        return apply_scalar_udf(self._cosine, "double", left, right)

    def of_revision(self, text: Column | str, previous: Column) -> Column:
        """Return a struct of the ``fingerprint`` and similarity (``likeness``) to ``previous``."""

        def compare(data: bytes, stored: bytes | None) -> tuple[bytes, float]:
            fingerprint = self._vector(data).tobytes()
            return fingerprint, self._cosine(fingerprint, stored)

        return apply_scalar_udf(
            compare, "fingerprint binary, likeness double", to_utf8(text), previous
        )

    def _lanes(self, fingerprint: bytes | None) -> np.ndarray:
        if fingerprint is None:
            return np.zeros(self.check_lanes + self.sketch_lanes, _LANE_DTYPE)
        return np.frombuffer(fingerprint, _LANE_DTYPE)

    def _vector(self, text: bytes) -> np.ndarray:
        total = self._lanes(None)
        for batch in batched(filter(None, text.splitlines()), _PARAGRAPHS_AT_ONCE):
            total += np.concatenate([self._checks(batch), self._sketch(batch)]).astype(
                _LANE_DTYPE
            )
        return total

    def _checks(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        counts = Counter(paragraphs)
        digest_size = self.check_lanes * _LANE_DTYPE.itemsize
        digests = b"".join(
            hashlib.shake_128(paragraph).digest(digest_size) for paragraph in counts
        )
        return list(counts.values()) @ np.frombuffer(digests, _LANE_DTYPE).reshape(
            len(counts), -1
        )

    def _sketch(self, paragraphs: Sequence[bytes]) -> np.ndarray:
        signed_lanes = 2 * self.sketch_lanes
        counts = sum(
            np.bincount(hashes * signed_lanes >> 32, minlength=signed_lanes)
            for hashes in _hash_shingles(paragraphs)
        )
        return counts[1::2] - counts[::2]

    def _cosine(self, left: bytes | None, right: bytes | None) -> float:
        a, b = self._lanes(left), self._lanes(right)
        if np.array_equal(a, b):
            return 1.0
        a, b = (lanes[self.check_lanes :].astype(float) for lanes in (a, b))
        return min(
            max(a @ b / (np.sqrt((a @ a) * (b @ b)) or 1), 0.0), np.nextafter(1.0, 0)
        )


def _hash_shingles(paragraphs: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield batches of 32-bit hashes, one per shingle within each paragraph.

    Short paragraphs are padded to one shingle.
    """
    padded = [paragraph.ljust(_SHINGLE_BYTES, b"\n") for paragraph in paragraphs]
    data = b"".join(padded)
    half_shingles = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[
        np.cumsum([len(paragraph) for paragraph in padded])[:, None]
        - np.arange(1, _SHINGLE_BYTES)
    ] = False
    for start in range(0, len(half_shingles) - 8, _RUNS_AT_ONCE):
        batch = slice(start, min(start + _RUNS_AT_ONCE, len(half_shingles) - 8))
        mixed = half_shingles[batch] * HASH_BASE
        hashes = (
            (mixed ^ mixed >> 32) + half_shingles[8:][batch]
        ) * SECONDARY_HASH_BASE >> 32
        yield hashes[is_valid_start[batch]].view(np.int64)


def fingerprint_documents(
    docs: DataFrame, hasher: MultisetHash = MultisetHash()
) -> DataFrame:
    """Return ``doc_id`` and the full-text ``fingerprint`` of every row.

    Duplicate rows and rows with null ids are kept. Other input columns are ignored, and empty input
    produces no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select("doc_id", hasher.of("text").alias("fingerprint"))


def compare_with_next(
    docs: DataFrame, hasher: MultisetHash = MultisetHash()
) -> DataFrame:
    """Compute each document's similarity to the next document.

    Returns ``doc_id``, ``text``, ``fingerprint``, ``next_text`` and the similarity ``near_next``.
    See `with_next_text` for how the next document is chosen and how edge cases are handled.
    """
    limit_arrow_batch_size(docs.sparkSession)
    cache: dict[bytes, bytes] = {}

    def compare(text: bytes, next_text: bytes) -> tuple[bytes, float]:
        """Return the fingerprint of ``text`` and its similarity to ``next_text``.

        Rows mostly arrive in order, so ``text`` is usually cached from the previous row.
        """
        fingerprint = cache.pop(text, None) or hasher._vector(text).tobytes()
        cache.clear()
        cache[next_text] = hasher._vector(next_text).tobytes()
        return fingerprint, hasher._cosine(fingerprint, cache[next_text])

    comparison = apply_scalar_udf(
        compare, "fingerprint binary, near_next double", to_utf8(), to_utf8("next_text")
    )
    return (
        with_next_text(docs)
        .withColumn("found", comparison)
        .select("*", "found.*")
        .drop("found")
    )
