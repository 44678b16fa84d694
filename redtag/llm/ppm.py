"""Byte-level prediction by partial matching (PPM), with the context trie stored as a DataFrame.

Each n-gram packs a byte and its preceding context into one integer, with the most recent byte in
the lowest bits. A bit shift gives a node's parent in the trie, and a bit mask gives its next
shorter context. Escape probabilities use method C (Moffat, "Implementing the PPM Data Compression
Scheme", 1990), with symbol exclusion.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.llm.tasks import lengths_to_offsets
from redtag.operators.joins import lookup
from redtag.sources.scratch import materialize

MAX_ORDER = 6
ALPHABET = 256

# Broadcast the two shallowest trie levels: they have the hottest join keys, and each has at most
# this many nodes, at 3 KB per node.
_BROADCAST_NODES = ALPHABET

# This byte never occurs in UTF-8, so it serves as both context padding and end-of-text marker.
BOUNDARY = b"\xff"


def extract_byte_ngrams(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte and end-of-text marker, and the offsets of each text."""
    padded = (BOUNDARY * (order + 1)).join(
        [BOUNDARY * (MAX_ORDER - order), *texts]
    ) + BOUNDARY
    byte_windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    padding_starts = offsets[1:-1] + order * np.arange(len(texts) - 1)
    ngrams = byte_windows & ((1 << 8 * (order + 1)) - 1)
    return (
        np.delete(ngrams, (padding_starts[:, None] + np.arange(order)).ravel()),
        offsets,
    )


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode to one row per context length, adding ``context`` and the predicted ``symbol``."""
    return ngrams.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(order)))
    ).withColumns(
        {
            "context": F.expr("shiftright(gram, 8) & (shiftleft(1L, 8 * depth) - 1)"),
            "symbol": F.expr("int(gram & 255)"),
        }
    )


@dataclass(frozen=True)
class ContextTrie:
    """A trie of all contexts of up to ``order`` bytes, with one row per context in ``nodes``.

    Each node has a ``depth``, a ``context``, and ``counts``, a map from next symbol to frequency.
    """

    order: int
    nodes: DataFrame

    @classmethod
    def from_counts(cls, ngram_counts: DataFrame, order: int) -> ContextTrie:
        """Build the trie from the ``count`` of each distinct full-order ``gram``."""
        nodes = (
            _explode_contexts(ngram_counts, order)
            .groupBy("depth", "context", "symbol")
            .agg(F.sum("count").alias("count"))
            .groupBy("depth", "context")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("symbol", "count"))).alias(
                    "counts"
                )
            )
        )
        return cls(order, materialize(nodes, "trie"))

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Add ``log_p``, the log10 probability of the last byte of each row's ``gram``.

        Contexts are tried from longest to shortest. If the symbol is unseen in a context, the model
        escapes, using the context's distinct symbol count as the escape weight, and excludes those
        symbols from shorter contexts. After the empty context, it falls back to a uniform
        distribution over the symbols not yet excluded.

        N-grams seen in training never escape, so only unseen n-grams go through backoff.
        """
        known_log_probs = (
            self._nodes_at(self.order)
            .selectExpr("context", "weight", "explode(counts) AS (symbol, seen)")
            .selectExpr(
                "shiftleft(context, 8) | symbol AS gram",
                "log10(seen / weight) AS log_p",
            )
        )
        unseen = lookup(ngrams, known_log_probs, ["gram"], "left_anti").withColumns(
            {"log_p": F.lit(0.0), "excluded": F.array().cast("array<int>")}
        )
        for depth in range(self.order, -1, -1):
            unseen = self._code_at(depth, unseen)
        uniform_cost = F.expr(
            f"if(excluded IS NULL, 0, log10({ALPHABET} - size(excluded)))"
        )
        unseen = unseen.withColumn("log_p", F.col("log_p") - uniform_cost).drop(
            "excluded"
        )
        return lookup(ngrams, known_log_probs, ["gram"], "inner").unionByName(unseen)

    def _nodes_at(self, depth: int) -> DataFrame:
        """Return the nodes at ``depth`` with ``weight``, the sum of symbol and escape counts."""
        weight = F.expr(
            "aggregate(map_values(counts), bigint(size(counts)), (sum, n) -> sum + n)"
        )
        return (
            self.nodes.filter(F.col("depth") == depth)
            .drop("depth")
            .withColumn("weight", weight)
        )

    def _code_at(self, depth: int, ngrams: DataFrame) -> DataFrame:
        """Add the symbol or escape log probability at context length ``depth`` to ``log_p``.

        ``excluded`` holds the symbols of the last escaped context, a superset of those of all
        longer contexts. It is null once an n-gram is coded, after which the n-gram gets a join key
        that matches no node.
        """
        nodes = self._nodes_at(depth)
        if ALPHABET**depth <= _BROADCAST_NODES:
            nodes = F.broadcast(nodes)
        context = F.expr(
            f"if(excluded IS NULL, ~gram, (gram >> 8) & {ALPHABET**depth - 1}L)"
        )
        count = "try_element_at(counts, int(gram & 255))"
        denominator = (
            "aggregate(excluded, weight, (rest, symbol) -> rest - counts[symbol])"
        )
        log_prob = f"if(counts IS NULL, 0, log10(coalesce({count}, size(counts)) / {denominator}))"
        excluded = f"if({count} IS NULL, coalesce(map_keys(counts), excluded), NULL)"
        return (
            lookup(ngrams.withColumn("context", context), nodes, ["context"])
            .withColumns(
                {"log_p": F.expr(f"log_p + {log_prob}"), "excluded": F.expr(excluded)}
            )
            .select(*ngrams.columns)
        )
