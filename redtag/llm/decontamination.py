"""Detect benchmark contamination in training documents using winnowing.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum k-gram hash of every window as
a seed. Two texts that share a window select the same k-gram from it, so joining on seed hashes
finds every shared window. Each candidate is then expanded to its surrounding windows, which are
compared word for word, so the result is exact.

Many items may share a passage, such as their instructions. To limit join fan-out, documents are
joined only to the distinct benchmark seeds and windows, and item ids are aggregated once per
distinct combination.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from redtag.llm.columns import row_key, to_utf8
from redtag.llm.hashing import rolling_hashes, hash_words
from redtag.llm.tasks import apply_scalar_udf, share
from redtag.operators.joins import lookup
from redtag.session import run_in_parallel, configure_session
from redtag.sources.scratch import materialize

_MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 1024

# Translation table that lowercases A-Z and maps non-alphanumeric ASCII to spaces.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_SEEDS_SCHEMA = (
    "struct<n_words: long, seeds: array<struct<guarantee: int, gram_length: int, hash: long, "
    "position: long, before: array<binary>, onward: array<binary>>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    words_per_hit: int = 20,
    name_items: bool = True,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window`` counts as one window. Returns one row per input row: ``doc_id``,
    ``row_key``, ``n_words``, ``n_hit``, ``spans`` (maximal word intervals, end exclusive) and
    ``contaminated`` (whether at least one word in ``words_per_hit`` matches). ``name_items`` adds
    ``item_ids`` (as sorted strings), ``n_items`` and ``items_sha256``, the digest of the
    comma-joined ids. The last two are cheap regardless of list length. Other input columns are
    ignored.

    Null and empty texts have no words in either input; long texts are not truncated. Duplicate
    documents get the same result, and duplicate items count once. A null document id doesn't affect
    matching; an item with a null id still matches but isn't listed. An empty benchmark produces no
    matches, and empty ``docs`` produces no rows.
    """
    spark = configure_session(docs.sparkSession)
    item_seeds = apply_scalar_udf(
        partial(_extract_item_seeds, window), _SEEDS_SCHEMA, to_utf8()
    )
    item_id = F.col("item_id").cast("string").alias("item_id")
    items = benchmark.select(item_id, item_seeds.alias("s"))
    items = items.selectExpr(
        "item_id", f"int(least(s.n_words, {window})) AS needed", "inline_outer(s.seeds)"
    )
    items = materialize(items.filter("hash IS NOT NULL"), "item-seeds")
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    item_windows = _explode_seed_windows(items).groupBy("words").agg(item_ids)
    item_windows = item_windows.withColumn("owners", _digest("item_ids"))

    doc_seeds = apply_scalar_udf(
        partial(_extract_doc_seeds, window, share(spark, _build_seed_filter(items))),
        _SEEDS_SCHEMA,
        to_utf8(),
    )
    seeded_docs = docs.select(row_key().alias("row_key"), doc_seeds.alias("s")).select(
        "row_key", "s.*"
    )
    seeded_docs, item_windows = run_in_parallel(
        spark,
        partial(materialize, seeded_docs, "document-seeds"),
        partial(materialize, item_windows, "item-windows"),
    )

    fingerprints = items.select("guarantee", "hash", "needed").distinct()
    seeds = seeded_docs.select("row_key", F.inline("seeds"))
    candidates = _explode_seed_windows(
        lookup(seeds, fingerprints, ["guarantee", "hash"], "inner")
    )
    matches = _merge_hits(
        candidates.join(item_windows.select("words", "owners"), "words")
    )
    if name_items:
        matches = _with_benchmark_items(
            materialize(matches, "hit-documents"), item_windows
        )
    item_exprs = [
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(items_sha256, sha2('', 256)) AS items_sha256",
    ]
    return lookup(seeded_docs, matches, ["row_key"]).selectExpr(
        "row_key.doc_id AS doc_id",
        "row_key",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(spans, array()) AS spans",
        f"({words_per_hit} * n_hit >= n_words) IS TRUE AS contaminated",
        *(item_exprs if name_items else ()),
    )


def _explode_seed_windows(seeds: DataFrame) -> DataFrame:
    """Explode each seed into one row per window of ``needed`` words containing its full k-gram."""
    words_expr = (
        "concat(reverse(slice(before, 1, back)), slice(onward, 1, needed - back))"
    )
    return (
        seeds.withColumn("back", F.expr("explode(sequence(0, size(before)))"))
        .filter("needed - back BETWEEN gram_length AND size(onward)")
        .selectExpr("*", f"{words_expr} AS words", "position - back AS start")
        .withColumn("end", F.col("start") + F.col("needed"))
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Merge each document's hits into maximal ``spans``, with their total length and ``owners``."""
    intervals = hits.select("row_key", "start", "end", "owners").distinct()
    window_spec = Window.partitionBy("row_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(window_spec))
        .groupBy("row_key", "span")
        .agg(
            *map(
                F.expr,
                ("min(start) start", "max(end) end", "collect_set(owners) owners"),
            )
        )
        .groupBy("row_key")
        .agg(
            F.expr("sum(end - start)").alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            _collect_array_union("owners"),
        )
    )


def _with_benchmark_items(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Add each document's matched items, computed once per distinct combination of ``owners``."""
    matches = matches.withColumn("combination", _digest("owners"))
    items = (
        matches.select("combination", F.explode("owners").alias("owners"))
        .distinct()
        .transform(
            lookup,
            item_windows.select("owners", "item_ids").distinct(),
            ["owners"],
            "inner",
        )
        .groupBy("combination")
        .agg(_collect_array_union("item_ids"))
        .withColumn("n_items", F.size("item_ids").cast("long"))
        .withColumn("items_sha256", F.sha2(F.array_join("item_ids", ","), 256))
    )
    return lookup(matches, items, ["combination"], "inner")


def _collect_array_union(array_col: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_list(array_col)))).alias(
        array_col
    )


def _digest(array_col: str) -> Column:
    return F.md5(F.to_json(array_col))


def _build_seed_filter(item_seeds: DataFrame) -> tuple[list[int], np.ndarray]:
    """Return the guarantee thresholds in use and a bounded-size bitset of the item seed hashes.

    The bitset prefilters document seeds before the join. A benchmark too large for the bitset
    causes more false positives, but never false negatives.
    """
    seed_counts = dict(item_seeds.groupBy("guarantee").count().collect())
    n_bits = min(
        _FILTER_BITS_PER_SEED * (sum(seed_counts.values()) + 1), _MAX_FILTER_BITS
    )
    cells = (
        item_seeds.selectExpr(f"pmod(shiftright(hash, 16), {n_bits}) AS slot")
        .groupBy(F.expr("slot div 64").alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return sorted(seed_counts), bitset


def _gram_length(guarantee: int) -> int:
    return guarantee * 2 // 3 + 1


def winnow(symbols: np.ndarray, guarantee: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum-hash k-gram in each window.

    Windows are ``guarantee`` symbols long. Ties go to the rightmost k-gram.
    """
    k = _gram_length(guarantee)
    hashes = rolling_hashes(symbols, k)
    n_windows = len(symbols) - guarantee + 1
    if n_windows <= 0:
        return hashes[:0], hashes[:0]
    max_offset = guarantee - k
    reversed_windows = np.ndarray(
        (n_windows, max_offset + 1), np.int64, hashes, 8 * max_offset, (8, -8)
    )
    selected = np.zeros(len(hashes), bool)
    selected[
        np.arange(max_offset, max_offset + n_windows) - reversed_windows.argmin(axis=1)
    ] = True
    return np.flatnonzero(selected), hashes[selected]


def _build_seeds(
    words: list[bytes],
    guarantee: int,
    positions: np.ndarray,
    hashes: np.ndarray,
    window: int,
) -> list[tuple]:
    """Build a seed per winnowed k-gram, with enough context words for any window containing it."""
    max_window = min(window, 2 * guarantee - 1)
    k = _gram_length(guarantee)
    lookback = max_window - k
    return [
        (
            guarantee,
            k,
            gram_hash,
            pos,
            words[max(pos - lookback, 0) : pos][::-1],
            words[pos : pos + max_window],
        )
        for pos, gram_hash in zip(positions.tolist(), hashes.tolist())
    ]


def _extract_item_seeds(window: int, text: bytes) -> tuple[int, list[tuple]]:
    """Return the word count and seeds of a benchmark item.

    For short items, the guarantee is rounded down to a power of two to limit the number of
    winnowing passes per document.
    """
    words = text.translate(_WORD_BYTES).split()
    guarantee = (
        window if len(words) >= window else 1 << max(len(words).bit_length() - 1, 0)
    )
    return len(words), _build_seeds(
        words, guarantee, *winnow(hash_words(words), guarantee), window
    )


def _extract_doc_seeds(
    window: int, sieve: Broadcast, text: bytes
) -> tuple[int, list[tuple]]:
    guarantees, bitset = sieve.value
    words = text.translate(_WORD_BYTES).split()
    word_hashes, seeds = hash_words(words), []
    for guarantee in guarantees:
        positions, hashes = winnow(word_hashes, guarantee)
        slots = (hashes >> 16) % (64 * len(bitset))
        in_filter = bitset[slots >> 6] >> (slots & 63) & 1 == 1
        seeds += _build_seeds(
            words, guarantee, positions[in_filter], hashes[in_filter], window
        )
    return len(words), seeds
