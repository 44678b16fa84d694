"""Exact counts of all frequent phrases (n-grams), without shuffling the text of rare ones.

Documents are hashed into blocks, and phrases into partitions. In the first pass, each block builds
a summary per partition. Each partition merges these into one Misra-Gries summary, sized to retain
every frequent phrase, and returns the retained candidate keys to the blocks that contain them. In
the second pass, the blocks materialize and count only the candidate phrases.

The candidate set grows with the corpus, so it is never broadcast or collected. A hash collision can
only add a false positive to the second pass, which groups by the actual phrase text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.llm import misra_gries
from redtag.llm.columns import to_utf8
from redtag.llm.hashing import rolling_hashes, hash_words
from redtag.llm.repeats import deduplicate_with_counts
from redtag.llm.tasks import choose_num_blocks, lengths_to_offsets

# Characters that split text into segments. Phrases never cross a segment boundary.
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALISATION_TABLE = bytes.maketrans(
    _PHRASE_DELIMITERS + b"\t", b"\n" * len(_PHRASE_DELIMITERS) + b" "
).lower()

_BLOCKS_PER_PARTITION = 4


def count_frequent_phrases(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, block_bytes: int = 8 << 20
) -> DataFrame:
    """Count phrases of 1 to ``max_words`` words occurring at least ``min_count`` times per language.

    Returns ``lang``, ``phrase`` and ``count``; the empty phrase holds the total word count. Words
    are split on spaces and tabs, with A-Z lower-cased. Occurrences may overlap, but don't cross a
    line break or any of ``.,;:!?``. ``block_bytes`` limits the amount of text per task, and has no
    effect on the result.

    Null text is treated as empty and a null language as ``und``. All rows are counted, including
    duplicates and null ids, and text is never truncated. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    if min(min_count, max_words) < 1:
        raise ValueError("min_count and max_words must be positive")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).cast("binary")
    df = docs.select(
        "doc_id", lang.alias("lang"), to_utf8(F.make_valid_utf8("text")).alias("text")
    )
    df = deduplicate_with_counts(df, "doc_id")

    num_blocks = choose_num_blocks(df, block_bytes)
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counter = _PhraseCounter(
        min_count,
        max_words,
        max(shuffle_partitions, num_blocks // _BLOCKS_PER_PARTITION),
    )
    block_id = (
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        .cast("int")
        .alias("block")
    )
    texts = df.select(block_id, "lang", "text", "copies").repartitionById(
        num_blocks, "block"
    )

    candidates = (
        texts.groupBy("block")
        .applyInArrow(lambda group: counter.summarise(group), _SUMMARIES_SCHEMA)
        .repartitionById(counter.partitions, "part")
        .groupBy("part")
        .applyInArrow(
            lambda group: counter.find_survivors(group), "block int, keys binary"
        )
        .repartitionById(num_blocks, "block")
    )
    return (
        texts.groupBy("block")
        .cogroup(candidates.groupBy("block"))
        .applyInArrow(lambda group, keys: counter.count(group, keys), _COUNTS_SCHEMA)
        .repartitionById(counter.partitions, "part")
        .selectExpr("part", "lang", "counts", r"split(string(phrases), '\n') AS phrase")
        .select("part", "lang", F.inline(F.arrays_zip("phrase", "counts")))
        .groupBy("part", "lang", "phrase")
        .agg(F.sum("counts").alias("count"))
        .filter(F.col("count") >= min_count)
        .select(F.col("lang").cast("string"), "phrase", "count")
    )


_SUMMARIES_SCHEMA = "part int, block int, keys binary, counts binary"
_COUNTS_SCHEMA = "part int, lang binary, phrases binary, counts array<long>"


class _TokenizedBlock:
    """A block's words, each with its segment index, language and source row's duplicate count."""

    def __init__(self, docs: pa.Table):
        text = b"\n".join(docs["text"].to_pylist()).translate(_NORMALISATION_TABLE)
        data = np.frombuffer(text, np.uint8)
        in_word = (data != ord(" ")) & (data != ord("\n"))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(ends - starts)),
            pa.py_buffer(data[in_word]),
        ]
        self.words = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
        self.stretch = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)

        doc_starts = lengths_to_offsets(pc.binary_length(docs["text"]).to_numpy() + 1)
        words_per_doc = np.diff(np.searchsorted(starts, doc_starts))
        langs = docs["lang"].combine_chunks().dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy().repeat(words_per_doc)
        self.copies = docs["copies"].to_numpy().repeat(words_per_doc)

    def phrases(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start positions, hashes) per phrase length. Hashes include the language."""
        encoded = self.words.dictionary_encode()
        word_hashes = hash_words(encoded.dictionary.to_pylist())[
            encoded.indices.to_numpy()
        ]
        word_hashes += hash_words([b" " + lang for lang in self.langs.to_pylist()])[
            self.lang
        ]
        for size in range(1, max_words + 1):
            hashes = rolling_hashes(word_hashes, size).view(np.uint64)
            starts = np.flatnonzero(
                self.stretch[: len(hashes)] == self.stretch[size - 1 :]
            )
            yield size, starts, hashes[starts]

    def spell(self, size: int, starts: np.ndarray) -> pa.Array:
        """Return the space-joined text of the ``size``-word phrases at the given positions."""
        words = (self.words.take(starts + i) for i in range(size))
        return pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))


@dataclass(frozen=True)
class _PhraseCounter:
    """Executor-side logic for both passes.

    The upper 32 bits of a phrase hash select its partition, and the lower 32 bits are its key.
    """

    threshold: int
    max_words: int
    partitions: int

    def summarise(self, docs: pa.Table) -> pa.Table:
        """Build a block's summary for each partition.

        Counts are capped at the threshold, since this pass only checks whether they reach it.
        """
        block = _TokenizedBlock(docs)
        weights = np.minimum(block.copies, self.threshold)
        occurrences = [
            hashes.repeat(weights[pos])
            for _, pos, hashes in block.phrases(self.max_words)
        ]
        hashes, counts = np.unique(np.concatenate(occurrences), return_counts=True)
        counts = np.minimum(counts, self.threshold).astype(
            np.min_scalar_type(self.threshold)
        )
        partition_ids, starts = np.unique(self._partition(hashes), return_index=True)
        return pa.table(
            {
                "part": partition_ids,
                "block": pa.repeat(docs["block"][0], len(partition_ids)),
                "keys": _pack_arrays(hashes.astype(np.uint32), starts),
                "counts": _pack_arrays(counts, starts),
            }
        )

    def find_survivors(self, summaries: pa.Table) -> pa.Table:
        """Merge a partition's summaries and return the candidate keys for each block."""
        keys = _unpack_arrays(summaries["keys"], np.uint32)
        counts = _unpack_arrays(summaries["counts"], np.min_scalar_type(self.threshold))
        capacity = misra_gries.required_capacity(
            sum(int(arr.sum()) for arr in counts), self.threshold
        )
        merged = misra_gries.merge(map(misra_gries.Summary, keys, counts), capacity)
        is_candidate = _is_in(np.concatenate(keys), merged.survivors(self.threshold))
        bounds = pairwise(lengths_to_offsets([len(arr) for arr in keys]))
        candidates = [
            arr[is_candidate[start:end]].tobytes()
            for arr, (start, end) in zip(keys, bounds)
        ]
        return pa.table(
            {"block": summaries["block"], "keys": pa.array(candidates, pa.binary())}
        )

    def count(self, docs: pa.Table, candidates: pa.Table) -> pa.Table:
        """Return a block's exact counts of candidate phrases, grouped by partition and language."""
        block = _TokenizedBlock(docs)
        candidate_keys = np.frombuffer(
            b"".join(candidates["keys"].to_pylist()), np.uint32
        )

        def sum_counts(
            partition_ids: np.ndarray, phrases: pa.Array, pos: np.ndarray | slice
        ) -> pa.Table:
            keys = {"part": partition_ids, "lang": block.lang[pos], "phrase": phrases}
            grouped = pa.table(keys | {"n": block.copies[pos]}).group_by(
                list(keys), False
            )
            return grouped.aggregate([("n", "sum")])

        empty_phrases = pa.repeat(pa.scalar(b"", pa.large_binary()), len(block.words))
        tables = [
            sum_counts(
                np.zeros(len(empty_phrases), np.int32), empty_phrases, slice(None)
            )
        ]
        for size, starts, hashes in block.phrases(self.max_words):
            is_candidate = _is_in(hashes.astype(np.uint32), candidate_keys)
            pos = starts[is_candidate]
            tables.append(
                sum_counts(
                    self._partition(hashes[is_candidate]), block.spell(size, pos), pos
                )
            )
        lists = pa.concat_tables(tables).group_by(["part", "lang"], False)
        lists = lists.aggregate([("phrase", "list"), ("n_sum", "list")])
        phrases = pc.binary_join(
            lists["phrase_list"], pa.scalar(b"\n", pa.large_binary())
        )
        return pa.table(
            {
                "part": lists["part"],
                "lang": block.langs.take(lists["lang"]),
                "phrases": phrases.cast(pa.binary()),
                "counts": lists["n_sum_list"],
            }
        )

    def _partition(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.partitions >> 32).astype(np.int32)


def _pack_arrays(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    bounds = pairwise([*starts, len(values)])
    return pa.array([values[start:end].tobytes() for start, end in bounds], pa.binary())


def _unpack_arrays(packed: pa.ChunkedArray, dtype: np.dtype) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), dtype) for value in packed]


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)
