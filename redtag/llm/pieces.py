"""SentencePiece encoding and decoding, with piece offsets into the original text.

`PieceModel` normalises the text and records the source offset of every byte. The sentencepiece
library only segments the normalised text; the recorded offsets map piece boundaries back to the
original.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from redtag.llm.columns import to_utf8
from redtag.llm.piece_model import SPACE, PieceModel
from redtag.llm.tasks import limit_arrow_batch_size, lengths_to_offsets, share, slices

_SLICE_BYTES = 2 << 20


class PieceCodec:
    """Encodes and decodes with a model that is read on the driver and broadcast to the executors.

    The default model is ``piece_bpe_32k.model`` in the TOKENIZER_DIR directory.
    """

    def __init__(self, spark: SparkSession, model_file: str | None = None):
        limit_arrow_batch_size(spark)
        path = model_file or os.path.join(
            os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
        self._coder = share(spark, _WorkerCodec(Path(path).read_bytes()))

    def encode(
        self, docs: DataFrame, add_bos: bool = True, add_eos: bool = True
    ) -> DataFrame:
        """Return ``doc_id``, ``ids`` and ``offsets`` for every row, without a shuffle.

        Piece i maps to UTF-8 bytes ``offsets[i]`` up to ``offsets[i + 1]`` of the text. If one
        character produces several pieces, the last gets its bytes and the others get empty spans.
        The BOS and EOS ids, if the model has them, cover stripped leading and trailing whitespace.

        Null text is treated as empty and yields only those two ids. Invalid UTF-8 is first repaired
        with replacement characters. Each row is encoded independently and without truncation, even
        if its id is null or duplicated. Other columns are ignored, and empty input returns an empty
        DataFrame.
        """
        text = to_utf8(F.make_valid_utf8("text")).alias("text")
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
        encode = partial(_encode_batches, self._coder, add_bos, add_eos)
        return texts.mapInArrow(
            encode, "doc_id long, ids array<int>, offsets array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text, skipping null and out-of-range ids. A null array is treated as empty."""
        coder = self._coder
        return _apply_array_udf(lambda row_ids: coder.value.decode(row_ids), ids)


def explode_piece_spans(encoded: DataFrame) -> DataFrame:
    """Explode encoded documents to one row per piece: ``position``, ``id``, ``start``, ``end``."""
    pieces = "transform(ids, (id, i) -> struct(i, id, offsets[i], offsets[i + 1]))"
    return encoded.selectExpr(
        "doc_id", f"inline({pieces}) AS (position, id, start, end)"
    )


def sha256_of_ints(values: Column | str) -> Column:
    """Return the SHA-256 hex digest of an array serialized as little-endian uint32 values."""
    return _apply_array_udf(
        lambda arr: hashlib.sha256(arr.astype("<u4")).hexdigest(), values
    )


def _apply_array_udf(
    function: Callable[[np.ndarray], str], column: Column | str
) -> Column:
    def apply(arrays: pa.Array) -> pa.Array:
        values = arrays.values.fill_null(-1).to_numpy()
        offsets = arrays.offsets.to_pylist()
        return pa.array(
            [function(values[a:b]) for a, b in pairwise(offsets)], pa.string()
        )

    return F.arrow_udf(apply, "string")(column)


def _encode_batches(
    coder: Broadcast, add_bos: bool, add_eos: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _SLICE_BYTES):
        ids, offsets = zip(
            *coder.value.encode(batch["text"].to_pylist(), add_bos, add_eos)
        )
        columns = {"ids": _to_list_array(ids), "offsets": _to_list_array(offsets)}
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _to_list_array(arrays: tuple[np.ndarray, ...]) -> pa.ListArray:
    offsets = pa.array(lengths_to_offsets([len(array) for array in arrays]), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


class _WorkerCodec:
    """Executor-side codec whose SentencePiece processors load lazily in each Python worker."""

    def __init__(self, model_proto: bytes):
        self._definition = model_proto
        self._model = PieceModel(model_proto)

    @cached_property
    def _segmenter(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model.plain_definition)

    @cached_property
    def _decoder(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def decode(self, ids: np.ndarray) -> str:
        return self._decoder.decode(
            ids[(ids >= 0) & (ids < len(self._model.piece_bytes))]
        )

    def encode(
        self, texts: list[bytes], add_bos: bool, add_eos: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's piece ids and their byte offsets in the original text."""
        normalized, offset_maps = zip(*map(self._model.normalize, texts))
        starts = lengths_to_offsets([len(doc) for doc in normalized])
        ids, bounds = self._segment(b"".join(normalized), starts)
        bos, eos = (
            np.array([special_id] if enabled and special_id >= 0 else [], np.int32)
            for enabled, special_id in [
                (add_bos, self._segmenter.bos_id()),
                (add_eos, self._segmenter.eos_id()),
            ]
        )
        piece_ranges = pairwise(np.searchsorted(bounds, starts))
        for text, start, offset_map, (first, last) in zip(
            texts, starts, offset_maps, piece_ranges
        ):
            offsets = offset_map[bounds[first : last + 1] - start]
            yield (
                np.concatenate([bos, ids[first:last], eos]),
                np.concatenate(
                    [np.zeros_like(bos), offsets, np.full_like(eos, len(text))]
                ),
            )

    def _segment(
        self, normalized: bytes, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids and offsets for concatenated texts, encoding each distinct word once."""
        if self._model.by_words:
            boundaries = np.sort(
                np.concatenate([boundaries, _find_word_starts(normalized)])
            )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(normalized)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_pylist()

        def expand_to_occurrences(lists: list[list[int]]) -> np.ndarray:
            return (
                pa.array(lists, pa.list_(pa.int32()))
                .take(words.indices)
                .flatten()
                .to_numpy()
            )

        ids = expand_to_occurrences(
            self._segmenter.encode(distinct_words, num_threads=1)
        )
        if self._segmenter.unk_id() not in ids:
            return ids, lengths_to_offsets(self._model.piece_bytes[ids])
        word_pieces = self._segmenter.encode_as_pieces(distinct_words, num_threads=1)
        return ids, lengths_to_offsets(
            expand_to_occurrences(
                [[len(p.encode()) for p in pieces] for pieces in word_pieces]
            )
        )


def _find_word_starts(normalized: bytes) -> np.ndarray:
    """Return the start offset of each run of whitespace markers."""
    data = np.frombuffer(normalized, np.uint8)
    candidates = np.flatnonzero(data == SPACE[0])
    spaces = candidates[
        (data[candidates + 1] == SPACE[1]) & (data[candidates + 2] == SPACE[2])
    ]
    return spaces[np.diff(spaces, prepend=spaces[:1]) != len(SPACE)]
