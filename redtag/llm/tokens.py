"""Tokenize documents with a byte-level BPE vocabulary and split them into chunks."""

from __future__ import annotations

import json
import os
import re
import struct
from codecs import charmap_decode
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from redtag.llm.columns import to_utf8
from redtag.llm.tasks import lengths_to_offsets, share, slices

_SLICE_BYTES = 8 << 20
_KNOWN_WORDS, _KNOWN_WORD_BYTES = 690_000, 32

# Latin letters with an optional leading space form one pre-token, so can skip pre-tokenization.
_SINGLE_PRETOKEN_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7]|[\xc4\xc5].)++"
)

# Byte-level vocabularies map non-printable Latin-1 bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def default_tokenizer_file() -> str:
    """Return the path of the 50k byte-level vocabulary under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks of up to ``max_length`` ids.

    Returns one row per chunk with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``.
    Ids are packed as little-endian uint16 if they all fit, otherwise uint32. Other input columns
    are ignored. Null or empty text yields only the end id. Each row is treated as a separate
    document, even if its id is null or duplicated.

    The tokenizer file is read on the driver and broadcast to the executors.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    _require_byte_level(json.loads(tokenizer_json))
    encoder = share(docs.sparkSession, _WordEncoder(tokenizer_json, end_id))
    tokenize_batches = partial(_tokenize_and_split_batches, encoder, max_length, end_id)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        to_utf8(F.make_valid_utf8("text")).alias("text"),
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_batches, schema)


def widen_to_uint32(ids: Column, length: Column) -> Column:
    """Convert ``length`` packed little-endian ids to uint32. All rows must use the same id width."""

    def widen(packed_ids: pa.Array, lengths: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(lengths.to_numpy())
        data = b"".join(packed_ids.to_numpy(zero_copy_only=False))
        uint32_ids = np.frombuffer(data, f"<u{len(data) // offsets[-1]}").astype("<u4")
        return _to_binary_array(uint32_ids, offsets * uint32_ids.itemsize)

    return F.arrow_udf(widen, "binary")(ids, length)


def _require_byte_level(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    options_supported = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not options_supported
        or config["normalizer"]
    ):
        raise ValueError(
            "the tokenizer must be byte-level, with no normalizer or prefix space"
        )
    for token in config["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or not re.fullmatch(r"<[\w|/]+>", token["content"])
        ):
            raise ValueError(
                f"the added token {token['content']!r} could span or be a word"
            )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte offsets where text can be split without changing its tokenization.

    It is safe to split before a space that follows non-whitespace, a period or comma that follows
    a letter, and a letter that starts a new line after a period.
    """
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > 0x20)
    multibyte_offsets = np.flatnonzero(is_start[2:-1] & (data[1:-1] >= 0x80))
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    is_start[multibyte_offsets + 2] = ~np.isin(
        data[multibyte_offsets], [0x80, 0x81, 0x9A, 0xA0, 0xC2]
    )
    is_start[1:-1] |= ((data[1:] == ord(".")) | (data[1:] == ord(","))) & is_letter[:-1]
    is_start[2:-1] |= (
        (data[:-2] == ord(".")) & (data[1:-1] == ord("\n")) & is_letter[2:]
    )
    return is_start


class _WordEncoder:
    """Batch encoder that tokenizes word by word, caching results until the cache is full."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._id_code = "H" if max_id < 1 << 16 else "I"
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _find_word_starts(np.frombuffer(data, np.uint8))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_distinct(words.dictionary.to_numpy(zero_copy_only=False))
        _, offsets, ids = pa.array(encoded, pa.binary()).take(words.indices).buffers()
        id_type = np.dtype(f"<{self._id_code}")
        token_offsets = (
            np.frombuffer(offsets, np.int32)[
                np.searchsorted(word_offsets, text_offsets)
            ]
            // id_type.itemsize
        )
        return np.frombuffer(ids, id_type, token_offsets[-1]), token_offsets

    def _encode_distinct(self, words: np.ndarray) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        tokenize = self._tokenizer.model.tokenize
        id_code = self._id_code
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            if _SINGLE_PRETOKEN_PATTERN.fullmatch(word):
                ids = [
                    token.id
                    for token in tokenize(
                        charmap_decode(word, None, _BYTE_TO_UNICODE)[0]
                    )
                ]
            else:
                ids = self._tokenizer.encode(
                    word.decode(), add_special_tokens=False
                ).ids
            encoded[index] = struct.pack(f"<{len(ids)}{id_code}", *ids)
            if len(self._known) < _KNOWN_WORDS and len(word) <= _KNOWN_WORD_BYTES:
                self._known[word] = encoded[index]
        return encoded


def _to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _tokenize_and_split_batches(
    encoder: Broadcast, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, _SLICE_BYTES):
        ids, offsets = encoder.value.encode(batch["text"].to_pylist())
        ids = np.insert(ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets).astype(np.int64) + 1
        chunk_counts = -(-doc_tokens // max_length)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        start = (
            np.arange(len(doc_indices)) - lengths_to_offsets(chunk_counts)[doc_indices]
        ) * max_length
        length = np.minimum(doc_tokens[doc_indices] - start, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": _to_binary_array(ids, lengths_to_offsets(length) * ids.itemsize),
            }
        )
