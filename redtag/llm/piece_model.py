"""SentencePiece normalisation that tracks the source offset of every output byte."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

# SentencePiece's whitespace marker.
SPACE = "\N{LOWER ONE EIGHTH BLOCK}".encode()

# Protobuf field numbers in ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_SPELLING, _KIND = 1, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _DUMMY_SPACE, _COLLAPSE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5

# Enum values for the _ALGORITHM and _KIND fields.
_BPE_MODEL_TYPE = 2
_USER_DEFINED, _BYTE = 4, 6


class PieceModel:
    """Normalisation rules and piece lengths parsed from a SentencePiece model file.

    ``plain_definition`` is the same model with normalisation disabled. If ``by_words`` is true, no
    piece spans a word and the spaces after it, so words can be segmented independently.
    """

    def __init__(self, model_proto: bytes):
        fields = list(_fields(model_proto))
        pieces = [dict(_fields(value)) for number, value in fields if number == _PIECES]
        trainer_spec, normalizer_spec = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == section)
                )
            )
            for section in (_TRAINER, _NORMALIZER)
        )
        flags = (_DUMMY_SPACE, _COLLAPSE_SPACES, _ESCAPE_SPACES)
        self._dummy, self._collapse, escape = (
            normalizer_spec.get(flag, True) for flag in flags
        )
        self._space = SPACE if escape else b" "
        self._as_suffix = trainer_spec.get(_SPACE_AS_SUFFIX, False)

        charsmap = normalizer_spec.get(_CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        self._trie = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        self._replacements = charsmap[trie_end:]
        symbols = [
            piece[_SPELLING] for piece in pieces if piece.get(_KIND) == _USER_DEFINED
        ]
        longest_first = map(re.escape, sorted(symbols, key=len, reverse=True))
        self._symbols = (
            re.compile(b"(?=(%s))" % b"|".join(longest_first)) if symbols else None
        )

        vocab = [
            b"?" if piece.get(_KIND) == _BYTE else piece[_SPELLING] for piece in pieces
        ]
        self.piece_bytes = np.array([len(token) for token in vocab], np.int32)
        cross_word_pattern = re.compile(b"(?s)(?<=.)(?<!%s)%s" % (SPACE, SPACE))
        self.by_words = (
            trainer_spec.get(_ALGORITHM) == _BPE_MODEL_TYPE
            and SPACE in vocab
            and not any(map(cross_word_pattern.search, vocab))
        )
        # Protobuf uses the last value of a duplicated field, so appending overrides the original.
        overrides = bytes(
            [_CHARACTER_MAP << 3 | 2, 0, *(b for flag in flags for b in (flag << 3, 0))]
        )
        self.plain_definition = (
            model_proto + bytes([_NORMALIZER << 3 | 2, len(overrides)]) + overrides
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8 and return it with source offsets for each byte and for its end."""
        starts = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80).astype(
            np.int32
        )
        rules = self._longest_rules(text, starts)
        pos = 0
        while (
            self._collapse
            and (rule := rules.get(pos, (1, text[pos : pos + 1])))[1] == b" "
        ):
            pos += rule[0]
        if pos == len(text):
            return b"", np.array([pos], np.int32)

        normalized, source_offsets = _apply_normalisation_rules(text, starts, rules)
        if self._collapse:
            normalized, source_offsets = _collapse_spaces(normalized, source_offsets)
        if self._dummy and not self._as_suffix:
            normalized = b" " + normalized
            source_offsets = np.concatenate([[pos], source_offsets], dtype=np.int32)
        widths = np.where(
            np.frombuffer(normalized, np.uint8) == ord(" "), len(self._space), 1
        )
        normalized = normalized.replace(b" ", self._space)
        source_offsets = np.concatenate(
            [source_offsets.repeat(widths), [len(text)]], dtype=np.int32
        )
        end = len(normalized)
        while self._collapse and normalized.endswith(self._space, 0, end):
            end -= len(self._space)
        normalized = normalized[:end]
        source_offsets = source_offsets[: end + 1]
        if self._dummy and self._as_suffix:
            return normalized + self._space, np.pad(
                source_offsets, (0, len(self._space)), "edge"
            )
        return normalized, source_offsets

    def _longest_rules(
        self, text: bytes, starts: np.ndarray
    ) -> dict[int, tuple[int, bytes]]:
        """Map character start offsets to the (length, replacement) of their longest matching rule.

        The character map is a double-array trie, traversed for all offsets at once. User-defined
        symbols take precedence over its rules and are left unchanged.
        """
        rules = {}
        trie = self._trie
        data = np.frombuffer(text, np.uint8)
        active = starts if len(trie) else starts[:0]
        nodes = _child_offset(trie[:1]).repeat(len(active))
        depth = 0
        while len(active):
            labels = data[np.minimum(active + depth, len(data) - 1)]
            units = trie[nodes ^ labels]
            matched = (units & 0x800000FF == labels) & (active + depth < len(data))
            active = active[matched]
            nodes = (nodes ^ labels ^ _child_offset(units))[matched]
            depth += 1
            has_leaf = units[matched] & 0x100 != 0
            for pos, value in zip(
                active[has_leaf].tolist(), trie[nodes[has_leaf]] & 0x7FFFFFFF
            ):
                rules[pos] = (
                    depth,
                    self._replacements[value : self._replacements.index(0, value)],
                )
        for symbol in self._symbols.finditer(text) if self._symbols else ():
            rules[symbol.start()] = len(symbol[1]), symbol[1]
        return rules


def _child_offset(units: np.ndarray) -> np.ndarray:
    return units >> 10 << ((units & 0x200) >> 6)


def _apply_normalisation_rules(
    text: bytes, starts: np.ndarray, rules: dict[int, tuple[int, bytes]]
) -> tuple[bytes, np.ndarray]:
    """Apply rules left to right, mapping each output byte to the start of its match or character."""
    char_offsets = starts.repeat(np.diff(starts, append=len(text)))
    parts, source_offsets, consumed = [], [], 0
    for pos, (length, replacement) in sorted(rules.items()):
        if pos >= consumed:
            parts += text[consumed:pos], replacement
            source_offsets += char_offsets[consumed:pos], np.full(
                len(replacement), pos, np.int32
            )
            consumed = pos + length
    return b"".join([*parts, text[consumed:]]), np.concatenate(
        [*source_offsets, char_offsets[consumed:]]
    )


def _collapse_spaces(
    normalized: bytes, source_offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Drop leading spaces, and those that follow a space from another source character."""
    data = np.frombuffer(normalized, np.uint8)
    is_space = data == ord(" ")
    is_run_start = np.diff(is_space, prepend=False) & is_space
    run_start = np.maximum.accumulate(np.where(is_run_start, np.arange(len(data)), 0))
    keep_mask = ~is_space | (
        (run_start > 0) & (source_offsets == source_offsets[run_start])
    )
    return data[keep_mask].tobytes(), source_offsets[keep_mask]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Parse a protobuf message into (field number, value) pairs with int or bytes values."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        start = pos
        while message[pos] > 0x7F:
            pos += 1
        pos += 1
        return sum((byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:pos]))

    while pos < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield number, message[pos - size : pos]
