import json
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from redtag.llm.packing import assemble_sequences, pack_documents, plan_packs
from redtag.llm.queries import with_checksums
from redtag.llm.tokens import (
    default_tokenizer_file,
    tokenize_into_pieces,
    widen_to_uint32,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())

    def encode(text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return np.array([*ids, 0], "<u4").tobytes()

    return encode


def sum_contiguous_lengths(intervals):
    """Assert that (start, length) intervals are contiguous from 0 and return their total length."""
    position = 0
    for start, length in sorted(intervals):
        assert start == position and length > 0
        position += length
    return position


def test_assigns_longest_pieces_first_to_shortest_pack():
    placements = plan_packs({7: 2, 5: 1, 3: 3, 2: 1}, capacity=10, max_padding=0.5)
    assert [(p.length, p.copies, p.first_sequence, p.offset) for p in placements] == [
        (7, 2, 0, 0),
        (5, 1, 2, 0),
        (3, 1, 2, 5),
        (3, 2, 0, 7),
        (2, 1, 2, 8),
    ]


def test_splits_pieces_to_limit_padding():
    placements = plan_packs({600: 10**12}, capacity=1024, max_padding=0.01)
    num_sequences = max(p.first_sequence + p.copies for p in placements)
    assert len(placements) < 1000 and 600 * 10**12 / (1024 * num_sequences) >= 0.99


@given(
    st.dictionaries(st.integers(1, 16), st.integers(1, 9)),
    st.sampled_from([0, 0.1, 0.9]),
)
def test_plan_places_every_token_exactly_once(histogram, max_padding):
    pieces = defaultdict(list)
    packs = defaultdict(list)
    for slot in plan_packs(histogram, 16, max_padding):
        for i in range(slot.copies):
            pieces[slot.length, slot.first_rank + i].append((slot.skipped, slot.taken))
            packs[slot.first_sequence + i].append((slot.offset, slot.taken))
    assert {
        key: sum_contiguous_lengths(intervals) for key, intervals in pieces.items()
    } == {
        (length, rank): length
        for length, count in histogram.items()
        for rank in range(count)
    }
    assert all(
        0 < sum_contiguous_lengths(packs[pack_id]) <= 16
        for pack_id in range(len(packs))
    )


def test_token_ids_match_reference_tokenizer(spark, ids_of):
    rng = random.Random(4)
    fragments = [*"  \n\t'aAs1.,Жé€😀\xa0\x85 　  ᠎\x1f", "'ll", ".\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(1, 40_000)]),
        (None, "no id"),
        (None, "no id"),
    ]
    pieces = tokenize_into_pieces(documents(spark, rows), max_length=1 << 20)
    actual = pieces.select("doc_id", widen_to_uint32(pieces.ids, pieces.length))
    assert_same_rows(actual, [(doc_id, ids_of(text)) for doc_id, text in rows])


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i, i % 50) for i in range(150)),
        *[generate_text(1, 17)] * 90,
    ]
    rows = list(enumerate([*texts, " a" * 63, " a" * 64, generate_text(2, 3000)]))
    packed = with_checksums(pack_documents(documents(spark, rows), capacity=64))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    by_document = defaultdict(bytes)
    by_sequence = defaultdict(list)
    for piece in sorted(packed.collect()):
        ids = sequences[piece.sequence_id][4 * piece.offset :][: 4 * piece.length]
        assert zlib.crc32(ids) == piece.ids_crc32
        assert len(by_document[piece.doc_id]) == 4 * piece.start
        assert len(ids_of(rows[piece.doc_id][1])) == 4 * piece.doc_tokens
        by_document[piece.doc_id] += ids
        by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    assert by_document == {doc_id: ids_of(text) for doc_id, text in rows}
    lengths = [
        sum_contiguous_lengths(by_sequence[seq_id]) for seq_id in range(len(sequences))
    ]
    assert max(lengths) == 64 and sum(lengths) >= 0.99 * 64 * len(lengths)
    repacked = pack_documents(documents(spark, rows[::-1]).coalesce(1), capacity=64)
    assert_same_rows(with_checksums(repacked), packed)


@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, "")]])
def test_empty_texts_and_tables(spark, rows):
    packed = pack_documents(documents(spark, rows)).select(
        "sequence_id", "offset", "ids"
    )
    assert_same_rows(packed, [(0, offset, bytes(4)) for offset in range(len(rows))])


def test_rejects_tokenizer_with_normalizer(spark, tmp_path):
    config = json.loads(Path(default_tokenizer_file()).read_text(encoding="utf-8"))
    tokenizer_path = tmp_path / "tokenizer.json"
    tokenizer_path.write_text(
        json.dumps(config | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(documents(spark, []), str(tokenizer_path))
