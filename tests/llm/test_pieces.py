import hashlib
import os
import struct
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from redtag.llm import queries
from redtag.llm.piece_model import PieceModel
from redtag.llm.pieces import PieceCodec, explode_piece_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_corpus_database,
    documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df

MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()

# Characters that normalization removes, composes, expands or maps to spaces, plus ordinary ones.
ALPHABET = [*" \t\n\x00\x01aAẹ́ﬁ①㍿¨▁　​ｶﾞ각😀𒀀ß<>", "<ﬁ>"]


def encode_protobuf_field(field_number, value):
    def encode_varint(n):
        return (
            bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7) if n > 0x7F else bytes([n])
        )

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def with_normalizer_spec(rule_name, model=MODEL, dummy=1, collapse=1):
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    return model + encode_protobuf_field(
        3,
        spec
        + encode_protobuf_field(3, dummy)
        + encode_protobuf_field(4, collapse)
        + encode_protobuf_field(5, 1),
    )


def piece(spelling, kind=1, score=-1.0):
    return encode_protobuf_field(
        1,
        encode_protobuf_field(1, spelling.encode())
        + struct.pack("<Bf", 0x15, score)
        + encode_protobuf_field(3, kind),
    )


# The stock vocabulary with different normalizers, and a synthetic unigram model without byte fallback.
MODELS = {
    "stock": MODEL,
    "nfkc": with_normalizer_spec("nmt_nfkc"),
    "folded, spaces kept": with_normalizer_spec("nmt_nfkc_cf", dummy=0, collapse=0),
    "own symbol": with_normalizer_spec("nfkc") + piece("<ﬁ>", kind=4),
    "space as suffix": with_normalizer_spec("nmt_nfkc")
    + encode_protobuf_field(2, encode_protobuf_field(24, 1)),
    "unigram": with_normalizer_spec(
        "nmt_nfkc",
        b"".join([piece("<unk>", 2), *map(piece, ["▁", "a", "f", "i", "fi", "a▁a"])]),
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_normalized_text_and_offsets_match_sentencepiece(name):
    model = PieceModel(MODELS[name])
    reference = SentencePieceProcessor(model_proto=MODELS[name])

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.sampled_from(ALPHABET), max_size=12).map("".join).map(str.encode)
    )
    def assert_matches_reference(text):
        normalized, offsets = model.normalize(text)
        expected, expected_offsets = reference.normalize(text, with_offsets=True)
        assert normalized == expected
        assert not normalized or offsets.tolist() == expected_offsets

    assert_matches_reference()


@pytest.mark.parametrize("name", MODELS)
def test_ids_spans_and_decoded_text_match_sentencepiece(spark, tmp_path, name):
    (tmp_path / "own.model").write_bytes(MODELS[name])
    codec = PieceCodec(spark, str(tmp_path / "own.model"))
    reference = SentencePieceProcessor(model_proto=MODELS[name])
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(ALPHABET),
        " ".join(ALPHABET),
        "  a a" + " " * 40 + "▁▁ <s>\r ﬁ ",
    ]
    texts += [generate_text(1, 3000), "x" * 5000]
    expected = []
    for doc_id, text in enumerate(texts):
        mapping = reference.encode_as_offset_mapping((text or "").encode())
        expected += [
            (doc_id, position, token_id, *span, reference.decode([token_id]))
            for position, (token_id, span) in enumerate(
                zip(mapping["ids"], mapping["offsets"])
            )
        ]
    encoded = codec.encode(
        documents(spark, enumerate(texts)), add_bos=False, add_eos=False
    )
    spans = explode_piece_spans(encoded).selectExpr("*", "array(id) AS ids")
    assert_same_rows(spans.withColumn("ids", codec.decode("ids")), expected)


def test_spans_cover_full_text_of_edge_case_and_long_documents(spark):
    long_text = generate_text(2, 500_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, "one"),
        (9, long_text),
    ]
    codec = PieceCodec(spark)
    actual = (
        codec.encode(documents(spark, rows))
        .withColumn("text", codec.decode("ids"))
        .collect()
    )
    assert_same_rows(
        [(row.doc_id, row.text) for row in actual], [(i, t or "") for i, t in rows]
    )
    for row in actual:
        data = row.text.encode()
        assert (row.ids[0], row.ids[-1], len(row.offsets)) == (1, 2, len(row.ids) + 1)
        assert b"".join(data[start:end] for start, end in pairwise(row.offsets)) == data
    assert codec.encode(documents(spark, [])).collect() == []


def test_replaces_invalid_utf8_and_skips_unknown_ids(spark):
    codec = PieceCodec(spark)
    # Intentionally invalid UTF-8.
    encoded = codec.encode(spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text"))
    assert_same_rows(encoded.select(codec.decode("ids")), [("a\ufffdb",)])
    ids = create_df(
        spark, "ids array<int>", (None,), ([],), ([264, None, -5, 99_999, 287],)
    )
    assert_same_rows(ids.select(codec.decode("ids")), [("",), ("",), ("a b",)])


def test_round_trip_report_matches_sentencepiece_on_sample_data(spark, sample_dir):
    reference = SentencePieceProcessor(model_proto=MODEL)
    expected = []
    for doc_id, text in (
        create_corpus_database(sample_dir)
        .sql("SELECT #1, #2 FROM documents")
        .fetchall()
    ):
        ids = reference.encode(text, add_bos=True, add_eos=True)
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids).encode(),
        )
        digests = (hashlib.sha256(data).hexdigest() for data in (packed, decoded))
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(
        queries.piece_round_trip(spark, sample_dir).drop("offsets_sha256"), expected
    )
