"""The email address in these documents is synthetic test data."""

import re
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from redtag.llm.tokens import default_tokenizer_file
from redtag.sources.scratch import materialize
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, create_df, values

BENCHMARK_TEXT = generate_text(900, 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = create_df(
        spark, "item_id long, text string", (1, BENCHMARK_TEXT), (None, None)
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_applies_each_stage_and_preserves_clean_documents(spark, folder, monkeypatch):
    clean = [(n, generate_text(n, 80), "ba", "web", 7) for n in range(10)]
    clean += [
        (n, generate_text(n, 80, "жа жи да ди ну ро"), "zh", None, None)
        for n in range(10, 20)
    ]
    clean += [
        (20, generate_text(20, 30_000), None, None, None),
        (None, generate_text(21, 50), "ba", "web", 1),
    ]
    pii_row = (30, f"{generate_text(30, 40)} jo@example.org", "ba", "web", 0)
    masked_text = f"{generate_text(30, 40)} [EMAIL]"
    no_language = [(40, None, "ba"), (41, "", "ba"), (42, "12 34 !!", "zh")]
    duplicates = [
        clean[0],
        (50, clean[1][1].upper(), "ba"),
        (51, clean[20][1] + " more", "ba"),
    ]
    rows = [
        *clean,
        pii_row,
        *no_language,
        *duplicates,
        (60, f"{generate_text(60, 90)} {BENCHMARK_TEXT}", "ba"),
    ]
    docs = documents(spark, rows)
    docs.write.parquet(f"{folder}/documents.parquet")

    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "materialize",
        lambda df, name: stage_outputs.setdefault(name, materialize(df, name)),
    )
    pieces = corpus_pipeline.run(spark, folder).collect()
    filtered, deduplicated, decontaminated, masked = (
        stage_outputs[n] for n, _ in corpus_pipeline.STAGES[:4]
    )
    assert all(
        df.columns == docs.columns
        for df in (filtered, deduplicated, decontaminated, masked)
    )
    assert values(filtered, "doc_id") == [0, *range(21), 30, 50, 51, 60, None]
    assert values(deduplicated, "doc_id") == [*range(21), 30, 60, None]
    assert values(decontaminated, "doc_id") == [*range(21), 30, None]
    expected = [*clean, (30, masked_text, "ba", "web", len(masked_text))]
    assert_same_rows(masked, documents(spark, expected))

    ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == {row[0]: row[1] for row in expected}


@pytest.mark.usefixtures("without_broadcasts")
def test_drop_near_duplicates_shuffles_text_once_and_breaks_ties(spark, folder, capsys):
    schema = "doc_id long, text string, rest string, row_key string, copy array<int>"
    tied_rows = [(1, generate_text(1, 60), rest, "own", [1]) for rest in "cbad"]
    unique_row = (3, generate_text(3, 60), None, None, None)
    docs = materialize(
        create_df(spark, schema, *tied_rows, (2, generate_text(1, 60)), unique_row),
        "documents",
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, folder)

    deduplicated.explain("formatted")
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert sum("text#" in columns for columns in shuffle_inputs) == 1
    assert deduplicated.columns == docs.columns
    assert sorted(map(tuple, deduplicated.collect())) == [tied_rows[2], unique_row]


def test_language_filter_without_labels_keeps_texts_containing_letters(spark, folder):
    docs = documents(spark, [(1, "some words"), (2, "123"), (3, None)])
    assert values(
        corpus_pipeline.keep_identified_languages(spark, docs, folder), "doc_id"
    ) == [1]


def test_empty_input_returns_no_pieces(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
