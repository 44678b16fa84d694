"""Score documents with a byte-level PPM model and a word unigram baseline.

Both models are trained on the full training corpus and stored as DataFrames without pruning. For
scoring, documents are partitioned into blocks of bounded size, one per task. Each block's distinct
words and n-grams are joined to the model tables, so a task loads only the entries it needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from redtag.llm.columns import to_utf8
from redtag.llm.ppm import BOUNDARY, MAX_ORDER, ContextTrie, extract_byte_ngrams
from redtag.llm.repeats import apply_to_distinct_rows
from redtag.llm.tasks import choose_num_blocks, lengths_to_offsets, slices
from redtag.operators.joins import lookup
from redtag.session import run_in_parallel, configure_session
from redtag.sources.scratch import materialize

_SLICE_BYTES = 2 << 20
_MAX_PENDING_KEYS = 1 << 20

# Maps texts to a flat array of keys and the offsets at which each text's keys start.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class LanguageModel:
    """A PPM context trie and a unigram table with the ``count`` of each token (``key``)."""

    trie: ContextTrie
    token_counts: DataFrame
    total_tokens: int
    distinct_tokens: int


def train_language_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train the PPM model, with contexts of up to ``order`` bytes, and the unigram model.

    ASCII letters are lowercased. Tokens are split on ASCII whitespace, with one end-of-text token
    per text. Duplicate rows are all counted, and null text is treated as empty. Empty input yields
    a uniform distribution over bytes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    texts = docs.select(to_utf8().alias("text"))

    def count_by_key(keys_of: KeyExtractor, key_type: str) -> DataFrame:
        partials = texts.mapInArrow(
            partial(_count_keys, keys_of), f"key {key_type}, count long"
        )
        return partials.groupBy("key").agg(F.sum("count").alias("count"))

    ngram_counts = count_by_key(
        partial(_extract_ngrams, order), "long"
    ).withColumnRenamed("key", "gram")
    trie, token_counts = run_in_parallel(
        configure_session(docs.sparkSession),
        partial(ContextTrie.from_counts, ngram_counts, order),
        partial(materialize, count_by_key(_tokenize, "binary"), "tokens"),
    )
    total_tokens, distinct_tokens = token_counts.agg(
        F.sum("count"), F.count("*")
    ).first()
    return LanguageModel(trie, token_counts, total_tokens or 0, distinct_tokens)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: float = 0.1,
    block_bytes: int = 24 << 20,
) -> DataFrame:
    """Score each full text, including its end-of-text marker, under both models.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``n_known`` (seen in training),
    ``base_score`` (log10, unigram with additive ``smoothing``), ``score`` (log10, PPM) and
    ``bits_per_byte``, the PPM code length. Other input columns are ignored.

    Null or empty text is scored as just the end-of-text marker. Rows with null or duplicate ids are
    scored normally. Empty input yields an empty result.
    """
    configure_session(docs.sparkSession)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), to_utf8().alias("text")
    )
    score = partial(_score_texts, model, smoothing, block_bytes)
    return apply_to_distinct_rows(texts, "doc_id", score)


def _score_texts(
    model: LanguageModel, smoothing: float, block_bytes: int, texts: DataFrame
) -> DataFrame:
    # Common words and n-grams are looked up once per block, so tiny blocks inflate the shuffle.
    num_blocks = choose_num_blocks(texts, block_bytes, min_bytes=block_bytes // 16)

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_blocks, "block").groupBy("block")

    block_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks)).cast("int")
    blocks = group_by_block(texts.withColumn("block", block_id))
    get_ngrams = partial(_extract_ngrams, model.trie.order)

    def get_block_keys(keys_of: KeyExtractor, key_type: str) -> DataFrame:
        schema = f"block int, key {key_type}"
        return blocks.applyInArrow(lambda block: _distinct_keys(keys_of, block), schema)

    tokens = lookup(
        get_block_keys(_tokenize, "binary"), model.token_counts, ["key"], "inner"
    )
    ngrams = get_block_keys(get_ngrams, "long").withColumnRenamed("key", "gram")
    log_probabilities = model.trie.log_probabilities(ngrams.select("gram").distinct())
    model_entries = tokens.unionByName(
        lookup(ngrams, log_probabilities, ["gram"]), allowMissingColumns=True
    )
    log_total = math.log10(model.total_tokens + smoothing * (model.distinct_tokens + 1))
    return blocks.cogroup(group_by_block(model_entries)).applyInArrow(
        lambda block, entries: _score_block(
            block, entries, get_ngrams, smoothing, log_total
        ),
        "doc_id long, n_tokens long, n_known long, base_score double, score double, "
        "bits_per_byte double, copies long",
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    terminated = [
        (text.lower() + b" " + BOUNDARY).lstrip() for text in texts.to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(terminated, pa.binary()).view(pa.string())
    )
    return tokens.values.view(pa.binary()), lengths_to_offsets(
        pc.list_value_length(tokens).to_numpy()
    )


def _extract_ngrams(order: int, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    ngrams, offsets = extract_byte_ngrams(
        [text.lower() for text in texts.to_pylist()], order
    )
    return pa.array(ngrams), offsets


def _count_keys(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial key counts, pre-aggregated across slices in a bounded buffer."""

    def merge_counts(partials: list[pa.StructArray]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_struct_array(pa.chunked_array(partials)).group_by(
            "values", False
        )
        sums = grouped.aggregate([("counts", "sum")])
        return pa.table(
            {"key": sums["values"], "count": sums["counts_sum"]}
        ).to_batches()

    pending: list[pa.StructArray] = []
    for batch in slices(batches, _SLICE_BYTES):
        pending.append(keys_of(batch["text"])[0].value_counts())
        if sum(map(len, pending)) > _MAX_PENDING_KEYS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _distinct_keys(keys_of: KeyExtractor, block: pa.Table) -> pa.Table:
    batches = slices(block.to_batches(), _SLICE_BYTES)
    keys = pa.chunked_array(
        [keys_of(batch["text"])[0].unique() for batch in batches]
    ).unique()
    return pa.table({"block": pa.repeat(block["block"][0], len(keys)), "key": keys})


def _score_block(
    block: pa.Table,
    entries: pa.Table,
    get_ngrams: KeyExtractor,
    smoothing: float,
    log_total: float,
) -> pa.Table:
    token_counts = entries.select(["key", "count"]).drop_null().combine_chunks()
    ngram_log_probs = entries.select(["gram", "log_p"]).drop_null().combine_chunks()

    def lookup_values(keys: pa.Array, table: pa.Table) -> np.ndarray:
        return table[1].take(pc.index_in(keys, table[0])).fill_null(0).to_numpy()

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, token_offsets = _tokenize(batch["text"])
        counts = lookup_values(tokens, token_counts)
        token_log_probs = np.log10(counts + smoothing) - log_total
        ngrams, ngram_offsets = get_ngrams(batch["text"])
        log_p = np.add.reduceat(
            lookup_values(ngrams, ngram_log_probs), ngram_offsets[:-1]
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(token_offsets),
                "n_known": np.add.reduceat(
                    counts > 0, token_offsets[:-1], dtype=np.int64
                ),
                "base_score": np.add.reduceat(token_log_probs, token_offsets[:-1]),
                "score": log_p,
                "bits_per_byte": -log_p * math.log2(10) / np.diff(ngram_offsets),
                "copies": batch["copies"],
            }
        )

    return pa.Table.from_batches(
        map(score_batch, slices(block.to_batches(), _SLICE_BYTES))
    )
