"""Predefined reports over a directory of corpus tables, using production settings.

Each report applies one operator to a full table and reduces the resulting texts, spans or ids to
digests that are cheap to store and compare between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.llm.chat import (
    ChatTemplate,
    format_conversations,
    parse_turns,
    merge_conversation_parts,
)
from redtag.llm.collocations import mine_collocations
from redtag.llm.columns import in_fold
from redtag.llm.decontamination import find_contamination
from redtag.llm.hard_negatives import mine_hard_negatives
from redtag.llm.language import identify_languages, train_language_classifier
from redtag.llm.main_text import extract_main_text
from redtag.llm.packing import pack_documents
from redtag.llm.personal_data import find_personal_data
from redtag.llm.personal_kinds import KINDS
from redtag.llm.pieces import PieceCodec, sha256_of_ints
from redtag.llm.scoring import score_documents, train_language_model
from redtag.llm.simhash import group_near_duplicates
from redtag.llm.substrings import remove_repeated_passages


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_classifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the definite matches."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(spans, s -> s.kind = '{kind.name}'))) AS n_{kind.name}"
        for kind in KINDS
        if kind.definite
    )
    return find_personal_data(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans('filter(spans, s -> s.definite)')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and report each chunk's position and checksum."""
    return with_checksums(
        pack_documents(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def with_checksums(packed: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed chunk's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's log probability under models trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap and a digest of the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlap = find_contamination(docs, benchmark)
    return overlap.select(
        "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `chat_digests` on the conversations table."""
    return chat_digests(read_table(spark, data_dir, "conversations"))


def chat_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the re-parsed turns and the text included in the loss.

    ``valid`` and ``complete`` come from the state machine that validates turn order.
    """
    loss_segments = F.filter("segments", lambda segment: segment["loss"])
    loss_texts = F.transform(
        loss_segments, lambda segment: template.unescape(segment["text"])
    )
    turns_sql = r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
    return (
        merge_conversation_parts(format_conversations(turns, template))
        .withColumn("formatted", F.array_join("segments.text", ""))
        .withColumn("trained", F.array_join(loss_texts, ""))
        .withColumn("turns", parse_turns(F.col("formatted"), template))
        .selectExpr(
            "conv_id",
            "bigint(size(turns)) AS n_turns",
            f"sha2({turns_sql}, 256) AS turns_sha256",
            "bigint(length(trained)) AS loss_chars",
            "sha2(trained, 256) AS loss_sha256",
            "bigint(length(formatted)) AS formatted_chars",
            "valid",
            "complete",
        )
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and report its length in characters."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduped.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 two- or three-word collocations for each language."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report digests of each document's SentencePiece ids, decoded text and token offsets."""
    codec = PieceCodec(spark)
    return codec.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256_of_ints("ids").alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
        sha256_of_ints("offsets").alias("offsets_sha256"),
    )


def training_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine triples for every 50th embedding: five positives, each with three hard negatives."""
    return mine_hard_negatives(read_table(spark, data_dir, "embeddings"))
