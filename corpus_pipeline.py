"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the corpus table directory. All
stages except the last preserve their input columns, including extra ones. Empty input produces
empty output, and texts are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from redtag.llm.columns import row_key, unique_column_name
from redtag.llm.decontamination import find_contamination
from redtag.llm.language import predict_language, train_language_classifier
from redtag.llm.packing import pack_documents
from redtag.llm.personal_data import mask_spans, detect_pii_spans, train_span_classifier
from redtag.llm.queries import read_table, with_checksums
from redtag.llm.simhash import group_near_duplicates
from redtag.operators.joins import broadcast_if_small
from redtag.sources.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below `MIN_LANGUAGE_SCORE`.

    The classifier is trained on rows with a ``lang`` label and applied to all rows. If no rows are
    labeled, every text containing a letter is kept. Duplicate rows and null ids are preserved.
    """
    model = train_language_classifier(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(predict_language(spark, model)["score"] >= MIN_LANGUAGE_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping exactly one row with the lowest id per group.

    Null and empty texts form one group. A row with a null id is kept only if its group has no
    non-null id. Ties on id and text are broken by sorting the remaining columns as JSON.
    """
    key_col, tiebreak_col, row_num_col = (
        unique_column_name(docs, name) for name in ("row_key", "rest", "copy")
    )
    canonical_keys = (
        group_near_duplicates(docs)
        .filter("keep")
        .select(F.col("row_key").alias(key_col))
    )
    # Materialized keys have nullable fields. Cast now, as a cast in the join would reshuffle texts.
    key_expr = row_key().cast(canonical_keys.schema[key_col].dataType)
    return (
        docs.withColumns(
            {
                key_col: key_expr,
                tiebreak_col: F.to_json(F.struct("*").dropFields("text")),
            }
        )
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreak_col)),
        )
        .filter(F.col(row_num_col) == 1)
        .join(canonical_keys.distinct(), key_col, "left_semi")
        .drop(key_col, tiebreak_col, row_num_col)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the ``benchmark`` table.

    Null and empty texts are kept. Each row is evaluated on its own text, regardless of its id.
    """
    key_col = unique_column_name(docs, "row_key")
    contamination = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), name_items=False
    )
    contaminated_keys = (
        contamination.filter("contaminated")
        .select(F.col("row_key").alias(key_col))
        .distinct()
    )
    contaminated_keys = broadcast_if_small(
        materialize(contaminated_keys, "contaminated")
    )
    return docs.join(contaminated_keys, row_key() == F.col(key_col), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its entity type, and update ``n_chars`` where the text changed.

    No rows are dropped. Rows with no PII or with null text are unchanged.
    """
    masked_col = unique_column_name(docs, "masked")
    text = F.col("text")
    spans = detect_pii_spans(train_span_classifier(docs))
    updates = {"text": F.col(masked_col)}
    if "n_chars" in docs.columns:
        length = F.length(masked_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(F.col(masked_col) != text, length).otherwise(
            F.col("n_chars")
        )
    return (
        docs.withColumn(masked_col, mask_spans(text, spans))
        .withColumns(updates)
        .drop(masked_col)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Every row is packed, regardless of its id. A null or empty text yields only the end token.
    """
    return with_checksums(pack_documents(docs))


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
