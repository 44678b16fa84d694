"""Mine collocations (strongly associated word sequences) for each language in a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.llm.phrase_counts import count_frequent_phrases
from redtag.operators.joins import lookup
from redtag.operators.numbering import number_rows
from redtag.session import configure_session
from redtag.sources.scratch import materialize


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    top_k: int = 2000,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return the ``top_k`` most cohesive phrases of two to ``max_words`` words per language.

    See `count_frequent_phrases` for the definition of a phrase and edge case handling, and
    `rank_collocations` for the output schema.
    """
    configure_session(docs.sparkSession)
    counts = materialize(
        count_frequent_phrases(docs, min_count, max_words), "frequent-phrases"
    )
    return rank_collocations(counts, top_k, subsumption_percent)


def rank_collocations(
    counts: DataFrame, top_k: int = 2000, subsumption_percent: int = 50
) -> DataFrame:
    """Score and rank frequent multi-word phrases.

    A phrase with count ``a`` is split into two subphrases with counts ``l`` and ``r``. Its
    ``score`` is the minimum of a^2 / (l * r) over all splits, computed exactly and truncated to
    integer millionths; ties use the first split. A phrase is dropped if a single longer frequent
    phrase contains it and has at least ``subsumption_percent`` percent of its count.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, the language's word count ``n``,
    and ``score``. Ties on score are broken by descending count, then by phrase in byte order.
    """
    candidates = counts.filter(F.col("phrase").contains(" ")).selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    unsubsumed = lookup(
        candidates, _max_superphrase_counts(candidates), ["lang", "phrase"]
    ).filter(f"longer IS NULL OR 100BD * longer < {subsumption_percent}BD * a")
    order_by = [F.desc("score"), F.desc("a"), "phrase"]
    top_phrases = number_rows(
        _find_weakest_splits(unsubsumed, counts), ["lang"], order_by
    ).filter(f"row_no <= {top_k}")
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    return lookup(top_phrases, totals, ["lang"]).selectExpr(
        "lang", "row_no AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _max_superphrase_counts(candidates: DataFrame) -> DataFrame:
    """Return the count of each phrase's most frequent superphrase.

    Only one-word extensions need checking, since adding words cannot increase the count.
    """
    subphrases_expr = (
        "array(slice(words, 1, size(words) - 1), slice(words, 2, size(words)))"
    )
    return (
        candidates.filter("size(words) > 2")
        .selectExpr("lang", "a", f"explode({subphrases_expr}) AS inner_words")
        .groupBy("lang", F.array_join("inner_words", " ").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each candidate phrase.

    Subphrases of a frequent phrase are also frequent, so ``counts`` contains all of them.
    """
    splits = candidates.withColumn("k", F.expr("explode(sequence(1, size(words) - 1))"))
    for side, index_expr in {"l": "k", "r": "k - size(split(phrase, ' '))"}.items():
        subphrase_counts = counts.selectExpr(
            "lang", "phrase AS part", f"count AS {side}"
        )
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        splits = lookup(splits, subphrase_counts, ["lang", "part"], "inner")
    count, left_count, right_count = (f"CAST({name} AS DECIMAL(18))" for name in "alr")
    return (
        splits.withColumn(
            "score",
            F.expr(f"{count} * {count} * 1000000 div ({left_count} * {right_count})"),
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
