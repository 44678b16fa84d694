"""Helpers for building small synthetic corpora that cover edge cases."""

from __future__ import annotations

import random
import re
import string

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS ",
    "nul\x00 no\xa0break\x1cand\x85next line 　 wide",
    "ÉCOLE École 😀 İ ß 你好",
]

# Column names that the operators use internally.
_INTERNAL_COLUMN_NAMES = (
    "block bucket copy count fingerprint found hash host ids key label length lot masked part rank "
    "copies low offsets phrase row_key s score shard spans start state subtree vector"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [name for name in _INTERNAL_COLUMN_NAMES if name not in df.columns]
    return df.withColumns(dict.fromkeys(extra_columns, F.lit("extra")))


def documents(spark, rows) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, *rows).repartition(3)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ko mi ru te lo an is"
) -> str:
    """Generate reproducible text with words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_corpus_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in (
        "documents",
        "benchmark",
        "pages",
        "conversations",
        "embeddings",
    ):
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection
