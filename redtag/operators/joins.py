"""Join helpers that handle skewed keys.

Fact tables are joined to two kinds of dimension. Rules, calendars, stores and classes don't grow
with the assortment, and are broadcast after a size check. Styles, products and plans do grow; they
are reduced to one row per key and joined with `lookup`. Only their key sets are broadcast, and only
after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import all_present
from redtag.sources.files import SMALL_TABLE_BYTES, get_size_bytes
from redtag.sources.scratch import materialize

_SMALL_TABLE_MAX_FILES = 64

# Memory limit for a broadcast key set, and the overhead per entry.
_SHORT_LIST_BYTES, _ENTRY_BYTES = 128 << 20, 48


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's source files are small; otherwise let Spark choose.

    Spark estimates a join's size as the product of its inputs, so it overestimates a table built
    from two tiny ones and would shuffle the fact table before learning the actual size.
    """
    is_small = get_size_bytes(table, _SMALL_TABLE_MAX_FILES) <= SMALL_TABLE_BYTES
    return F.broadcast(table) if is_small else table


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether the session allows broadcasts and the key set is small enough for one.

    Spark estimates the size from the files of the entire source table, and corrects it only after
    shuffling the other side. So unless those files are small, the key set is measured first.
    """
    if keys.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    if get_size_bytes(keys, _SMALL_TABLE_MAX_FILES) <= SMALL_TABLE_BYTES:
        return True
    lengths = (
        f"nvl(octet_length({name}), 0)"
        for name, dtype in keys.dtypes
        if dtype == "string"
    )
    entry_size_sql = " + ".join((str(_ENTRY_BYTES + 8 * len(keys.columns)), *lengths))
    return (
        keys.selectExpr(f"nvl(sum({entry_size_sql}), 0)").first()[0]
        <= _SHORT_LIST_BYTES
    )


def select_join_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select stored rows' keys for `filter_by_keys`. Broadcast small sets to avoid a shuffle."""
    distinct_keys = rows.select(*keys).distinct()
    return (
        F.broadcast(distinct_keys)
        if can_broadcast_keys(distinct_keys)
        else rows.select(*keys)
    )


def split_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, into candidates for a join with ``other`` and the rest.

    The candidates include every row with a null-safe key match in ``other``, and may include false
    positives. If the key set can't be broadcast, all rows are candidates. ``keys`` may be coarser
    than the actual join keys.
    """
    hash_col = key_hash(rows, keys)
    other_hashes = other.select(hash_col.alias("_listed")).distinct()
    if not can_broadcast_keys(other_hashes):
        return rows, rows.limit(0)
    join = partial(rows.join, F.broadcast(other_hashes), hash_col == F.col("_listed"))
    return join("left_semi"), join("left_anti")


def join_small(
    left: DataFrame, right: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two lookup tables. On single partitions, this saves a broadcast job."""
    return left.join(right.hint("merge"), on, how)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_alike: bool = False,
) -> DataFrame:
    """Join rows to a table with few rows per key, in a way that lets Spark split hot keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    A table just aggregated by the join key doesn't, so a plain join would send all rows of a hot
    key to one task. Null-safe equality hashes differently, which forces a separate shuffle of the
    table. Spark still broadcasts the table if it is small enough.

    Null keys never match unless ``nulls_alike`` is set.
    """
    if not nulls_alike:
        table = table.filter(all_present(keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    keys_match = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined = rows.join(table.withColumnsRenamed(aliases), F.expr(keys_match), how)
    return joined.drop(*aliases.values())


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, including rows with a null key."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a non-null ``flag`` column indicating whether each row's key exists in ``other``."""
    flagged_keys = other.select(*keys).distinct().withColumn(flag, F.lit(True))
    return lookup(rows, flagged_keys, keys).withColumn(
        flag, F.expr(f"{flag} IS NOT NULL")
    )


def count_found(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Add a ``count`` column with the number of matching rows in ``other``, or 0 if none."""
    counts = other.groupBy(*keys).agg(F.count("*").alias(count))
    return lookup(rows, counts, keys).withColumn(count, F.expr(f"coalesce({count}, 0)"))


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, cast to their types in ``rows`` so both sides of a join hash consistently."""
    schema = rows.schema
    return F.xxhash64(*(F.col(key).try_cast(schema[key].dataType) for key in keys))


def filter_by_keys(
    rows: DataFrame, other: DataFrame, condition: str = "true"
) -> DataFrame:
    """Semi-join a large stored table to the stored table ``other``, where few rows will match.

    The join keys are the columns common to both tables, and null keys never match. A match must
    also satisfy ``condition``, which may reference the remaining columns of either table.

    If the key set is too large to broadcast, Spark builds a Bloom filter from it and drops nearly
    all non-matching rows in the scan, before the shuffle. It builds one filter per join key, hence
    the single hash, and only if the keys are read through a comparison, hence the always-true
    predicate. A single numeric key also sorts fastest. The original keys are then compared exactly
    using range predicates, since an equality would become another join key.
    """
    keys = [name for name in other.columns if name in rows.columns]
    other = other.filter(f"{all_present(keys)} AND hash({keys[0]}) >= {-1 << 31}")
    hash_col = key_hash(rows, keys)
    aliases = {key: f"_wanted_{key}" for key in keys}
    other = other.withColumn("_wanted", hash_col).withColumnsRenamed(aliases)
    keys_match = " AND ".join(
        f"{key} >= {alias} AND {key} <= {alias}" for key, alias in aliases.items()
    )
    join_condition = (
        (hash_col == F.col("_wanted")) & F.expr(keys_match) & F.expr(condition)
    )
    return rows.join(other, join_condition, "left_semi")


def many_to_many_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    pairs_per_task: int = 1_000_000,
) -> DataFrame:
    """An inner join in which a key may have many distinct rows on both sides.

    Spark splits hot keys by the bytes that go in, and would miss one that only multiplies. So keys
    are counted first. The rows of one with too many pairs are dealt into shares, and each share
    meets its own copy of the table's rows. Both sides are read twice.
    """
    tagged_keys = rows.selectExpr(*keys, "true AS ours").union(
        table.selectExpr(*keys, "false")
    )
    num_salts_sql = (
        f"ceil(count_if(ours) / {pairs_per_task} * greatest(count_if(NOT ours), 1))"
    )
    skewed_keys = (
        tagged_keys.groupBy(*keys)
        .agg(F.expr(f"least({num_salts_sql}, count_if(ours)) AS _shares"))
        .filter("_shares > 1")
    )
    skewed_keys = broadcast_if_small(materialize(skewed_keys, "crowded_keys"))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.filter(all_present(keys)).join(
            skewed_keys, list(keys), "left"
        )
        salted = with_salt_counts.withColumn("_share", F.expr(salt_sql)).drop("_shares")
        return salted.repartition(num_partitions, *keys, "_share")

    row_salt = f"pmod(xxhash64({', '.join(rows.columns)}), coalesce(_shares, 1))"
    all_salts = "explode(sequence(0L, coalesce(_shares, 1) - 1))"
    return (
        add_salt(rows, row_salt)
        .join(add_salt(table, all_salts), [*keys, "_share"])
        .drop("_share")
    )
