"""Partitioning of product-store pairs by product, reused from the snapshot to the new members.

Pairs are shuffled once and stored in matching buckets. Tables joined to them later have few rows
per product, so only those tables are moved. Spark can't split a bucket or a window partition, so
skewed products are detected up front and sharded by store.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redtag.functions.conditions import all_present
from redtag.keys import PRODUCT_KEYS, SLICE_KEYS
from redtag.sources.bucketing import Bucketing
from redtag.sources.files import estimate_size_bytes
from redtag.sources.store import PART

SHARD = "shard"

_ROWS_PER_BUCKET, _MIN_BUCKETS = 250_000, 8
_ROWS_PER_SHARD, _MIN_SHARDS = 512, 8

# A snapshot row takes about ten bytes on disk, and over ten times that in a hash table.
_STORED_BYTES_PER_TASK, _MAX_TASKS = 8 << 20, 4096

# Types and seasons matching this pattern are used as is in directory names. Others are hashed.
_SAFE_NAME_PATTERN = "[A-Z0-9]{1,16}"


@dataclass(frozen=True, eq=False)
class ProductPartitioning:
    """A bucket count (``buckets``) and any skewed products with their shard counts (``crowded``).

    The default leaves the partitioning to Spark.
    """

    buckets: int | None = None
    crowded: DataFrame | None = None

    @classmethod
    def fitted_to(cls, *tables: DataFrame) -> ProductPartitioning:
        """Size a partitioning for the tables, with no more buckets than shuffle partitions.

        At most one product per partition is collected to the driver. Any remaining product has
        fewer rows than an average bucket and needs no sharding.
        """
        spark = tables[0].sparkSession
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        max_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
        top_counts = (
            reduce(DataFrame.union, (table.select(*PRODUCT_KEYS) for table in tables))
            .filter(all_present(PRODUCT_KEYS))
            .groupingSets([list(PRODUCT_KEYS), []], *PRODUCT_KEYS)
            .count()
            .filter(F.col("count") > _MIN_SHARDS * _ROWS_PER_SHARD)
            .orderBy(F.desc("count"), "style")
            .take(1 + max_buckets)
        )
        total = top_counts[0]["count"] if top_counts else 0
        num_buckets = min(
            max(total // _ROWS_PER_BUCKET, _MIN_BUCKETS) if total else 1, max_buckets
        )
        skewed = [
            (*product, min(row_count // _ROWS_PER_SHARD, _MIN_SHARDS * num_buckets))
            for *product, row_count in top_counts[1:]
        ]
        schema = "style long, colour long, shards int"
        return cls(
            num_buckets, spark.createDataFrame(skewed, schema) if skewed else None
        )

    @property
    def keys(self) -> list[str]:
        """The columns that pairs are bucketed by."""
        return list(PRODUCT_KEYS) if self.crowded is None else [*PRODUCT_KEYS, SHARD]

    def bucketing(self, *partitions: str) -> Bucketing:
        """Return the bucketing spec that preserves the partitioning from `deal` on write."""
        return Bucketing(self.keys, self.buckets, partitions)

    def product_bucketing(self, **bucketing_options: Sequence[str]) -> Bucketing:
        """Return the bucketing spec for rows partitioned with `by_product`."""
        return Bucketing(PRODUCT_KEYS, self.buckets, **bucketing_options)

    def by_product(self, df: DataFrame) -> DataFrame:
        """Repartition unskewed rows by product. Spark skips this if the partitioning matches."""
        return df.repartition(self.buckets, *PRODUCT_KEYS) if self.buckets else df

    def deal(
        self, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition rows into the buckets, first dropping those with a null product key.

        A skewed product may consist of many duplicates in a single store, so ``combine``
        pre-aggregates its rows. It must preserve their columns.
        """
        if self.buckets is None:
            return df
        df = df.filter(all_present(PRODUCT_KEYS))
        if self.crowded is not None:
            skewed = F.broadcast(self.crowded)
            join_keys = list(PRODUCT_KEYS)
            unskewed = df.join(skewed, join_keys, "left_anti").withColumn(
                SHARD, F.lit(0)
            )
            combined = combine(df.join(skewed, join_keys, "left_semi")).join(
                skewed, join_keys
            )
            sharded = combined.withColumn(
                SHARD, F.expr("pmod(hash(store), shards)")
            ).drop("shards")
            df = unskewed.unionByName(sharded)
        return df.repartition(self.buckets, *self.keys)

    def join(
        self, pairs: DataFrame, per_product: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join bucketed pairs, without reshuffling them, to a table with few rows per product."""
        if self.crowded is not None:
            per_product = (
                per_product.join(F.broadcast(self.crowded), list(PRODUCT_KEYS), "left")
                .withColumn(
                    SHARD, F.expr("explode(sequence(0, coalesce(shards, 1) - 1))")
                )
                .drop("shards")
            )
        return pairs.join(per_product, self.keys, how)

    def join_in_groups(
        self, pairs: DataFrame, per_group: DataFrame, store_groups: DataFrame
    ) -> DataFrame:
        """Join each pair to its product's rows for the cluster groups that contain its store."""
        return self.join(pairs, per_group).join(
            store_groups, store_groups.columns, "left_semi"
        )


def repartition_for_grouping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition stored rows to a target partition size for grouping by high-cardinality keys.

    Spark would otherwise partially aggregate each file split, which holds all its keys in memory
    and barely reduces the row count. The partition count is capped at `_MAX_TASKS` or the
    session's shuffle partition count, whichever is larger.
    """
    spark = df.sparkSession
    num_tasks = -(-estimate_size_bytes(df) // _STORED_BYTES_PER_TASK)
    if num_tasks <= 1:
        return df
    cores = spark.sparkContext.defaultParallelism
    max_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS)
    return df.repartition(min(-(-num_tasks // cores) * cores, max_tasks), *keys)


def get_partition_columns(df: DataFrame) -> list[str]:
    """Return whichever of the `SHARD` and `PART` columns are present in ``df``."""
    return [name for name in (SHARD, PART) if name in df.columns]


def partition_by_slice(df: DataFrame) -> DataFrame:
    """Add the slice's `PART` column and rebalance on it to write a few well-sized files each."""
    return df.withColumn(PART, slice_partition_name()).hint("rebalance", PART)


def slice_partition_name() -> Column:
    """Build a path-safe partition name that uniquely identifies a row's type and season."""
    pattern = rf"r'\A{_SAFE_NAME_PATTERN}\z'"
    exprs = (
        f"if({key} RLIKE {pattern}, {key}, coalesce(sha1({key}), '-'))"
        for key in SLICE_KEYS
    )
    return F.concat_ws("_", *map(F.expr, exprs))


def part_of_slice(values: Iterable[str]) -> str:
    """Return the `slice_partition_name` value for a single type and season."""
    return "_".join(
        (
            value
            if re.fullmatch(_SAFE_NAME_PATTERN, value)
            else hashlib.sha1(value.encode()).hexdigest()
        )
        for value in values
    )
