"""Readers for the twelve Parquet input tables and the derived views used in planning."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.errors import SchemaError
from redtag.keys import PRODUCT_KEYS, SLICE_KEYS
from redtag.session import run_in_parallel, configure_session
from redtag.sources import schemas
from redtag.sources.files import SMALL_TABLE_BYTES, HadoopFileSystem, coalesce_if_tiny

# Tables whose size doesn't grow with the product assortment.
_LOOKUP_TABLES = ("store_master", "merch_classes", "fiscal_weeks", "plan_setup")


class InputTables:
    """The input tables in a folder, each stored as a file or folder named ``<table>.parquet``.

    Tables are loaded lazily, using their declared schemas.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the full table, loading it on first access."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def with_table(self, name: str, df: DataFrame) -> InputTables:
        """Return a copy with one table replaced. Raises `SchemaError` as `check` does."""
        expected_schema = schemas.TABLES[name]
        if mismatches := list(
            schemas.find_schema_mismatches(expected_schema, df.schema, name)
        ):
            raise SchemaError("; ".join(mismatches))
        new_inputs = InputTables(self.spark, self.folder)
        new_inputs._opened = self._opened | {name: df.select(*expected_schema.names)}
        return new_inputs

    def check(self, names: Iterable[str] = schemas.TABLES) -> None:
        """Raise `SchemaError` if a declared column is missing from a table or has the wrong type.

        A plain read wouldn't catch this, because Spark fills missing columns with nulls.
        """

        def find_mismatches(name: str) -> list[str]:
            actual_schema = self.spark.read.parquet(self._path(name)).schema
            return list(
                schemas.find_schema_mismatches(
                    schemas.TABLES[name], actual_schema, name
                )
            )

        errors = run_in_parallel(
            self.spark, *(partial(find_mismatches, name) for name in names)
        )
        if any(errors):
            raise SchemaError("; ".join(chain.from_iterable(errors)))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _open(self, name: str) -> DataFrame:
        path = self._path(name)
        df = self.spark.read.schema(schemas.TABLES[name]).parquet(path)
        if (
            name in _LOOKUP_TABLES
            and HadoopFileSystem(self.spark, path).size(path) <= SMALL_TABLE_BYTES
        ):
            # Spark can group and join a known single-partition table without a shuffle.
            return df.coalesce(1)
        return df if name == "geo_prod" else coalesce_if_tiny(df)

    def setup(self, record_type: str) -> DataFrame:
        """Return setup records of one type, such as ``"parameter_rule"``, with their setup_id."""
        records = self.table("plan_setup").filter(f"{record_type} IS NOT NULL")
        return records.selectExpr("setup_id", f"{record_type}.*")

    @cached_property
    def snapshots(self) -> DataFrame:
        """All weekly snapshots, with ``loc`` renamed to ``store`` to match the other tables."""
        return self.table("geo_prod").withColumnRenamed("loc", "store")

    def snapshot(self, snapshot_date: date) -> DataFrame:
        """Return the snapshot for the given date."""
        return self.snapshots.filter(F.col("snapshot_dt") == snapshot_date)

    @cached_property
    def styles(self) -> DataFrame:
        """One row per style, with its hierarchy columns and exclusion flag."""
        df = self.table("item_master").filter("item_level = 'STYLE'")
        return df.selectExpr(
            "item AS style", "chain_id", "dept", "class", "mdo_exclude"
        )

    @cached_property
    def skus(self) -> DataFrame:
        """One row per SKU, with its product keys and SKU-level hierarchy columns."""
        df = self.table("item_master").filter("item_level = 'SKU'")
        return df.drop("item_level", "repl_ind", "mdo_exclude")

    @property
    def stores(self) -> DataFrame:
        """One row per store or warehouse."""
        return self.table("store_master")

    @property
    def classes(self) -> DataFrame:
        """One row per department and class."""
        return self.table("merch_classes")

    @property
    def calendar(self) -> DataFrame:
        """One row per fiscal week."""
        return self.table("fiscal_weeks")

    @cached_property
    def headers(self) -> DataFrame:
        """Non-archived plan headers from previous runs."""
        return self.table("plan_headers").filter("NOT archived").drop("archived")

    @cached_property
    def members(self) -> DataFrame:
        """Non-archived plan members from previous runs."""
        return self.table("plan_members").filter("NOT archived").drop("archived")

    @cached_property
    def header_archive(self) -> DataFrame:
        """Archived plan headers, without the pricing policy columns."""
        return (
            self.table("plan_headers")
            .filter("archived")
            .select(*schemas.HEADER_ARCHIVE_COLUMNS)
        )

    @cached_property
    def member_archive(self) -> DataFrame:
        """Archived plan members, without the cluster group column."""
        return (
            self.table("plan_members")
            .filter("archived")
            .select(*schemas.MEMBER_ARCHIVE_COLUMNS)
        )

    @cached_property
    def holds(self) -> DataFrame:
        """Product-store pairs excluded from new plans until their end_dt."""
        return (
            self.table("plan_marks")
            .filter("kind = 'HOLD'")
            .select(*schemas.HOLD_COLUMNS)
        )

    @cached_property
    def move_queue(self) -> DataFrame:
        """Seasonal products queued to be moved into FAB plans."""
        return (
            self.table("plan_marks")
            .filter("kind = 'MOVE'")
            .select(*PRODUCT_KEYS, *SLICE_KEYS)
        )
