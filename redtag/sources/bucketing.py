"""Bucketed Parquet storage that preserves hash partitioning so readers can avoid a shuffle.

Spark only tracks bucketing metadata in its catalog, so each application registers the bucketed
folders it reads as external tables. The default in-memory catalog is discarded with the
application. In a persistent catalog, the tables are dropped at exit if the session is still active.
"""

from __future__ import annotations

import atexit
import hashlib
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from redtag.sources.files import HadoopFileSystem

_catalog_lock = threading.Lock()


@dataclass(frozen=True)
class Bucketing:
    """A table layout partitioned by ``partitions`` and hash-bucketed by ``keys``.

    Files are sorted by ``order``, so filters on those columns can skip most of each file.
    """

    keys: Sequence[str]
    buckets: int
    partitions: Sequence[str] = ()
    order: Sequence[str] = ()

    def write(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to an empty folder. Its partitioning should already match the buckets."""
        location = HadoopFileSystem(df.sparkSession, folder).qualified(folder)
        writer = df.write.bucketBy(self.buckets, *self.keys)
        if self.order:
            writer = writer.sortBy(*self.order)
        name = _table_name(df.sparkSession, location)
        partition_cols = list(self.partitions) or None
        writer.saveAsTable(name, "parquet", partitionBy=partition_cols, path=location)
        _drop_table_at_exit(df.sparkSession, name)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        """Read a bucketed folder written by any application, registering its table if needed."""
        location = HadoopFileSystem(spark, folder).qualified(folder)
        name = _table_name(spark, location)
        with _catalog_lock:
            if not spark.catalog.tableExists(name):
                escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
                partition_clause = (
                    f"PARTITIONED BY ({', '.join(self.partitions)})"
                    * bool(self.partitions)
                )
                spark.sql(
                    f"""CREATE TABLE {name} ({schema.toDDL()}) USING parquet {partition_clause}
                        CLUSTERED BY ({", ".join(self.keys)}) INTO {self.buckets} BUCKETS
                        LOCATION '{escaped_location}'"""
                )
                _drop_table_at_exit(spark, name)
                if self.partitions:
                    spark.catalog.recoverPartitions(name)
        return spark.table(name)


def _table_name(spark: SparkSession, location: str) -> str:
    """Build a per-application table name, as each drops its own tables from a shared catalog."""
    table_key = f"{spark.sparkContext.applicationId} {location}"
    return f"redtag_{hashlib.sha1(table_key.encode()).hexdigest()}"


def _drop_table_at_exit(spark: SparkSession, name: str) -> None:
    def drop_table() -> None:
        if SparkSession.getActiveSession():
            spark.sql(f"DROP TABLE IF EXISTS {name}")

    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        atexit.register(drop_table)
