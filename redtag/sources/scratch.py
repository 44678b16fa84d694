"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from redtag.errors import SettingsError
from redtag.sources.bucketing import Bucketing
from redtag.sources.files import HadoopFileSystem, coalesce_if_tiny

CHECKPOINT_DIR = "spark.checkpoint.dir"

_root_lock = threading.Lock()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's subfolder of the shared checkpoint folder."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_shared_root(spark)}/redtag-{app_id}/{purpose}-{uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, bucketing: Bucketing | None = None
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back for reuse across steps.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream reads get
    column pruning, and Spark picks join strategies based on the table's actual size. The table is
    deleted on application exit.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, purpose)
    HadoopFileSystem(spark, folder).make_temporary_folder(folder)
    if bucketing:
        bucketing.write(rows, folder)
        return bucketing.read(spark, folder, rows.schema)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def work_table(
    rows: DataFrame, purpose: str, bucketing: Bucketing | None = None
) -> DataFrame:
    """Materialize cheap-to-process rows, coalescing a tiny unbucketed table to one partition."""
    materialized_df = materialize(rows, purpose, bucketing)
    return materialized_df if bucketing else coalesce_if_tiny(materialized_df)


def _get_shared_root(spark: SparkSession) -> str:
    with _root_lock:
        root = (
            spark.conf.get(CHECKPOINT_DIR, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if root:
            return root.rstrip("/")
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise SettingsError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="redtag-"))
        return spark.sparkContext.getCheckpointDir()
