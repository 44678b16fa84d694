"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import groupby
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

# Lookup tables up to this size on disk are processed by a single task and broadcast.
SMALL_TABLE_BYTES = 4 << 20

# Spark coalesces a shuffle of up to this size into a single partition anyway.
SINGLE_PARTITION_MAX_BYTES = 1 << 20

_MAX_SAMPLED_FILES = 64


def get_size_bytes(df: DataFrame, max_files: int) -> float:
    """Return the total input file size, or infinity for no files or more than ``max_files``."""
    paths = df.inputFiles()
    return (
        _total_size(df.sparkSession, paths) if 0 < len(paths) <= max_files else math.inf
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the total input file size, sampling if there are many files. Return 0 if none."""
    paths = sorted(df.inputFiles())
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    return (
        _total_size(df.sparkSession, sampled_paths)
        * len(paths)
        // max(len(sampled_paths), 1)
    )


def _total_size(spark: SparkSession, paths: list[str]) -> int:
    paths_by_fs = groupby(sorted(map(unquote, paths)), lambda path: urlsplit(path)[:2])
    groups = (list(group) for _, group in paths_by_fs)
    return sum(
        sum(map(HadoopFileSystem(spark, group[0]).size, group)) for group in groups
    )


def coalesce_if_tiny(df: DataFrame) -> DataFrame:
    """Coalesce a tiny file-backed table to one partition so that grouping it needs no shuffle."""
    return (
        df.coalesce(1)
        if get_size_bytes(df, max_files=8) <= SINGLE_PARTITION_MAX_BYTES
        else df
    )


class HadoopFileSystem:
    """Wrapper for the Hadoop file system of ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they don't exist."""
        self._fs.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists.

        If another process creates the target folder after the existence check, a source folder is
        moved inside it rather than replacing it.
        """
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def make_temporary_folder(self, folder: str) -> None:
        """Create a folder that is deleted on application exit, failing if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))

    def save_partitions(
        self, lines: DataFrame, folder: str, name_fn: Callable[[str], str]
    ) -> None:
        """Write each partition of a text column as one UTF-8 file. The folder must not exist yet.

        ``name_fn`` maps a partition number to a file name; empty partitions produce no file.
        Spark's writers can't set file names, so this uses Hadoop's MultipleTextOutputFormat, which
        takes the name from a config value that is expanded per task. Rows stay in the executor
        JVMs, and task retries are safe because files go through the normal commit protocol.
        """
        job_conf = self._java_class("org.apache.hadoop.mapred.JobConf")(self._conf)
        job_conf.set(
            "mapreduce.map.input.file", "/" + name_fn("${mapreduce.task.partition}")
        )
        job_conf.set("mapred.outputformat.numOfTrailingLegs", "1")
        job_conf.set("mapreduce.output.fileoutputformat.compress", "false")
        job_conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        encoders = self._java_class("org.apache.spark.sql.Encoders")
        as_dataset = getattr(lines.selectExpr("*", "string(NULL)")._jdf, "as")
        pair_rdd = as_dataset(
            encoders.tuple(encoders.STRING(), encoders.STRING())
        ).javaRDD()
        text_class, output_format = (
            self._java_class(f"org.apache.hadoop.{class_name}")._java_lang_class
            for class_name in ("io.Text", "mapred.lib.MultipleTextOutputFormat")
        )
        pair_rdd = self._java_class(
            "org.apache.spark.api.java.JavaPairRDD"
        ).fromJavaRDD(pair_rdd)
        pair_rdd.saveAsHadoopFile(
            folder, text_class, text_class, output_format, job_conf
        )

    def _java_class(self, name: str):
        return getattr(self._jvm, name)
