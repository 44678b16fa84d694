"""Feed files: numbered UTF-8 text files, each with a header and a limited number of lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.sources.files import HadoopFileSystem

_FILE_NAME = "url_decode(replace(_metadata.file_name, '+', '%2B'))"

# Hadoop recomputes the output file name for every record, so batch many lines into one record.
_LINES_PER_CHUNK = 256


@dataclass(frozen=True)
class FeedFormat:
    """File naming, header line and per-file line limit of a feed."""

    stem: str
    extension: str
    heading: str
    lines_per_file: int

    def file_name(self, file_no: int | str) -> str:
        """Return the file name for a file number. The first file, number 0, has no suffix."""
        suffix = f"_{file_no}" if file_no else ""
        return f"{self.stem}{suffix}.{self.extension}"


def write_feed(
    records: DataFrame, feed: FeedFormat, folder: str, record_count: int | None = None
) -> None:
    """Write lines to a new folder, ordered by their consecutive row_no, with one task per file.

    The folder may be on any storage that the session can write to. Empty input produces a single
    header-only file. Pass ``record_count`` to avoid counting the records.
    """
    fs = HadoopFileSystem(records.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    first_file = f"{folder}/{feed.file_name(0)}"
    max_lines = feed.lines_per_file
    file_count = -(
        -(records.count() if record_count is None else record_count) // max_lines
    )
    if not file_count:
        fs.create_text(first_file, feed.heading + "\n")
        return
    header = F.when((F.col("row_no") - 1) % max_lines == 0, feed.heading)
    lines = records.select(
        "row_no",
        F.expr(f"int((row_no - 1) div {max_lines}) AS file_no"),
        F.concat_ws("\n", header, "line").alias("line"),
    )
    lines = (
        lines.repartitionById(file_count, "file_no")
        if file_count > 1
        else lines.coalesce(1)
    )
    chunks = (
        lines.groupBy("file_no", F.expr(f"row_no div {_LINES_PER_CHUNK} AS piece_no"))
        .agg(F.expr("sort_array(collect_list(struct(row_no, line))).line AS lines"))
        .sortWithinPartitions("piece_no")
    )
    text = F.when(
        F.spark_partition_id() == F.col("file_no"), F.array_join("lines", "\n")
    )
    validated_text = text.otherwise(
        F.raise_error("lines were moved out of their file's partition")
    )
    fs.save_partitions(chunks.select(validated_text), folder, feed.file_name)
    fs.rename(f"{folder}/{feed.file_name('0')}", first_file)


def build_feed_manifest(
    spark: SparkSession, feed: FeedFormat, folder: str
) -> DataFrame:
    """Return each file's line count (excluding the header), size and checksum for verification."""
    suffix = f"substring(file_name, {len(feed.stem) + 1})"
    without_newlines = r"replace(string(content), '\n', '')"
    return (
        spark.read.load(folder, "binaryFile")
        .selectExpr(f"{_FILE_NAME} AS file_name", "length", "content")
        .selectExpr(
            f"int('0' || regexp_extract({suffix}, '^_([0-9]+)')) AS file_no",
            "file_name",
            f"length - octet_length({without_newlines}) - 1 AS line_cnt",
            "length AS byte_cnt",
            "sha2(content, 256) AS sha256",
        )
    )


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of a feed with its file_name and line_no. The header is line 0.

    Each file is read and numbered by a single task, relying on the writer's limit on file length.
    """
    trimmed_text = r"if(endswith(value, '\n'), left(value, length(value) - 1), value)"
    return (
        spark.read.text(folder, wholetext=True)
        .selectExpr(
            f"{_FILE_NAME} AS file_name", rf"split({trimmed_text}, '\n') AS lines"
        )
        .selectExpr("file_name", "posexplode_outer(lines)")
        .selectExpr("file_name", "bigint(pos) AS line_no", "col AS line")
    )
