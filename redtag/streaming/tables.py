"""Two table layouts for merging a micro-batch while rewriting only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.errors import StateError
from redtag.sources.store import PART, Draft, Version

DEFAULT_BUCKETS = 16

_ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, where ``merge`` reduces rows sharing a key to a single row.

    The table is hash-partitioned by key into a fixed number of buckets. Each upsert merges and
    rewrites the affected buckets (copy-on-write), so the stored table never contains stale rows.
    """

    name: str
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]
    buckets: int = DEFAULT_BUCKETS

    def upsert(self, draft: Draft, df: DataFrame) -> None:
        """Upsert ``df`` into the table. The input is evaluated twice.

        Large merges are repartitioned first to a target number of rows per task. The partition
        count is a multiple of the bucket count and both use the same hash, so each task writes to
        a single bucket.
        """
        suffix = f"_of_{self.buckets}"
        if not all(part.endswith(suffix) for part in draft.parts(self.name)):
            raise StateError(f"{self.name} isn't stored in {self.buckets} buckets")
        bucket = F.concat(
            F.pmod(F.hash(*self.keys), F.lit(self.buckets)), F.lit(suffix)
        )
        rows_per_bucket = dict(df.groupBy(bucket).count().collect())
        row_count = sum(rows_per_bucket.values())
        if draft.has(self.name):
            existing_df = draft.read(self.name, rows_per_bucket)
            df = existing_df.unionByName(df)
            row_count = row_count + existing_df.count()
        if row_count > _ROWS_PER_TASK:
            tasks_per_bucket = -(-row_count // (len(rows_per_bucket) * _ROWS_PER_TASK))
            df = df.repartition(tasks_per_bucket * self.buckets, *self.keys)
        draft.put_parts(self.name, self.merge(df).withColumn(PART, bucket))


@dataclass(frozen=True)
class WeeklyTable:
    """A table partitioned by the date in ``column``, so a batch affects only the weeks it contains.

    Weeks are identified by days since the Unix epoch, as Spark's date range exceeds Python's.
    """

    name: str
    column: str

    def append(self, draft: Draft, df: DataFrame) -> set[int]:
        """Append ``df`` as one new partition per week and return the weeks written."""
        part = F.concat_ws("_", F.unix_date(self.column), F.lit(uuid4().hex))
        return set(
            map(
                _parse_partition_week,
                draft.put_parts(self.name, df.withColumn(PART, part)),
            )
        )

    def replace_weeks(
        self, draft: Draft, weeks: Collection[int], df: DataFrame
    ) -> None:
        """Overwrite the given weeks with ``df``. Weeks with no rows in ``df`` are left empty."""
        draft.forget(self.name, self._parts_of(draft, weeks))
        self.append(draft, df)

    def weeks(self, version: Version) -> set[int]:
        """Return the weeks that contain data."""
        return {_parse_partition_week(part) for part in version.parts(self.name)}

    def read(self, version: Version, weeks: Collection[int] | None = None) -> DataFrame:
        """Read the given weeks, or the whole table if ``weeks`` is None."""
        return version.read(
            self.name, None if weeks is None else self._parts_of(version, weeks)
        )

    def _parts_of(self, version: Version, weeks: Collection[int]) -> list[str]:
        return [
            part
            for part in version.parts(self.name)
            if _parse_partition_week(part) in weeks
        ]


def _parse_partition_week(part: str) -> int:
    return int(part.partition("_")[0])
