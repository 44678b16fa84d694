"""Versioned Parquet tables with atomic multi-table commits.

Parquet can't be updated in place, and a plan's header must never be visible without its members.
Spark therefore writes to new folders, which a single small marker file then commits::

    <root>/members/<unique id>/*.parquet
    <root>/feeds/<unique id>/*.txt
    <root>/_versions/00000007/version.json           step commit, listing all current folders
    <root>/_versions/00000007.slices/<order>.json    slice commit, listing the folders it adds

A table consists of named parts, such as one snapshot date or one slice's new plans. Steps commit
sequentially with optimistic concurrency control: a step based on a stale version is rejected.
Slices only add parts under their own names, so any number may run between two steps. This module
never deletes data.
"""

from __future__ import annotations

import copy
import json
import logging
import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, nullcontext, suppress
from dataclasses import asdict
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from redtag.errors import StateError
from redtag.sources.bucketing import Bucketing
from redtag.sources.files import HadoopFileSystem, coalesce_if_tiny

log = logging.getLogger(__name__)

WriteListener = Callable[[str, str], None]

PART = "part"

_MARKER_FILE = "version.json"

_publish_lock = threading.Lock()


class Version:
    """The state of the tables as of one step commit, including the slices committed on top."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict):
        self.spark = spark
        self.root = root
        self.manifest = manifest

    @property
    def number(self) -> int:
        """The version number, incremented by each step commit."""
        return self.manifest["number"]

    @property
    def tables(self) -> list[str]:
        """The sorted table names."""
        return sorted(self.manifest["tables"])

    @property
    def steps(self) -> dict[str, int]:
        """Completed steps and slices, each mapped to the version it was last committed in."""
        return self.manifest["steps"]

    @property
    def batches(self) -> dict[str, int]:
        """The ID of the last merged micro-batch for each stream."""
        return self.manifest["batches"]

    @property
    def feeds(self) -> dict[str, str]:
        """The latest output folder of each export step."""
        return {
            step: f"{self.root}/{folder}"
            for step, folder in self.manifest["feeds"].items()
        }

    def has(self, table: str) -> bool:
        """Return whether a table exists, even if it is empty."""
        return table in self.manifest["tables"]

    def parts(self, table: str) -> dict[str, str]:
        """Return a table's folders by part name, or an empty dict if the table doesn't exist."""
        parts = self.manifest["tables"].get(table, {}).get("parts", {})
        return {part: f"{self.root}/{folder}" for part, folder in parts.items()}

    def bucketing(self, table: str, part: str) -> Bucketing | None:
        """Return a part's bucket spec if it is bucketed and is the table's last-written part."""
        bucket_spec = self.manifest["tables"][table].get("bucketing", {}).get(part)
        return Bucketing(**bucket_spec) if bucket_spec else None

    def read(self, table: str, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or only the given parts that exist. Single-part reads keep bucketing."""
        if not self.has(table):
            raise StateError(f"{self.root} has no table {table}")
        schema = StructType.fromJson(self.manifest["tables"][table]["schema"])
        paths = self.parts(table)
        selected = sorted(paths.keys() if parts is None else paths.keys() & set(parts))
        if not selected:
            null_columns = (
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_columns)
        if len(selected) == 1 and (bucketing := self.bucketing(table, selected[0])):
            return bucketing.read(self.spark, paths[selected[0]], schema)
        reader = self.spark.read.schema(schema)
        return coalesce_if_tiny(
            reader.parquet(*map(paths.get, selected), recursiveFileLookup=True)
        )


class SliceDraft(Version):
    """A version that one writer is adding parts to. Uncommitted parts are invisible to others."""

    def __init__(self, store: TableStore, manifest: dict, step: str):
        super().__init__(store.spark, store.root, manifest)
        self.step = step
        self.additions: list[dict] = []
        self._store = store

    def put(
        self, table: str, df: DataFrame, part: str, bucketing: Bucketing | None = None
    ) -> DataFrame:
        """Add or overwrite one part, and return it read back from storage."""
        folder = self.new_folder(table)
        if bucketing:
            bucketing.write(df, folder)
        else:
            df.write.parquet(folder)
        self._record(table, df.schema, {part: folder}, bucketing)
        return self.read(table, [part])

    def new_folder(self, prefix: str) -> str:
        """Return a unique path under ``prefix`` in the store."""
        return f"{self.root}/{prefix}/{uuid4().hex}"

    def new_feed_folder(self) -> str:
        """Register and return a unique path for this step's feed, superseding earlier attempts."""
        self._add({"feeds": {self.step: f"feeds/{uuid4().hex}"}})
        return f"{self.root}/{self.manifest['feeds'][self.step]}"

    def _record(
        self,
        table: str,
        schema: StructType,
        parts: dict,
        bucketing: Bucketing | None = None,
    ) -> None:
        entry = {
            "schema": schema.toNullable().jsonValue(),
            "parts": {
                part: path.removeprefix(f"{self.root}/") for part, path in parts.items()
            },
            "bucketing": dict.fromkeys(parts, asdict(bucketing)) if bucketing else {},
        }
        self._add({"tables": {table: entry}})
        log.info("%s wrote %s", self.step, table)
        if self._store.on_write:
            self._store.on_write(self.step, table)

    def _add(self, addition: dict) -> None:
        self.additions.append(addition)
        _extend_manifest(self.manifest, addition)


class Draft(SliceDraft):
    """The uncommitted next version, which can also overwrite tables and remove existing parts."""

    def replace(
        self,
        table: str,
        df: DataFrame,
        part: str = "all",
        bucketing: Bucketing | None = None,
    ) -> DataFrame:
        """Overwrite the whole table with ``df``, and return it read back from storage."""
        self.forget(table, self.parts(table))
        return self.put(table, df, part, bucketing)

    def replace_parts(
        self, table: str, df: DataFrame, keep: Iterable[str] = ()
    ) -> None:
        """Remove all parts except those in ``keep``, then write ``df`` with `put_parts`."""
        self.forget(table, self.parts(table).keys() - set(keep))
        self.put_parts(table, df)

    def put_parts(self, table: str, df: DataFrame) -> list[str]:
        """Add or overwrite one part per value of the `PART` column, and return the part names.

        The column isn't stored, and its values must be valid in folder names.
        """
        folder = self.new_folder(table)
        df.write.partitionBy(PART).parquet(folder)
        return self.adopt_parts(table, df.drop(PART).schema, folder)

    def adopt_parts(self, table: str, schema: StructType, folder: str) -> list[str]:
        """Register existing `PART` partitions at or under a `new_folder`; return the part names."""
        prefix = f"{PART}="
        part_paths = {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in self._store.files.names(folder)
            if name.startswith(prefix)
        }
        self._record(table, schema, part_paths)
        return list(part_paths)

    def name_folder(
        self, table: str, schema: StructType, source: str, partition: str
    ) -> None:
        """Register one partition that this step wrote to ``source`` as a separate table."""
        folder = f"{self.parts(source)[self.step]}/{partition}"
        self.forget(table, self.parts(table))
        self._record(
            table,
            schema,
            {self.step: folder} if self._store.files.exists(folder) else {},
        )

    def clear(self, table: str, schema: StructType) -> None:
        """Truncate a table, creating it if it doesn't exist."""
        self.forget(table, self.parts(table))
        self._record(table, schema, {})

    def forget(self, table: str, parts: Iterable[str]) -> None:
        """Remove parts from this version's manifest. Their files remain for earlier versions."""
        for part in self.parts(table).keys() & set(parts):
            del self.manifest["tables"][table]["parts"][part]


def _extend_manifest(manifest: dict, addition: dict) -> None:
    for table, entry in addition.get("tables", {}).items():
        parts = manifest["tables"].get(table, {}).get("parts", {}) | entry["parts"]
        manifest["tables"][table] = entry | {"parts": parts}
    for section in ("steps", "feeds"):
        manifest[section] |= addition.get(section, {})


class TableStore:
    """A folder of versioned tables and the commit markers that define their current state.

    ``on_write(step, table)`` is called after each write, before the step is committed.
    """

    def __init__(
        self, spark: SparkSession, root: str, on_write: WriteListener | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.on_write = on_write
        self.files = HadoopFileSystem(spark, self.root)
        self._versions = f"{self.root}/_versions"
        self._read_marker = lru_cache(maxsize=1024)(self.files.read_text)
        self._seen_number: int | None = None
        self._joint_manifest: dict | None = None

    def current(self) -> Version:
        """Return the latest committed version."""
        return self._load(self._latest_number())

    def read(self, table: str) -> DataFrame:
        """Read a table at the latest committed version."""
        return self.current().read(table)

    def after(self, step: str) -> Version:
        """Return the version committed by a step, ignoring changes made by later steps."""
        steps = self.current().steps
        if step not in steps:
            raise StateError(f"{step} has not finished in {self.root}")
        return self._load(steps[step])

    @contextmanager
    def publish(self, step: str, base: Version | None = None) -> Iterator[Draft]:
        """Commit the block's writes atomically on exit. If the block fails, nothing is committed.

        Raises `StateError` if anything was committed since the block began, or after ``base``.
        """
        shared = self._joint_manifest
        with nullcontext(shared) if shared else self._next_version(base) as manifest:
            yield Draft(self, manifest, step)
            manifest["steps"][step] = manifest["number"]

    @contextmanager
    def together(self) -> Iterator[None]:
        """Group the block's steps into a single commit so that they can run concurrently.

        No step may use a table that another step in the block writes.
        """
        with self._next_version(None) as self._joint_manifest:
            try:
                yield
            finally:
                self._joint_manifest = None

    @contextmanager
    def publish_slice(self, step: str) -> Iterator[SliceDraft]:
        """Commit the block's parts under their own marker. Slices may commit in any order.

        Raises `StateError` if a step was committed in the meantime.
        """
        draft = SliceDraft(self, self.current().manifest, step)
        yield draft
        version_no, commit_id = draft.number, uuid4().hex
        marker_json = json.dumps([*draft.additions, {"steps": {step: version_no}}])
        pending_path = f"{self._path(version_no)}.slices/{commit_id}.pending"
        self.files.create_text(pending_path, marker_json)
        with _publish_lock:
            marker_name = f"{len(self._slices(version_no)):08d}-{commit_id}.json"
            if self._latest_number() == version_no:
                self.files.rename(
                    pending_path, f"{self._path(version_no)}.slices/{marker_name}"
                )
            # Check again, since another application may have just committed a step.
            if self._latest_number() != version_no:
                raise StateError(f"another job published during {step}; run it again")

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the folders not referenced by the last ``keep_versions`` versions, for cleanup.

        Only reliable while no job is writing, since uncommitted folders also appear unused.
        """
        retained_versions = range(self._latest_number() + 1)[-max(keep_versions, 1) :]
        referenced = set()
        for version in map(self._load, retained_versions):
            for folders in (version.feeds, *map(version.parts, version.tables)):
                paths = (
                    path.removeprefix(f"{self.root}/") for path in folders.values()
                )
                referenced.update(tuple(path.split("/")[:2]) for path in paths)
        return [
            f"{self.root}/{prefix}/{name}"
            for prefix in sorted(
                {*self.current().tables, *(prefix for prefix, _ in referenced)}
            )
            for name in self.files.names(f"{self.root}/{prefix}")
            if (prefix, name) not in referenced
        ]

    @contextmanager
    def _next_version(self, base: Version | None) -> Iterator[dict]:
        """Yield the next version's manifest, and commit it on exit if any step completed.

        The commit marker is a folder because a rename never overwrites a non-empty folder.
        """
        base, token = base or self.current(), uuid4().hex
        read_from = [base.number, *base.manifest["slices"]]
        metadata = {
            "number": base.number + 1,
            "read_from": read_from,
            "slices": [],
            "claim": token,
        }
        manifest = copy.deepcopy(base.manifest) | metadata
        yield manifest
        if manifest["steps"] == base.steps:
            return
        pending_path = f"{self._versions}/{token}.pending"
        self.files.create_text(f"{pending_path}/{_MARKER_FILE}", json.dumps(manifest))
        with _publish_lock, suppress(FileExistsError):
            if self._slices(base.number) == base.manifest["slices"]:
                self.files.rename(pending_path, self._path(base.number + 1))
                if self._load(base.number + 1).manifest["claim"] == token:
                    return
        raise StateError(
            f"another job published in {self.root} meanwhile; run this one again"
        )

    def _latest_number(self) -> int:
        """Return the latest version number.

        Only the first call lists the folder; later calls probe for newer versions.
        """
        version_no = self._seen_number
        if version_no is None:
            names = self.files.names(self._versions)
            if any(name.endswith(".json") for name in names):
                raise StateError(
                    f"move each N.json in {self._versions} to N/{_MARKER_FILE} first"
                )
            version_no = max(map(int, filter(str.isdigit, names)), default=0)
        while self.files.exists(f"{self._path(version_no + 1)}/{_MARKER_FILE}"):
            version_no += 1
        self._seen_number = version_no
        return version_no

    def _path(self, version_no: int) -> str:
        return f"{self._versions}/{version_no:08d}"

    def _slices(self, version_no: int) -> list[str]:
        names = self.files.names(f"{self._path(version_no)}.slices")
        return [name for name in names if name.endswith(".json")]

    def _load(self, version_no: int) -> Version:
        manifest = {"number": 0, "steps": {}, "batches": {}, "feeds": {}, "tables": {}}
        if version_no:
            manifest |= json.loads(
                self._read_marker(f"{self._path(version_no)}/{_MARKER_FILE}")
            )
        manifest["slices"] = self._slices(version_no)
        for name in manifest["slices"]:
            for addition in json.loads(
                self._read_marker(f"{self._path(version_no)}.slices/{name}")
            ):
                _extend_manifest(manifest, addition)
        return Version(self.spark, self.root, manifest)
