"""The context passed to every job: the run date and the input, state and output folders."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from redtag.config import PlannerConfig, RunSettings
from redtag.errors import StateError
from redtag.operators.changes import apply_deltas
from redtag.operators.layout import partition_by_slice
from redtag.operators.rules import read_settings
from redtag.sources.calendars import SuppliedCalendars
from redtag.sources.inputs import InputTables
from redtag.sources.store import Draft, TableStore, Version, WriteListener

PLAN_TABLES = (
    "headers",
    "members",
    "header_archive",
    "member_archive",
    "holds",
    "move_queue",
)

# The deltas that jobs have logged since the member table was last written.
MEMBER_LOG = "member_changes"


def is_within_step(step: str, parent_step: str) -> bool:
    """Return whether ``step`` is ``parent_step`` or one of its substeps, such as a slice."""
    return step == parent_step or step.startswith(f"{parent_step}/")


class Run:
    """Job context for one run date, with access to the input, state and output folders.

    The state folder holds the `PLAN_TABLES` and the intermediate tables passed between jobs. It may
    start empty: until a job has written a plan table, reads fall back to the input folder. Feeds,
    audits and other results go to the output folder. ``prepared`` holds the week's tables that were
    precomputed from the inputs for downstream jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        state_dir: str,
        output_dir: str,
        run_date: date,
        config: PlannerConfig = PlannerConfig(),
        on_write: WriteListener | None = None,
        calendars: SuppliedCalendars = SuppliedCalendars(),
    ):
        self.spark = spark
        self.inputs = InputTables(spark, input_dir)
        self.state = TableStore(spark, state_dir, on_write)
        self.outputs = TableStore(spark, output_dir, on_write)
        self.date = run_date
        self.config = config
        self.calendars = calendars
        self.prepared: dict[str, DataFrame] = {}
        self._settings: RunSettings | None = None

    def checked_settings(self) -> RunSettings:
        """Read and cache the setup table's settings. Raises `SettingsError` if any is invalid."""
        if self._settings is None:
            self._settings = read_settings(self.inputs.setup("setting"))
        return self._settings

    def step(self, job: str, *segments: str) -> str:
        """Build the step name that identifies a job's work for the run date."""
        return "/".join(
            (
                str(self.date),
                job,
                *(segment.replace("/", "%2F") for segment in segments),
            )
        )

    def plan_table(
        self,
        table: str,
        version: Version | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read one of the `PLAN_TABLES` from the given state version (default: current)."""
        if table not in PLAN_TABLES:
            raise ValueError(f"{table!r} is not one of {PLAN_TABLES}")
        version = version or self.state.current()
        df = (
            version.read(table, partitions)
            if version.has(table)
            else getattr(self.inputs, table)
        )
        if table == "members" and version.parts(MEMBER_LOG):
            return apply_deltas(df, version.read(MEMBER_LOG))
        return df

    def handed_over(self, table: str, job: str, version: Version) -> DataFrame:
        """Read an upstream job's output for the run date. Raises `StateError` if it hasn't run."""
        if self.step(job) not in version.parts(table):
            raise StateError(
                f"there is no {table} table for {self.date}; run {job} first"
            )
        return version.read(table, [self.step(job)])

    def take_over(self, draft: Draft, table: str) -> None:
        """Copy a plan table from the input folder, unless it already exists in the state."""
        if draft.has(table):
            return
        df = getattr(self.inputs, table)
        if table == "move_queue":
            draft.put_parts(table, partition_by_slice(df))
        else:
            draft.put(table, df, "opening")

    def append(self, draft: Draft, table: str, df: DataFrame, step: str) -> DataFrame:
        """Append a step's rows to a plan table, replacing any from its earlier attempts."""
        self.take_over(draft, table)
        return draft.put(table, df, step)
