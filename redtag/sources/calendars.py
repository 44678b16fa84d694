"""Deployment-specific outdates and period strings that override the calendar-derived values."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redtag.errors import SchemaError, SettingsError
from redtag.sources import schemas
from redtag.sources.files import HadoopFileSystem

_OUTDATE_KEY = ("fiscal_month_outdate", "fiscal_week_outdate")
_PLAN_SPAN_KEY = ("group_no", "start_dt", "end_dt")


@dataclass(frozen=True)
class SuppliedCalendars:
    """Three optional lookup tables, with schemas defined in `schemas.SUPPLIED_CALENDARS`.

    A supplied value, even a null, overrides the derived value. Missing keys fall back to the
    derived value. Duplicate rows are allowed, but conflicting values for a key fail the job.
    """

    outdates: DataFrame | None = None
    forced_periods: DataFrame | None = None
    delayed_periods: DataFrame | None = None

    def __post_init__(self) -> None:
        mismatches = [
            mismatch
            for name, expected_schema in schemas.SUPPLIED_CALENDARS.items()
            if (table := getattr(self, name)) is not None
            for mismatch in schemas.find_schema_mismatches(
                expected_schema, table.schema, name
            )
        ]
        if mismatches:
            raise SchemaError("; ".join(mismatches))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> SuppliedCalendars:
        """Load the lookup tables that exist in ``folder`` as ``<name>.parquet``."""
        file_names = HadoopFileSystem(spark, folder).names(folder)
        names = [
            name
            for name in schemas.SUPPLIED_CALENDARS
            if f"{name}.parquet" in file_names
        ]
        if not names:
            raise SettingsError(
                f"{folder} has none of {', '.join(schemas.SUPPLIED_CALENDARS)}"
            )
        return cls(
            **{name: spark.read.parquet(f"{folder}/{name}.parquet") for name in names}
        )

    def overrule_outdates(self, derived: DataFrame, run_date: date) -> DataFrame:
        """Upsert any outdates supplied for the run date, keyed by fiscal month and week."""
        if self.outdates is None:
            return derived
        run_outdates = self.outdates.filter(F.col("run_date") == run_date)
        supplied = _deduplicate_or_raise(run_outdates, _OUTDATE_KEY, "outdate")
        return derived.join(supplied, list(_OUTDATE_KEY), "left_anti").unionByName(
            supplied
        )

    def fixed_periods(self, delay_weeks: int | None = None) -> DataFrame | None:
        """Union forced periods with those for ``delay_weeks``, whose force_markdn_week is null."""
        tables = []
        if self.forced_periods is not None:
            tables.append(self.forced_periods.filter("force_markdn_week IS NOT NULL"))
        if self.delayed_periods is not None and delay_weeks is not None:
            delayed = self.delayed_periods.filter(F.col("delay_weeks") == delay_weeks)
            tables.append(
                delayed.withColumn("force_markdn_week", F.lit(None).cast("int"))
            )
        if not tables:
            return None
        key_cols = (*_PLAN_SPAN_KEY, "force_markdn_week")
        periods = reduce(
            DataFrame.union, (table.select(*key_cols, "periods") for table in tables)
        )
        return _deduplicate_or_raise(periods, key_cols, "periods")


def _deduplicate_or_raise(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    is_consistent = F.min(F.struct(value_col)) == F.max(F.struct(value_col))
    error_msg = F.concat(
        F.lit(f"supplied {value_col} differ for "), F.to_json(F.struct(*key_cols))
    )
    return df.groupBy(*key_cols).agg(
        F.when(is_consistent, F.min(value_col))
        .otherwise(F.raise_error(error_msg))
        .alias(value_col)
    )
