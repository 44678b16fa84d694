"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

from collections import Counter
from contextlib import contextmanager
from datetime import date, timedelta
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from redtag.sources.schemas import TABLES

RUN_DATE = date(2001, 6, 4)


def run_date_plus(days: int) -> date:
    """Return RUN_DATE offset by the given number of days."""
    return RUN_DATE + timedelta(days=days)


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema: str | StructType, *rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns default to null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def table(spark, table_name: str, *rows) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return create_df(spark, TABLES[table_name], *rows)


def setup(spark, record_type: str, *rows) -> DataFrame:
    """Create a DataFrame of plan_setup records of the given type."""
    return create_df(spark, TABLES["plan_setup"][record_type].dataType, *rows)


def write_table(path: Path, table_name: str, rows) -> None:
    """Write rows of an input table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(TABLES[table_name], rows), path)


def fiscal_weeks(groups=(1, 2)) -> list[dict]:
    """Build three 4-5-4 fiscal years from February 2000; groups may mark down every other week."""
    weeks = []
    for year, month in product((2000, 2001, 2002), range(12)):
        weeks_in_month = (4, 5, 4)[month % 3]
        month_start = date(2000, 1, 30) + timedelta(weeks=len(weeks))
        for week in range(weeks_in_month):
            approvals = [
                {"group_no": group, "app_flg": (len(weeks) + group + 1) % 2}
                for group in groups
            ]
            weeks.append(
                {
                    "bow_date": month_start + timedelta(weeks=week),
                    "eow_date": month_start + timedelta(weeks=week, days=6),
                    "eom_date": month_start + timedelta(weeks=weeks_in_month, days=-1),
                    "year_no": year,
                    "half_no": year * 10 + month // 6 + 1,
                    "month_no": month % 6 + 1,
                    "week_no": week + 1,
                    "week_in_year": len(weeks) % 52 + 1,
                    "approvals": approvals,
                }
            )
    return weeks


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value


def bag(rows, *columns: str) -> Counter:
    """Convert a DataFrame, Arrow table or list to a multiset of rows for unordered comparison."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    elif isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_to_comparable, row)) for row in rows)


def collect_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each key to its column value or values. Keys must be unique."""
    collected = rows.select(key, *columns).collect()
    values_by_key = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(values_by_key) == len(collected), f"{key} repeats in {collected}"
    return values_by_key


def values(rows: DataFrame, column: str) -> list:
    """Return the sorted values of one column, nulls last."""
    return sorted(
        (row[0] for row in rows.select(column).collect()), key=lambda v: (v is None, v)
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, reporting only a few mismatches on failure."""
    actual, expected = bag(actual), bag(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, lacking: {missing[:3]}"


def get_executed_plan(rows: DataFrame) -> str:
    """Return the physical plan, which is final only after an action on this same DataFrame."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def with_options(spark, options: dict[str, str]):
    """Temporarily set session options. They are unset on exit; prior values are not restored."""
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in options:
            spark.conf.unset(key)


def simulate_large_data(spark):
    """Lower Spark's size thresholds so that it plans small test inputs like large datasets."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    return with_options(spark, options)


def create_input_database(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB database with a copy of the input tables."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(f"CREATE TABLE {name} AS FROM '{input_dir}/{name}.parquet'")
    return connection
