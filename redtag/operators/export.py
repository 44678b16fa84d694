"""Serialize table rows to feed lines using a layout, and parse feed lines back into rows."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from redtag.errors import FeedError
from redtag.functions.conditions import IS_WAITING
from redtag.functions.text import concat_null_as_empty
from redtag.operators.numbering import number_all_rows, number_few_rows
from redtag.sources.feeds import FeedFormat, write_feed

SEPARATOR = "|"

_ORDER_BY_PATTERN = re.compile(
    r"(?P<column>.+?)(\s+asc|(?P<descending>\s+desc))?", re.I | re.S
)
_DECIMAL_PLACES = 4


@dataclass(frozen=True)
class FeedLayout:
    """Definition of a feed. ``fields`` and ``where`` are Spark SQL over the exported table.

    ``order_by`` lists column names, each optionally followed by ASC or DESC.
    """

    fields: tuple[str, ...]
    headers: tuple[str, ...]
    stem: str
    extension: str
    where: str | None = None
    order_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for part in (self.stem, self.extension):
            if not part or part[0] in "._" or set(part) & set("/\\:*?[]{}"):
                raise FeedError(f"{part!r} can't be part of a feed's file name")

    @property
    def heading(self) -> str:
        """The header line written to every file."""
        return SEPARATOR.join(self.headers)

    def feed_format(self, run_date: date, lines_per_file: int) -> FeedFormat:
        """Return the feed's file naming, header and per-file line limit for a run date."""
        stem = f"{self.stem}_{run_date:%Y%m%d}"
        return FeedFormat(stem, self.extension, self.heading, lines_per_file)


def read_layout(layouts: DataFrame, feed: str) -> FeedLayout:
    """Build a layout from one record per field. The last sets the filter, order and file name."""
    records = (
        layouts.filter(F.col("tab_name") == feed).drop("setup_id").distinct().collect()
    )
    if not records:
        raise FeedError(f"there is no layout for the feed {feed!r}")
    records.sort(
        key=lambda record: (record.seq_num is None, record.seq_num, str(record))
    )
    last = records[-1]
    return FeedLayout(
        fields=tuple(record.col_name or "NULL" for record in records),
        headers=tuple(record.header or "" for record in records),
        stem=last.file_name,
        extension=last.file_ext,
        where=last.v_where or None,
        order_by=tuple(
            name.strip() for name in (last.order_by or "").split(",") if name.strip()
        ),
    )


def _rescale_decimal(field: StructField) -> Column:
    needs_cast = (
        isinstance(field.dataType, DecimalType)
        and field.dataType.scale != _DECIMAL_PLACES
    )
    column = F.col(field.name)
    return column.cast(DecimalType(38, _DECIMAL_PLACES)) if needs_cast else column


def format_records(
    df: DataFrame, layout: FeedLayout, single_partition: bool = False
) -> DataFrame:
    """Format rows as feed lines, with ``row_no`` following the layout's sort order.

    Values are not quoted, escaped or trimmed. Nulls become empty strings, and decimals have four
    places. Set ``single_partition`` to sort in one task when the output is known to fit one file.
    """
    fields = {f"field_{index}": sql for index, sql in enumerate(layout.fields)}
    sort_keys, sort_order = {}, []
    for index, entry in enumerate(layout.order_by):
        name, parsed = f"key_{index}", _ORDER_BY_PATTERN.fullmatch(entry)
        sort_keys[name] = parsed["column"]
        sort_order.append(F.desc_nulls_first(name) if parsed["descending"] else name)
    projected = df.filter(layout.where or "true").selectExpr(
        *(f"({sql}) AS {name}" for name, sql in {**fields, **sort_keys}.items())
    )
    field_cols = map(_rescale_decimal, projected.schema[: len(fields)])
    lines = projected.select(
        *sort_keys, concat_null_as_empty(SEPARATOR, *field_cols).alias("line")
    )
    add_row_numbers = number_few_rows if single_partition else number_all_rows
    return add_row_numbers(lines, (*sort_order, "line"), keep="line").select(
        "row_no", "line"
    )


def write_feed_with_layout(
    df: DataFrame, layout: FeedLayout, feed: FeedFormat, output_dir: str
) -> None:
    """Format rows using the layout and write the feed to a new directory."""
    count = df.filter(layout.where or "true").count()
    write_feed(
        format_records(df, layout, count <= feed.lines_per_file),
        feed,
        output_dir,
        count,
    )


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse feed lines as a consumer would, adding ``well_formed`` and the schema's columns.

    A line is well formed if it has exactly one field per column. Malformed lines parse to nulls.
    """
    fields = F.split("line", f"[{SEPARATOR}]", -1)
    parsed_cols = {
        field.name: F.expr(
            f"if(well_formed, nullif(get(_fields, {index}), ''), NULL)"
        ).try_cast(field.dataType)
        for index, field in enumerate(schema)
    }
    return (
        lines.withColumn("_fields", fields)
        .withColumn("well_formed", F.size("_fields") == len(schema))
        .withColumns(parsed_cols)
        .drop("_fields")
    )


def interface_counts(
    tables: Mapping[str, DataFrame], counted_at: datetime
) -> DataFrame:
    """Return one row of control totals per interface type, counting the rows pending export."""
    counts = (
        df.selectExpr(f"count_if({IS_WAITING}) AS waiting").withColumn(
            "kind", F.lit(kind)
        )
        for kind, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts).selectExpr(
        "kind AS interface_type",
        f"TIMESTAMP_NTZ '{counted_at:%Y-%m-%d %H:%M:%S}' AS interface_date",
        "waiting AS ins_count",
        "0L AS upd_count",
        "0L AS del_count",
        "waiting AS total_count",
    )
