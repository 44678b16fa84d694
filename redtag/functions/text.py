"""String expressions for building names, descriptions and feed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum plan name or description length accepted by the price optimizer.
MAX_NAME_LENGTH = 100


def concat_null_as_empty(separator: str, *parts: Column | str) -> Column:
    """Concatenate columns, treating nulls as empty strings (``concat_ws`` skips them)."""
    columns = (F.col(part) if isinstance(part, str) else part for part in parts)
    return F.array_join(
        F.array(*(column.cast("string") for column in columns)), separator, ""
    )


def truncate_name(column: str) -> Column:
    """Truncate a name or description to the price optimizer's length limit."""
    return F.substring(column, 1, MAX_NAME_LENGTH)


def to_fab_name(column: str) -> Column:
    """Derive the name of a seasonal plan's FAB copy by replacing every 'SEA' with 'FAB'."""
    return F.replace(column, F.lit("SEA"), F.lit("FAB"))
