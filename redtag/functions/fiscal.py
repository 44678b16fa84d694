"""Column expressions for fiscal weeks. The fiscal year starts in February."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FISCAL_MONTH = "(month_no + if(half_no % 10 = 2, 6, 0))"


def fiscal_month() -> Column:
    """Return the fiscal month, from 1 (February) to 12 (January)."""
    return F.expr(_FISCAL_MONTH)


def week_label() -> Column:
    """Format the week as YYMMW by calendar year and month, so fiscal January uses the next year."""
    year = f"(year_no + if({_FISCAL_MONTH} = 12, 1, 0)) % 100"
    return F.expr(
        f"format_string('%02d%02d%d', {year}, {_FISCAL_MONTH} % 12 + 1, week_no)"
    )
