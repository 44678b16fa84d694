"""Column expressions that modify a period string, which has one character per plan week.

'0' blocks a markdown in that week, '1' allows it and '2' forces it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def forced_periods(periods: Column, week: Column) -> Column:
    """Force a markdown in the given week (1-based), if it falls within the plan."""
    in_plan = week.between(1, F.length(periods))
    return F.when(in_plan, F.overlay(periods, F.lit("2"), week)).otherwise(periods)


def delayed_periods(periods: Column, weeks: int) -> Column:
    """Block markdowns in the plan's first ``weeks`` weeks, preserving the string length."""
    blocked_prefix = F.repeat(F.lit("0"), F.least(F.lit(weeks), F.length(periods)))
    return F.overlay(periods, blocked_prefix, 1)
