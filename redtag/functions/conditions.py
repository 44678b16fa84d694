"""Status codes and Spark SQL predicates shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

# Status of a header or member: waiting to be sent, sent, complete.
WAITING, SENT, COMPLETE = "N", "S", "C"

# Action codes sent to the price optimizer: add, remove, update.
ADD, REMOVE, UPDATE = 1, 4, 6

IS_WAITING = f"status = '{WAITING}'"
IS_SENT = f"status = '{SENT}'"
IS_COMPLETE = f"status = '{COMPLETE}'"
NOT_COMPLETE = f"status <> '{COMPLETE}'"
NOT_WITHDRAWN = f"action_cd <> {REMOVE}"
IS_OPEN = f"({NOT_COMPLETE} AND {NOT_WITHDRAWN})"

# Snapshot rows for stock that is available for sale.
ON_SALE = "status IN ('ACTIVE', 'CLEARANCE')"

# Executed price change lines whose ticket colour indicates a markdown.
IS_MARKDOWN = "(status = 'D' AND ticket_color IN ('5', '6', '7', 'K'))"


def all_present(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
