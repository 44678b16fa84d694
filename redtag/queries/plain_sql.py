"""Build the plain SQL equivalent of a query, to run in DuckDB against the input tables.

A ``.sql`` file may begin with ``-- uses: a, b`` to include other files as CTEs.
"""

from __future__ import annotations

from datetime import date
from functools import cache
from pathlib import Path
from string import Template

from redtag.queries.context import DEFAULT_RUN_DATE

_USES_DIRECTIVE = "-- uses:"


@cache
def sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def load_plain_sql(name: str, run_date: date = DEFAULT_RUN_DATE) -> str:
    """Load the named query as a self-contained SQL statement."""
    return render_sql(sql_files()[name].read_text(encoding="utf-8"), run_date)


def render_sql(statement: str, run_date: date = DEFAULT_RUN_DATE) -> str:
    """Inline a statement's dependencies as CTEs and substitute the run date."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        dependencies = (
            line.removeprefix(_USES_DIRECTIVE)
            for line in sql.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        for name in " ".join(dependencies).replace(",", " ").split():
            if name not in ctes:
                body = sql_files()[name].read_text(encoding="utf-8")
                add_dependencies(body)
                ctes[name] = body

    add_dependencies(statement)
    ctes["result"] = statement
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    template = Template(f"WITH {cte_sql}\nSELECT * FROM result")
    return template.substitute(run_date=f"DATE '{run_date}'")
