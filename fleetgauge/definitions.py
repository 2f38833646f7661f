"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements live in the `sql` directories next to the jobs. They favour readability over
scalability, and the tests compare each job with its reference query. A `-- uses: a, b=c` directive
exposes statement `a`, and statement `c` aliased as `b`, as CTEs.
"""

from __future__ import annotations

import functools
import re
from importlib.resources import files

_PACKAGES = ("plans", "streaming", "operators")


def sql_definition(name: str) -> str:
    """Return the SQL for a job or shared step, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def resolve(statement_name: str) -> str:
        sql = _load_sql_statements()[statement_name]
        for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                alias, _, source = dependency.partition("=")
                if alias not in ctes:
                    ctes[alias] = resolve(source or alias)
        return sql

    body = resolve(name)
    if not ctes:
        return body
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def has_definition(name: str) -> bool:
    """Return whether a job has reference SQL. Estimates, models and timings have none."""
    return name in _load_sql_statements()


@functools.cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in (files("fleetgauge") / package / "sql").iterdir()
    }
