"""Reference implementations of some corpus queries, in plain DuckDB SQL over the input tables.

The SQL favors readability over scalability. Tests compare the query results against it.
"""

from __future__ import annotations

from importlib.resources import files


def sql_definition(name: str) -> str:
    """Return the reference SQL for the named function in `queries`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
