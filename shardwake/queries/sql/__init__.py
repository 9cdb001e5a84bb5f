"""DuckDB reference SQL for each query that does not parse JSON, in a file named after the query.

The statements favor clarity and correctness over performance. They expect the input tables as views.
"""

from __future__ import annotations

from importlib.resources import files

_TERMS = "terms"


def load_statements() -> dict[str, str]:
    """Load the SQL statements keyed by query name, each prefixed with the shared definitions."""
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text() for file in sql_files
    }
    shared_sql = sql_by_name.pop(_TERMS)
    return {
        name: f"{shared_sql}SELECT * FROM (\n{sql})"
        for name, sql in sorted(sql_by_name.items())
    }
