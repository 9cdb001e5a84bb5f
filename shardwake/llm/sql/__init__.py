"""DuckDB reference SQL for the corpus queries of the same name. Assumes ids are unique."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named query."""
    return (files(__name__) / f"{name}.sql").read_text()
