"""DuckDB SQL reference implementations of selected queries, written from their definitions as an independent check."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the SQL for the named query. It expects the input tables to be registered as views."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
