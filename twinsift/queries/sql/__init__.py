"""Reference implementations of the queries in DuckDB SQL, written from their definitions as an independent check.

Each file is named after its query and reads the input tables as views. A ``$name`` placeholder expands to the shared
step ``steps/name.sql``; steps take their parameters from the query's ``settings``.
"""

import re
from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return a query's SQL as a single statement, with shared steps expanded."""
    template = (
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    return re.sub(
        r"\$(\w+)", lambda match: get_query_sql(f"steps/{match[1]}"), template
    )


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
