"""Reference DuckDB queries that specify each job's expected output, written for clarity rather than speed.

The queries are in `sql/`, one file per job, and the tests compare each job's output against its query. Within a file,
`$name` expands to the query in the file of that name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("tiffin.jobs") / "sql"


def has_sql_spec(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def read_sql_spec(name: str) -> str:
    """Return the query with all references inlined as subqueries. It reads from views named after the tables."""
    query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{read_sql_spec(match[1])})", query)
