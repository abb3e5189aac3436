"""Reference implementations of the jobs in plain SQL for DuckDB.

Each package has a ``sql`` folder with one file per result. The queries are written for clarity,
not scale: they join, sort and rank whole tables, and so share no optimizations with the jobs.
The tests compare the two. A ``-- Builds on: a, b`` line lists the files a query depends on.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("**/sql/*.sql"))
}


def load_sql(name: str) -> str:
    """Load the named query with its dependencies as CTEs. It expects views named after the tables."""
    query = SQL_FILES[name].read_text(encoding="utf-8")
    deps_match = re.search(r"^-- Builds on: (.+)$", query, re.MULTILINE)
    if not deps_match:
        return query
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql(dep)})" for dep in deps_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})\n"
