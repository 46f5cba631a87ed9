"""Reference DuckDB queries for the jobs, stored in the `sql` folders next to them.

The queries favor readability over scalability. Tests use them to validate job output.
"""

from __future__ import annotations

import re
from pathlib import Path

INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_duckdb_statement(name: str) -> str:
    """Load `<name>.sql`, recursively expanding each `{{other}}` include."""
    paths = list(Path(__file__).parent.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one statement called {name}, found {len(paths)}")
    sql = paths[0].read_text(encoding="utf-8")
    return INCLUDE_PATTERN.sub(
        lambda include: f"\n{load_duckdb_statement(include[1])}", sql
    )
