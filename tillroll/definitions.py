"""Reference SQL definitions of the query results.

Each package stores them in its ``sql`` directory, as DuckDB SQL over the stored tables. They are
written for clarity rather than scale, and the tests validate the Spark jobs against them. A
``${name}`` placeholder expands to another definition as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Models and estimates have no fixed result."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load the SQL for ``name``, expanding placeholders recursively."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_definition(match[1])})", sql)
