"""Reference DuckDB SQL for job results, written independently of the Spark plans. The tests compare the two.

A job's definition is ``sql/<job>.sql`` in its package. A ``$name`` placeholder expands to another definition or to a
shared SQL fragment in a ``sql/parts`` directory.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def list_jobs_with_sql() -> list[str]:
    """Return the names of jobs that have an exact SQL definition."""
    return [
        name for name, path in _find_sql_files().items() if path.parent.name == "sql"
    ]


def get_sql_definition(name: str) -> str:
    """Expand a definition into a single SQL statement over views named after the datasets."""
    return re.sub(
        r"\$(\w+)",
        lambda match: f"(\n{get_sql_definition(match[1])})",
        _find_sql_files()[name].read_text("utf-8"),
    )
