"""Loader for the reference ``.sql`` files stored alongside the jobs.

Each file defines a job's expected result with default settings, in DuckDB SQL over views named after the input
tables. Jobs never run them: they are independent reference implementations that the tests compare the jobs against.
A ``{{name}}`` placeholder expands to the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _files()


def load_plain_sql(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding its placeholders."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_plain_sql(match[1])})", template
    )
