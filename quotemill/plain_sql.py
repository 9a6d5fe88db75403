"""Reference DuckDB SQL for the named queries, used by the tests to verify their results.

A query's SQL is in ``sql/<name>.sql`` next to its module. A ``${package.name}`` placeholder
includes the named SQL file from that package, so shared steps are defined only once.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\.(\w+)\}")


def plain_sql(query: Callable) -> str | None:
    """Return a self-contained ``SELECT`` for ``query``, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_includes(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_includes(sql: str) -> str:
    """Recursively replace the include placeholders in ``sql`` with the referenced files' text."""

    def resolve_include(match: re.Match) -> str:
        path = _SQL_DIR / match[1] / "sql" / f"{match[2]}.sql"
        return "\n" + expand_includes(path.read_text(encoding="utf-8"))

    return _INCLUDE_PATTERN.sub(resolve_include, sql)
