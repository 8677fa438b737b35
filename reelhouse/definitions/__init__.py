"""Reference SQL for the reports, which the tests run in DuckDB and compare with Spark's output.

A report's definition is ``sql/<report>.sql`` in the package that implements it. It specifies the
expected result and is not optimized for scale. A ``{{ name }}`` placeholder expands to another
definition or to a shared SQL fragment in ``terms/``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SOURCE_ROOT = Path(__file__).parent.parent
_PLACEHOLDER_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def load_sql_definitions() -> dict[str, str]:
    """Return the SQL definitions keyed by report name, with all placeholders expanded."""
    reports = _read("*/sql/*.sql")
    fragments = _read("definitions/terms/*.sql")
    templates = {**fragments, **reports}

    def expand(sql: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            lambda match: f"(\n{expand(templates[match[1]])})", sql
        )

    return {name: expand(sql) for name, sql in reports.items()}


def _read(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(_SOURCE_ROOT.glob(pattern))
    }
