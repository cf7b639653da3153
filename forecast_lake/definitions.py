"""Reference SQL for jobs whose result can be expressed as a single query.

Each query lives in the ``sql`` directory next to its job and uses the DuckDB dialect and the lake's table
names. The queries specify the expected output without regard to scale; tests compare the jobs against them.
"""

from __future__ import annotations

from pathlib import Path


def get_sql_definitions() -> dict[str, str]:
    """Return the reference SQL queries keyed by job name."""
    return {
        path.stem: path.read_text("utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }
