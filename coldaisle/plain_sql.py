"""Reference DuckDB SQL that defines each job's expected result with its default parameters.

A job's query is stored as ``sql/<job name>.sql`` in the job's package. It is deliberately unoptimized, using correlated
subqueries, OR joins and unpartitioned windows, so it both documents the job and validates the optimized version.
A ``-- uses: a, b`` line makes other queries available as CTEs.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _get_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    return match[1].split(", ") if match else []


def build_job_sql(job: Callable) -> str | None:
    """Return the job's reference query with its dependencies as CTEs, or ``None`` if it has no SQL equivalent."""
    if job.__name__ not in _load_statements():
        return None
    dependencies, pending = {}, [job.__name__]
    while pending:
        name = pending.pop()
        dependencies[name] = _get_dependencies(name)
        pending += dependencies[name]
    ctes = ",\n".join(
        f"{name} AS (\n{_load_statements()[name]})"
        for name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {job.__name__}"
