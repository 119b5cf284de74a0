"""Reference SQL implementations of the jobs, written for DuckDB.

The ``.sql`` file next to a job defines its expected output with default settings, without regard
for scalability. The tests compare each job against its file. A ``-- uses: a, b`` directive makes
the results of other files available under their names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all SQL specs."""
    return sorted(_find_spec_paths())


def load(name: str) -> str:
    """Load a spec as a self-contained query, with its dependencies inlined as CTEs."""
    sql = _find_spec_paths()[name].read_text(encoding="utf-8")
    directives = [
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    dependencies = [
        dep.strip() for directive in directives for dep in directive.split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{dep} AS (\n{load(dep)})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


@cache
def _find_spec_paths() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
