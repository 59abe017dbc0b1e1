"""Load the reference SQL statements stored next to the queries."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> list[str]:
    """Return the sorted names of all reference SQL statements."""
    return sorted(_find_sql_files())


def statement(name: str) -> str:
    """Build the DuckDB SQL for the named statement, which reads the input tables as views.

    A file's ``-- uses:`` line lists the statements it depends on. These are prepended as common
    table expressions.
    """
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})" for cte_name in [*dependencies, name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql(name))
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            [*(n for dep in direct_deps for n in _resolve_dependencies(dep)), name]
        )
    )
