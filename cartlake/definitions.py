"""Reference SQL definitions used to test the queries.

Each package stores its definitions as ``sql/<name>.sql``, in the DuckDB dialect. A definition
specifies a query's expected result and favors clarity over performance. A ``-- uses: a, b``
directive lists the other definitions that it reads as tables. A ``${a}`` placeholder expands to
the full statement of definition ``a``, so one definition can evaluate another on its own inputs.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_PLACEHOLDER_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _load_sql_definitions() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def names() -> list[str]:
    """Return the names of all SQL definitions."""
    return list(_load_sql_definitions())


def _resolve_ctes(name: str) -> dict[str, str]:
    ctes = {}
    for line in _load_sql_definitions()[name].splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                ctes |= _resolve_ctes(dependency.strip())
    return ctes | {
        name: _PLACEHOLDER_PATTERN.sub(
            lambda match: build_standalone_sql(match[1]), _load_sql_definitions()[name]
        )
    }


def build_standalone_sql(name: str) -> str:
    """Build one SQL statement for definition ``name`` that depends only on the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
