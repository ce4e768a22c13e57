"""Reference SQL definitions of the job outputs, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They are written for clarity rather
than scale, and the tests compare the Spark output against them. A definition can depend on others
by declaring them in a ``-- uses: first, second`` line.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether an output has a SQL definition. Estimates and fitted models have none."""
    return name in _files()


def get_definition_sql(name: str) -> str:
    """Return the definition's query with its dependencies inlined as CTEs.

    The query reads from views named after the tables of an export.
    """
    sql = _files()[name].read_text(encoding="utf-8")
    dependencies = [
        dependency.strip()
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
        for dependency in line.removeprefix(_USES_PREFIX).split(",")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{get_definition_sql(dependency)})"
        for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
