"""Reference SQL that defines the expected result of each query.

Each package keeps its statements in its ``sql`` directory, in DuckDB's dialect and written for clarity
rather than scale. The tests compare the Spark jobs' output against them. A statement declares its
dependencies on its first line: ``-- uses: a, b``.
"""

from __future__ import annotations

from pathlib import Path

_USES_PREFIX = "-- uses:"
STATEMENTS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def statement(name: str) -> str:
    """Build statement ``name`` as a single query over the source tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = STATEMENTS[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_PREFIX):
            dependencies, _, sql = sql.removeprefix(_USES_PREFIX).partition("\n")
            for dependency in dependencies.split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
