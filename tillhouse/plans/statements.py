"""DuckDB SQL reference implementations of the queries, used by tests to cross-check results.

Each file in ``sql/`` is a single ``SELECT`` that references input tables and other files by name.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def definitions() -> dict[str, str]:
    """Return the contents of each SQL file, keyed by file name without the extension."""
    scripts = (files(__package__) / "sql").iterdir()
    return {
        script.name.removesuffix(".sql"): script.read_text("utf-8")
        for script in scripts
    }


def statement(query_name: str) -> str:
    """Build a self-contained SQL statement for the named query."""
    return prepend_ctes(f"SELECT * FROM {query_name}")


def prepend_ctes(query: str) -> str:
    """Prepend the query's transitive dependencies as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in definitions() and name not in ctes:
                collect_dependencies(definitions()[name])
                ctes[name] = f"{name} AS (\n{definitions()[name]})"

    collect_dependencies(query)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{query}\n)"
