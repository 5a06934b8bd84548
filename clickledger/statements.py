"""Reference SQL queries (DuckDB dialect) used to validate job output.

Each statement is a ``.sql`` file next to the code it describes, and may select from another
statement by that file's name.
"""

from __future__ import annotations

import re
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_statements(*extra_folders: Path) -> dict[str, str]:
    """Load all statements, keyed by name, with their dependencies inlined as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    queries = {
        p.stem: p.read_text("utf-8")
        for folder in folders
        for p in folder.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        sources = [
            source
            for source in _TABLE_REFERENCE_PATTERN.findall(queries[name])
            if source in queries
        ]
        return [
            *(dep for source in sources for dep in resolve_dependencies(source)),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = [
            f"{dep} AS (\n{queries[dep]})"
            for dep in dict.fromkeys(resolve_dependencies(name))
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    return {name: build_query(name) for name in queries}
