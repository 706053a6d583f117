"""Reference DuckDB SQL for each plan with exact results. The tests compare each plan's output against its query.

A plan's query is stored next to it, in a file of the same name; ``shared_sql`` holds the CTEs that several queries
share. A header line such as ``-- uses: archive_by_arrival as sequenced, legs`` includes those files as CTEs, visible
to the query itself and to the CTEs listed after them. The rule queries read from ``sequenced``: transactions with
their state key, ``memory_key``, and their position within that key, ``step``.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)\n")
_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def names() -> set[str]:
    return set(_SQL_FILES)


def build_statement(name: str) -> str:
    """Return the named query with its dependencies recursively included as CTEs."""
    query = _SQL_FILES[name].read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.match(query)
    if not uses_match:
        return query
    dependencies = (entry.split(" as ") for entry in uses_match[1].split(", "))
    ctes = ",\n".join(
        f"{entry[-1]} AS MATERIALIZED (\n{build_statement(entry[0])})"
        for entry in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query[uses_match.end() :]})\n"
