"""Independent DuckDB SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file computes the same result as the job of that name from the
source tables (registered as views under their names), written separately from
the Spark code so the two can check each other. The files in ``shared`` are named queries
that several of them read from; a statement gets those that it mentions.
"""

from __future__ import annotations

import re
from importlib import resources


def _statements(folder) -> dict[str, str]:
    return {f.name[: -len(".sql")]: f.read_text() for f in folder.iterdir() if f.name.endswith(".sql")}


def with_shared(sql: str, shared: dict[str, str]) -> str:
    """``sql`` with the shared queries that it reads from, directly or through others, before it."""
    own = set(re.findall(r"(\w+) AS \(", sql))
    used: dict[str, str] = {}

    def add(text: str) -> None:
        for name in sorted(set(re.findall(r"(?:FROM|JOIN)\s+(\w+)", text)) & shared.keys() - own - used.keys()):
            add(shared[name])
            used[name] = shared[name]

    add(sql)
    notes, body = re.fullmatch(r"((?:--[^\n]*\n)*)(.*)", sql, re.S).groups()
    named = ",\n".join(f"{name} AS (\n{text})" for name, text in used.items())
    if not named:
        return sql
    start, rest = re.fullmatch(r"(WITH (?:RECURSIVE )?)?(.*)", body, re.S).groups()
    return f"{notes}{start or 'WITH '}{named}{',' if start else ''}\n{rest}"


def oracle_queries() -> dict[str, str]:
    folder = resources.files(__package__)
    shared = _statements(folder / "shared")
    return {name: with_shared(sql, shared) for name, sql in _statements(folder).items()}
