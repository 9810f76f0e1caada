"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, in files named after the queries. They favour
readability over performance, and the tests compare the Spark results against them. A statement can
include another with ``${name}``, or with ``${name(argument)}`` to substitute the argument for
``:value``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\((.*?)\))?\}")


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _files()


def get_definition(name: str) -> str:
    """Return the named SQL with includes expanded. It reads views named after the input tables."""
    return expand_includes(_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each ``${...}`` include with the definition it references."""

    def resolve_include(match: re.Match[str]) -> str:
        name, argument = match.groups()
        return f"(\n{get_definition(name).replace(':value', argument or '')}\n)"

    return _INCLUDE_PATTERN.sub(resolve_include, sql).strip()
