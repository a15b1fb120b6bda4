"""Reference SQL queries that specify the expected output of each job.

Each package stores them in its ``sql`` directory, one file per result, in DuckDB's dialect. They
favor readability over scalability, and the tests compare the Spark jobs' output against them.
A ``$name`` placeholder inside a file expands to the query in ``name.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def list_spec_names() -> set[str]:
    return set(_files())


def load_spec(name: str) -> str:
    """Load and expand ``name.sql``. The query reads from views named after the input tables."""
    return expand_spec_references(_files()[name].read_text(encoding="utf-8"))


def expand_spec_references(sql: str) -> str:
    """Replace every ``$name`` placeholder in ``sql`` with the referenced spec."""
    template = Template(sql)
    return template.substitute(
        {name: load_spec(name) for name in template.get_identifiers()}
    )
