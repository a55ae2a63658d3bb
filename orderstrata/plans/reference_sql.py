"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file in ``orderstrata/sql`` computes the result of the
query of the same name over the tables registered as views under their
names; the tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped with the package."""
    out = {}
    root = resources.files("orderstrata") / "sql"
    if not root.is_dir():
        return out
    for entry in sorted(root.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
