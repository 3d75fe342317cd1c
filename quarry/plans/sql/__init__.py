"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``<report>.sql`` file reads the source tables as views named after
them; the test suite runs it beside the Spark job and compares results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
