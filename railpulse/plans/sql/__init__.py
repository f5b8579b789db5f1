"""Plain SQL statements of what several queries compute, over tables named as in the data folder.

They state each result independently of the Spark plans (window functions
and joins written out in full), so tests can run them in another SQL engine
and compare results row for row.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """The SQL statement for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
