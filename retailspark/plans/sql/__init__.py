"""Plain SQL statements of what some jobs return, for cross-checking them
against an independent SQL engine over the same tables.  Each file states
one job's result over the raw tables registered as views under their names.
"""

from __future__ import annotations

from importlib import resources


def read(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
