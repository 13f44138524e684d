"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each file is named after the query it describes and reads the landed feeds as
views named after the feeds (results, races, drivers, ...).
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
