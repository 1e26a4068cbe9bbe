"""DuckDB statements stating what a job returns, used as independent checks.

Each ``<job>.sql`` file runs in DuckDB over views named after the stored
tables and returns the same rows as the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
