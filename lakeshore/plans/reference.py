"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name returns,
over views named after the raw tables. The test suite runs them in DuckDB.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("lakeshore.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def sql(name: str) -> str:
    return (resources.files("lakeshore.plans") / "sql" / f"{name}.sql").read_text()
