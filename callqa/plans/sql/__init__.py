"""Reference SQL for the report and evaluation jobs.

Each ``<job>.sql`` file states, in plain SQL over the tables registered as views
under their own names, what the job of the same name returns. The test suite runs
it on DuckDB and compares it with the Spark job. Half-up rounding is written with
integer arithmetic so that both engines compute the same exact figures.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
