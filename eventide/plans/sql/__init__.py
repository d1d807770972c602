"""Expected rows of jobs, stated in DuckDB SQL over the input tables registered as views.

Each ``<job>.sql`` file is an independent statement of what the job returns (its own
decoding rules, windows and watermark replay written with window functions), used by the
tests to check the Spark jobs on small tables.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
