"""Reference SQL for the profile jobs, one file per job, runnable in DuckDB.

Each file states in plain SQL what the job of the same name returns, over views
named after the tables (card_clients, code_book, month_layout). The test suite
runs both and compares the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
