"""Query plans over the league tables, one function per page or job.

Several plans ship a ``.sql`` file of the same name: an independent DuckDB
statement of what the plan returns, used by the test suite to check the
Spark plan on real tables.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """Text of the DuckDB statement ``<name>.sql`` kept beside the plans."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def duckdb_statement_names() -> list[str]:
    """Names of all shipped DuckDB statements."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
