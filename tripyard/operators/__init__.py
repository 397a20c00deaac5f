"""DataFrame operators of the trip warehouse.

Some operators have a reference statement in DuckDB SQL stored beside
them as ``<name>.sql``; the test suite runs it over the same Parquet
tables and compares results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what query ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
