"""Readers for the warehouse's inputs and layers.

Some readers have a reference statement in DuckDB SQL stored beside them
as ``<name>.sql``; the test suite compares the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what reader ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
