"""Report and analysis plans built from the operators."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the query ``name`` returns, kept beside its Spark plan."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
