"""DuckDB SQL stating what each report returns, over the lake tables
registered as views by name. The tests compare each report with its SQL."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> SQL text, for every ``<name>.sql`` in this package."""
    files = resources.files(__package__)
    return {f.name[:-4]: f.read_text() for f in files.iterdir() if f.name.endswith(".sql")}
