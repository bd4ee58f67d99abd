"""Reference SQL: what each analysis returns, stated as plain SQL over the tables ``quotes``,
``listings`` and ``feed_lines``.

The statements are written for DuckDB and kept beside the analyses in ``plans/sql``. The test
suite runs them on the same Parquet tables and compares their results with the Spark analyses.
"""

from __future__ import annotations

from importlib import resources


def reference_sql_names() -> list[str]:
    """Names of the analyses that have a reference statement."""
    folder = resources.files("tickerlens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference statement for analysis ``name``."""
    return (resources.files("tickerlens.plans") / "sql" / f"{name}.sql").read_text()
