"""Plain-definition SQL (DuckDB dialect) kept beside the jobs it checks.

Each ``<name>.sql`` file in this folder states a job's result by brute force,
with every pair compared, so it shares no tiling or aggregation logic with the
Spark plan. Tests run it in DuckDB over the same Parquet tables.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The reference SQL text named ``name``."""
    return (HERE / f"{name}.sql").read_text()
