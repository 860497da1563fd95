"""DuckDB SQL that states the exact result of a query, kept as ``<query>.sql`` beside its code.

Tests run each statement over the same Parquet tables (registered as views
under their table names) and compare it with the Spark query's rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def check_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
