"""Reference SQL (DuckDB dialect) for reports plain SQL can state, over the
tables registered as views under their names. Tests compare the Spark jobs
with these queries; they are not used by the jobs themselves."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, one ``<name>.sql`` file per query."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
