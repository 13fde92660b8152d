"""Reference SQL of the jobs whose result SQL can state, for tests.

Each ``<job>.sql`` file lies beside the module that implements the job and is named
after it. The SQL reads the landed tables as views named after them (DuckDB dialect).
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def all_sql() -> dict[str, str]:
    """Every reference query, keyed by job name."""
    out = {}
    for f in sorted(_ROOT.rglob("*.sql")):
        out[f.stem] = f.read_text()
    return out
