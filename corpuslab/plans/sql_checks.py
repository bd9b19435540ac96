"""DuckDB statements that state what a job returns, for cross-checking.

Each job whose result plain SQL can state has a ``<job name>.sql`` file beside
the plan modules. The statements read the landing tables registered as views
under their own names (``report_lines``, ``term_totals``, ...).
"""

from __future__ import annotations

from importlib import resources


def load_sql(name: str) -> str:
    """The cross-check statement of job ``name``."""
    return resources.files("corpuslab.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
