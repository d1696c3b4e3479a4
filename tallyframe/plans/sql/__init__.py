"""DuckDB SQL, one file per job, stating what the job returns.

Each file reads the input tables as views under their own names
(``text_lines``, ``edge_lines``, ``follows``, ``cell_lines``,
``saved_outputs``). The tests run the job and its SQL over the same tables
and compare the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of what the job ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have such SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
