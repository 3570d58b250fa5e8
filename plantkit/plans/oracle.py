"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside the job modules reads the input tables registered
as views under their own names; the tests compare the job with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Statement per job name."""
    out = {}
    for item in resources.files("plantkit.plans").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return out
