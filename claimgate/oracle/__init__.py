"""Expected-result SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` file in this folder computes the result of the job of the
same name over the tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in resources.files(__package__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
