"""Reference SQL for the queries, one ``<query>.sql`` file each.

Each file is a plain SQL statement over the raw tables registered as views
under their own names.  The test suite runs it in DuckDB and compares the
result with the Spark job, so the same rule is stated twice, independently.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
