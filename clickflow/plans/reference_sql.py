"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the same result as the job of that name,
written independently over the input tables registered as views under their
table names. Tests run them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("clickflow.plans") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in folder.iterdir() if f.name.endswith(".sql")}
