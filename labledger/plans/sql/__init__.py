"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

``lab_base.sql`` holds the accepted tables of the bulk load and the derived
grades, bonuses and scenario grade view as common table expressions; each
``<job>.sql`` is a statement over them.  ``reference_sql(name)`` composes the
two.  The raw tables are expected as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "lab_base")


def reference_sql(name: str) -> str:
    base = (_HERE / "lab_base.sql").read_text()
    body = "\n".join(line for line in base.splitlines() if not line.startswith("--"))
    query = (_HERE / f"{name}.sql").read_text()
    return f"WITH {body}\n{query}"
