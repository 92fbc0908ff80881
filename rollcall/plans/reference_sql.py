"""Reference SQL for queries whose result SQL can state independently.

Each ``sql/<name>.sql`` file is a DuckDB query over the landed tables,
registered as views under their table names.  ``{{other}}`` stands for the
text of ``sql/other.sql`` as a subquery, so shared steps are written once.
Tests run these against the Spark queries of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The SQL text of ``name`` with its includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), "\n".join(lines))
