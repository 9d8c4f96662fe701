"""Jobs over a dataset folder, each returning a DataFrame."""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what a job returns, from ``sql/<name>.sql``.

    ``{{other}}`` in a file stands for the query of ``sql/<other>.sql``.
    """
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({reference_sql(m[1]).rstrip().rstrip(';')}\n)", text)
