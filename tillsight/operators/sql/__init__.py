"""Reference SQL (DuckDB dialect) stating the result of each query it can state.

Each ``<query>.sql`` file is one query's body. It may use shared inputs,
``valid_lines`` (checkout lines with a real sale date, plus ``sale_date``) and
``kept_lines`` (the cleaned sales lines; ``kept_product_lines`` has them with
all raw columns); ``load`` wraps the body so the text
only needs the tables ``checkout_lines`` and ``product_catalog``. A body may
name another query's result as ``{{query:name}}``; it is replaced by that
query's SQL in parentheses. The SQL is written independently of the Spark
code and serves to test it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
SHARED = ("valid_lines", "kept_lines", "kept_product_lines", "customer_profile_lines")


_INCLUDE = re.compile(r"\{\{query:([a-z_]+)\}\}")


def _text(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return _INCLUDE.sub(lambda m: "(\n" + _text(m.group(1)) + "\n)", body)


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in SHARED)


def load(name: str) -> str:
    """Self-contained DuckDB SQL for query ``name``."""
    shared = ",\n".join(f"{s} AS (\n{_text(s)}\n)" for s in SHARED)
    return f"WITH {shared}\nSELECT * FROM (\n{_text(name)}\n) AS result"
