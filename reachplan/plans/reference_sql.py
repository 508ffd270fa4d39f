"""DuckDB SQL stating what a query returns, for checking the Spark jobs.

Each ``sql/<query>.sql`` file computes one query's result over the source
tables registered as views under their own names. Shared steps (clean
events, the patient universe, scores, the ranked queue, pacing) live in
``sql/fragments`` and are referenced as ``@name@``; a query file may also
reference another query file the same way. The SQL is written in a different
shape from the Spark plans (windows and correlated subqueries where the jobs
aggregate, and vice versa), so agreement is evidence for both.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"@([a-z_0-9]+)@")


def _source(name: str) -> str:
    frag = SQL_DIR / "fragments" / f"{name}.sql"
    path = frag if frag.exists() else SQL_DIR / f"{name}.sql"
    return path.read_text().strip().rstrip(";")


def expand(text: str, depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("fragment references nest too deeply")
    return _REF.sub(lambda m: expand(_source(m.group(1)), depth + 1), text)


def query(name: str) -> str:
    """Expanded SQL of one query."""
    return expand(_source(name))


def all_queries() -> dict[str, str]:
    return {p.stem: query(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
