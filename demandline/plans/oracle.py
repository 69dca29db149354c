"""DuckDB SQL that states the result of a job, for testing the Spark plans.

Each ``sql/<job>.sql`` file (here and beside the streaming jobs) is a query over the extract tables registered as
views under their own names (``resb``, ``vbak`` ...), for the planning date of
the bundled extract. The SQL is shaped differently from the Spark plans (a
calendar table joined by date range, correlated lookups, a recursive CTE for
the roll-forward) so that the two check each other. Common table expressions
shared by several statements live in ``sql/fragments`` and are written into a
statement where it names them as ``{{fragment}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STATEMENT_DIRS = [SQL_DIR, Path(__file__).parents[1] / "streaming" / "sql"]
FRAGMENT = re.compile(r"\{\{(\w+)\}\}")


def expand(text: str) -> str:
    """The statement with its fragments, which may name others."""
    return FRAGMENT.sub(lambda m: expand((SQL_DIR / "fragments" / f"{m.group(1)}.sql").read_text().strip()), text)


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a SQL statement of its result."""
    return {p.stem: expand(p.read_text()) for d in STATEMENT_DIRS for p in sorted(d.glob("*.sql"))}
