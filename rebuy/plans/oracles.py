"""Reference SQL (DuckDB dialect) that states the result of a job over the raw
tables registered as views under their own names. Used to test the Spark jobs.

`{name}` in a text stands for the text of another file: a block of shared common
table expressions, or another job's query."""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL text for the job `name`, with the texts it refers to."""
    block = SQL_DIR / "blocks" / f"{name}.sql"
    text = (block if block.exists() else SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{([a-z]\w*)\}", lambda m: reference_sql(m[1]), text)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
