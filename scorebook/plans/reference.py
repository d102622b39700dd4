"""Reference SQL: plain SQL statements of what some queries return.

Each ``sql/<name>.sql`` states the result of query ``name`` over the input
tables registered as views under their own names. They are written for an
embedded SQL engine independent of Spark and serve as tests of the Spark
plans: fractions are computed as integer ratios so rounding half away from
zero is exact.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
