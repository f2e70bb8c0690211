"""DuckDB statements of what some queries return, used to cross-check the Spark plans.

`gold_orders.sql` defines the gold orders from the raw tables as a CTE; each other file
is a final SELECT over it. They are tests of the DataFrame code, written independently.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def duckdb_sql(name: str) -> str:
    """Complete DuckDB statement for one query: the gold-orders CTE plus its SELECT."""
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    gold = (_HERE / "gold_orders.sql").read_text(encoding="utf-8")
    # A statement starting with ',' adds CTEs after the gold orders.
    return gold + "\n".join(lines) if lines and lines[0].lstrip().startswith(",") else gold + body


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "gold_orders")
