"""DuckDB statements that restate what the jobs compute, used to test them.

Each ``<query>.sql`` file is one SELECT over the delivered tables registered
as views under their own names. ``store.sql`` holds the shared common table
expressions - the store after one nightly ingest into empty tables, the
analytic table, the fraud features and the forecast frame - that the
statements build on.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

HERE = Path(__file__).resolve().parent
SHARED = "store"


@lru_cache(maxsize=None)
def statement(name: str) -> str:
    """The full statement for ``name``, with the shared expressions in front."""
    body = (HERE / f"{name}.sql").read_text().strip().rstrip(";")
    shared = (HERE / f"{SHARED}.sql").read_text().strip()
    if body[:4].upper() == "WITH":
        return f"WITH {shared},\n{body[4:].lstrip()}"
    return f"WITH {shared}\n{body}"


def statements() -> dict[str, str]:
    """Every statement, by query name."""
    return {p.stem: statement(p.stem) for p in sorted(HERE.glob("*.sql")) if p.stem != SHARED}
