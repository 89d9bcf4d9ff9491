"""DuckDB reference SQL for the queries whose result can be stated exactly.

Each ``<name>.sql`` file in this folder computes one query from the raw
tables (registered as views under their table names).  Cleaning steps shared
by many queries live in ``clean_feeds.sql`` as common table expressions and
are prepended to the queries that use them.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent
_SHARED = "clean_feeds.sql"


def _read(name: str) -> str:
    return (_DIR / name).read_text()


def reference_sql() -> dict[str, str]:
    """Query name -> self-contained DuckDB SQL."""
    if not _DIR.exists():
        return {}
    shared = _read(_SHARED).strip().rstrip(",")
    out = {}
    for path in sorted(_DIR.glob("*.sql")):
        if path.name == _SHARED:
            continue
        body = path.read_text().strip()
        if body.startswith("-- uses clean_feeds"):
            rest = body.split("\n", 1)[1].lstrip()
            joiner = "\n" if rest[:6].upper() == "SELECT" else ",\n"
            body = f"WITH {shared}{joiner}{rest}"
        out[path.stem] = body
    return out
