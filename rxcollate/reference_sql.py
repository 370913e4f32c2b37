"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement is a ``<query name>.sql`` file beside the module that builds
the query (``operators/`` or ``sources/``). It reads the raw tables as views
named after them and may use the common expressions of
``operators/snapshot_rows.sql``, which turn raw snapshot lines into yearly
rows. Tests compare the Spark results with these statements.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_PRELUDE = _ROOT / "operators" / "snapshot_rows.sql"


def _body(path: Path) -> str:
    return "\n".join(l for l in path.read_text().splitlines() if not l.startswith("--")).strip()


def reference_queries() -> dict[str, str]:
    """Query name -> complete DuckDB statement."""
    prelude = _body(_PRELUDE)
    out = {}
    for folder in ("operators", "sources"):
        for path in sorted((_ROOT / folder).glob("*.sql")):
            if path == _PRELUDE:
                continue
            out[path.stem] = f"WITH {prelude}\n{_body(path)}"
    return out
