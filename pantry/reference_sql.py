"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file beside the operator or source modules is a brute-force
statement of one query over the tables registered as views under their names.  They
are the library's own tests of the Spark jobs, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = [_HERE / "operators" / "sql", _HERE / "sources" / "sql"]


def reference_sql() -> dict[str, str]:
    out = {}
    for folder in _FOLDERS:
        for f in sorted(folder.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out
