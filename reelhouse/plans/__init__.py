"""DataFrame plans: the batch load, the record parsers and the analyses built on them.

Some reports also ship a ``<name>.sql`` file beside this package: the same
result stated in plain SQL over the raw tables (views named like the
tables), used to cross-check the Spark plan on another engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def plain_sql(name: str) -> str | None:
    """The plain-SQL statement of report ``name``, or None when there is none."""
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None
