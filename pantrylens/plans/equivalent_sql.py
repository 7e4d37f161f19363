"""DuckDB SQL equivalents of the queries, used to verify their results independently.

Each statement in ``sql/`` is named after its query and reads the source tables as views. The files
in ``sql/shared/`` are common table expressions (CTEs) that statements reference by name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_equivalent_sql(query: str) -> bool:
    """Return whether ``query`` has an equivalent SQL file."""
    return (_SQL_DIR / f"{query}.sql").is_file()


def equivalent_sql(query: str) -> str:
    """Build a self-contained SELECT statement equivalent to ``query``, ignoring row order."""
    statement = (_SQL_DIR / f"{query}.sql").read_text(encoding="utf-8")
    ctes = _shared_expressions(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


def _shared_expressions(statement: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a statement references, in dependency order."""
    ctes: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
        cte_path = _SQL_DIR / "shared" / f"{name}.sql"
        if cte_path.is_file():
            cte_sql = cte_path.read_text(encoding="utf-8")
            ctes |= _shared_expressions(cte_sql) | {name: cte_sql}
    return ctes
