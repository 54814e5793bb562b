"""Reference implementations of the queries in DuckDB SQL, not tuned for performance.

``<query>.sql`` mirrors the query function of the same name, and the tests compare their results.
A ``-- uses: a, b`` directive prepends the statements ``a`` and ``b``, from this directory or
``steps/``, as common table expressions (CTEs). A CTE is named after its file unless it has a
``-- defines: name`` directive, which lets the text steps read whichever ``texts`` CTE a query uses.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEFINES_PATTERN = re.compile(r"^-- defines: (.+)$", re.MULTILINE)


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL query. Source tables must be registered under their own names."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            _collect_ctes(dependency, ctes)
    alias = _DEFINES_PATTERN.search(sql)
    ctes.setdefault(alias[1] if alias else name, sql)
