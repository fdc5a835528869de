"""Reference SQL statements that state what some jobs return, for cross-checks.

Each `<name>.sql` beside this module is a DuckDB-dialect SELECT over the raw
tables registered as views under their own names.  A statement whose first line
is `-- with: <prefix>` is preceded by the CTE prefix `<prefix>.sql`.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_") and _is_query(p))


def _is_query(path: Path) -> bool:
    return not path.read_text().startswith("-- Shared CTE prefix")


def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    if first.startswith("-- with:"):
        prefix = first.split(":", 1)[1].strip()
        body = "\n".join(text.splitlines()[1:])
        return (SQL_DIR / f"{prefix}.sql").read_text() + "\n" + body
    return text
