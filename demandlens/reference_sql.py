"""Reference SQL for DuckDB stating what several jobs return, for testing them.

Each ``plans/sql/<job>.sql`` is one statement over the raw tables. A first line
``-- uses: a, b`` names other jobs whose results it reads; those are inlined as
common table expressions in dependency order, so every returned statement runs
against the raw tables alone.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


@cache
def _body(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: tuple[str, ...] = ()
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first[len("-- uses:"):].split(",") if u.strip())
    return text, uses


def _order(name: str, seen: list[str]) -> None:
    for dep in _body(name)[1]:
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """The full DuckDB statement for ``name`` with its dependencies inlined."""
    deps: list[str] = []
    _order(name, deps)
    body = _body(name)[0]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[0]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def reference_sql() -> dict[str, str]:
    """Statement per job name for every job that has reference SQL."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
