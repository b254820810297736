"""DuckDB statements of what some jobs return, used as an independent check.

Each ``sql/<job>.sql`` file holds the final SELECT of one job; the shared
definitions in ``sql/_common.sql`` (parsing, first startups, order and user
records, the sale table) are prepended as a WITH clause. The statements read
views named after the raw tables and use the jobs' default parameters.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files("storepulse.plans").joinpath("sql", name).read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Job name -> complete DuckDB statement."""
    common = _read("_common.sql")
    out = {}
    for entry in sorted(resources.files("storepulse.plans").joinpath("sql").iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            body = entry.read_text(encoding="utf-8")
            out[entry.name[: -len(".sql")]] = "WITH " + common.strip() + "\n" + body
    return out


ORACLE_SQL: dict[str, str] = statements()
