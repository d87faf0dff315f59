"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name over views
named after the lake tables (``bet_rows``, ``odds_ticks``, ``match_versions``,
``landed_files``, ``queue_messages``, ``h2h_base``).  The tests run them in DuckDB and
compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
