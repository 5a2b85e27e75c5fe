"""DuckDB SQL stating what some jobs return, used to test them.

Each job with such a statement has a file ``sql/<job name>.sql`` beside the
jobs. Statements read the crawl tables as views named after their files
(``crawl_urls``, ``crawl_links`` ...).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def load_sql() -> dict:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict = load_sql()
