"""DuckDB SQL stating what each query returns, used to check the Spark jobs.

Each ``sql/<query>.sql`` file is a query over the views ``party_feed``,
``cause_code_list`` and ``vehicle_code_list``; it is appended to the shared
``sql/_facts.sql`` prelude, which builds the facts directly with one running
count over the feed.  A body that starts with a comma extends the prelude's
WITH clause.  The SQL states the default parameters of each job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Jobs whose stored result is one of the star facts or a row count of them.
SQL_ALIASES = {
    "write_star": "star_row_counts",
    "build_star_schema": "star_row_counts",
    "read_party_csv": "read_party_feed",
    "ingest_csv_feed_stream": "build_accidents",
}


def checked_queries() -> list[str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
    return sorted(set(names) - {"star_row_counts"} | set(SQL_ALIASES))


def check_sql(name: str) -> str:
    body = (SQL_DIR / f"{SQL_ALIASES.get(name, name)}.sql").read_text(encoding="utf-8")
    prelude = (SQL_DIR / "_facts.sql").read_text(encoding="utf-8")
    if body.lstrip().startswith(","):
        return prelude + body
    return prelude + "\n" + body
