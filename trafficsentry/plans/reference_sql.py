"""Reference statements of what the jobs return, in DuckDB SQL.

Each job's statement is the shared views in sql/session_views.sql followed by
the job's own SELECT in sql/<job>.sql, over the data folder's tables
registered as views under their names. The tests compare the Spark jobs with
these statements. Streaks are counted row by row, not in SQL: statements about
them read a table scored_rows, which whoever runs them supplies from the rows of
hourly_sql().
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED_VIEWS = "session_views"


def statement_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED_VIEWS)


def needs_scored_rows(name: str) -> bool:
    return "scored_rows" in reference_sql(name)


def hourly_sql() -> str:
    """The hourly groups that scored_rows is made from."""
    views = (SQL_DIR / f"{SHARED_VIEWS}.sql").read_text()
    return f"WITH {_without_comments(views)}\nSELECT * FROM hourly\n"


def _without_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


INPUT_VIEW = "session_input AS (SELECT file_name, IdSession, IdSubscriber, StartSession, UpTx, DownTx FROM session_records)"


def reference_sql(name: str) -> str:
    """The full statement for one job.

    A statement whose first line is '-- input: <view>' feeds the shared views
    from that view instead of session_records.
    """
    views = (SQL_DIR / f"{SHARED_VIEWS}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- input:"):
        source = first.split(":", 1)[1].strip()
        views = views.replace(INPUT_VIEW, INPUT_VIEW.replace("FROM session_records)", f"FROM {source})"))
    views, body = _without_comments(views), _without_comments(body)
    if body.upper().startswith("WITH "):
        return f"WITH {views},\n{body[5:]}\n"
    return f"WITH {views}\n{body}\n"
