"""Run reference SQL with DuckDB over a data folder's Parquet tables."""

from __future__ import annotations

import glob
import os

import bruteforce
import duckdb

from trafficsentry.plans.reference_sql import hourly_sql


def run(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if "scored_rows" in sql:
        con.register("scored_rows", bruteforce.score(con.execute(hourly_sql()).df()))
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return Rows(names, [dict(zip(names, r)) for r in cur.fetchall()])


class Rows(list):
    """Result rows as dicts, with the column names in order."""

    def __init__(self, columns, rows):
        super().__init__(rows)
        self.columns = columns
