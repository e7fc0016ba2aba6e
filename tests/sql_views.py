"""DuckDB views over the raw tables and row normalisation for comparisons."""

from __future__ import annotations

import math

import duckdb

RAW_TABLES = ["hts_trips_2018", "hts_legs_2018", "hts_households_2010", "hts_persons_2010", "hts_trips_2010",
              "iris_registry"]


def oracle(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str) -> tuple[list, list[str]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr), cols
