"""Run expected-result SQL with DuckDB over the raw tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("warehouses", "carriers", "vehicles", "shipments", "shipment_events", "inventory", "delivery_exceptions")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else v)
    if isinstance(v, decimal.Decimal):
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("s", v)


def _key(row):
    return tuple((x[0], "" if x[1] is None else str(x[1])) for x in row)


def _close(a, b, rel):
    if a[1] is None or b[1] is None:
        return a[1] is None and b[1] is None
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a[1] == b[1]


def compare(spark_df, data_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> list[str]:
    """Differences between a Spark result and the expected-result SQL (empty when they agree)."""
    cols, expected = duckdb_rows(data_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"rows {len(got)} != {len(exp)}")
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    for g, e in zip(got, exp):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            problems.append(f"row {g} != {e}")
            if len(problems) > 5:
                break
    return problems
