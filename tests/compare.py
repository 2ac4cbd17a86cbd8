"""Compare a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("txn_raw", "import_lines", "customer_master", "product_master", "market_master",
          "fx_rates")


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def run_sql(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v.to_integral() else v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", decimal.Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v)
    return ("s", v)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v[1]) if v[0] != "f" else "")
                 for v in row)


def _close(a, b, rel_tol):
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9)
    if a[0] == "d" and b[0] == "d":
        return a[1] == b[1]
    return a[1] == b[1]


def diff(spark_rows, sql_rows, rel_tol=1e-9, limit=5):
    """Differences between two row lists, ignoring order; [] when they agree."""
    left = sorted([tuple(None if v is None else _norm(v) for v in r) for r in spark_rows],
                  key=_sort_key)
    right = sorted([tuple(None if v is None else _norm(v) for v in r) for r in sql_rows],
                   key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
        ls, rs = set(map(_sort_key, left)), set(map(_sort_key, right))
        problems += [f"only spark: {k}" for k in list(ls - rs)[:limit]]
        problems += [f"only sql: {k}" for k in list(rs - ls)[:limit]]
        return problems
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y, rel_tol) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   sql {b}")
            if len(problems) >= limit:
                break
    return problems
