"""Compare a Spark result with equivalent SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm_value(v):
    if isinstance(v, Decimal):
        return ("n", format(v.normalize(), "f") if v == v else "nan")
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm_value(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, norm_value(x)) for k, x in v.items())))
    return ("s", v)


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def assert_same_rows(spark_df, sql: str, root: str, ordered: bool = False, float_tol: float = 1e-6):
    expected_cols, expected = duckdb_rows(sql, root)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == expected_cols, (spark_df.columns, expected_cols)
    got, exp = norm_rows(got_rows), norm_rows(expected)
    if not ordered:
        got, exp = sorted(got, key=repr), sorted(exp, key=repr)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        for gv, ev in zip(g, e):
            if gv[0] == "f" and ev[0] == "f":
                assert abs(gv[1] - ev[1]) <= float_tol * max(1.0, abs(ev[1])), (g, e)
            else:
                assert gv == ev, (g, e)
