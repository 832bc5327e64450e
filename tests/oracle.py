"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "access_lines", "ip_ranges", "user_actions", "profile_cells", "cell_batches", "text_corpus",
    "members", "departments", "staged_lines", "customer", "supplier", "part", "orders", "lineitem",
    "nation", "region", "embeddings", "events",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


class Approx(float):
    """A float that sorts by its rounded value and compares with a relative
    tolerance, so summation order does not matter."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-6, abs_tol=1e-6)

    def __hash__(self):
        return 0

    def __repr__(self):
        return f"{float(self):.6g}"


def _norm(v, float_digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return Approx(v)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, float_digits)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm(v.item(), float_digits)
    return v


def rows_of_spark(df, cols, float_digits=10):
    return sorted((tuple(_norm(r[c], float_digits) for c in cols) for r in df.select(*cols).collect()), key=repr)


def rows_of_duck(con, sql, cols, float_digits=10):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in cols]
    return sorted((tuple(_norm(row[i], float_digits) for i in idx) for row in res.fetchall()), key=repr)


def assert_same(df, con, sql, cols=None, float_digits=10):
    cols = cols or df.columns
    got = rows_of_spark(df, cols, float_digits)
    want = rows_of_duck(con, sql, cols, float_digits)
    if got != want:
        extra = [r for r in got if r not in want][:5]
        missing = [r for r in want if r not in got][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; extra={extra} missing={missing}"
        )
