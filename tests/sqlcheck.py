"""Compare a DataFrame with SQL run by DuckDB over the same Parquet tables."""

import glob
import math
import os
from collections import Counter
from datetime import datetime, timezone

import duckdb


def norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return v.astimezone(timezone.utc).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    coarse = tuple((0, f"{v:.3g}") if isinstance(v, float) else (1, repr(v)) for v in row)
    fine = tuple((0, v if v == v else float("inf")) if isinstance(v, float) else (1, repr(v))
                 for v in row)
    return coarse, fine


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (a != a and b != b) or math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(a_rows, b_rows) -> bool:
    """Multisets equal, floats within a relative tolerance of 1e-6."""
    if len(a_rows) != len(b_rows):
        return False
    if Counter(map(repr, a_rows)) == Counter(map(repr, b_rows)):
        return True
    a, b = sorted(a_rows, key=_key), sorted(b_rows, key=_key)
    return all(_close(x, y) for x, y in zip(a, b))


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in glob.glob(f"{data_dir}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(p)[:-8]} AS "
                    f"SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, data_dir: str, sql: str):
    cols, rows = duck_rows(data_dir, sql)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    a = [tuple(norm(v) for v in r) for r in got]
    b = [tuple(norm(v) for v in r) for r in rows]
    if not same_rows(a, b):
        ca, cb = Counter(a), Counter(b)
        raise AssertionError((len(a), len(b), list((ca - cb).items())[:3],
                              list((cb - ca).items())[:3]))
    return got
