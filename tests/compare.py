"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    cols = df.columns
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, cols):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in cols]
    return names, sorted((tuple(_norm(r[i]) for i in idx) for r in data), key=_key)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return a == b
    return a == b


def assert_same(spark_df, con, sql, max_show=5):
    cols, got = rows_of_spark(spark_df)
    names, want = rows_of_duck(con, sql, cols)
    assert sorted(cols) == sorted(names), f"columns differ: {cols} vs {names}"
    assert len(got) == len(want), f"row count {len(got)} != expected {len(want)}"
    bad = []
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, e.g. " + "; ".join(f"got {g} want {w}" for g, w in bad[:max_show])
